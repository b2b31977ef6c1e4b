"""Benchmark contamination detection using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A
document that contains the window contains all of them, so the rarest shingle alone is a sufficient
prefix and serves as the join key. Length and positional filters then prune most candidates
before the words are compared (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", WWW 2008). The corpus is read once, and everything runs in Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    size,
)

from staylens.llm.corpus import ascii_lower, text_or_empty, select_doc_texts
from staylens.llm.spans import total_span_length, merge_spans
from staylens.operators.joins import apply_bloom_filter
from staylens.operators.rows import with_column_evaluated_once
from staylens.workspace import store_with_metrics, stored

# Applied after lowercasing A-Z. Matches runs of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_BYTES = 256 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document.

    A window is ``window_words`` consecutive words of a ``benchmark`` text, or the whole text if it
    is shorter. ``spans`` are the maximal ranges of document words covered by matching windows,
    as word offsets, and ``n_hit`` is their total length. ``item_ids`` is sorted.

    Null and empty texts in either input have no words; long texts are not truncated. Item ids are
    deduplicated, and items with a null id produce hits but are not listed. Ties in shingle
    frequency are broken by position in the window, which never affects the result.

    Documents with a null id are dropped, and duplicate ids keep the greatest text. Other columns
    are ignored regardless of name, and empty input produces no rows.
    """
    windows = stored(
        _windows(benchmark, window_words, shingle_words), "benchmark-windows"
    )
    distinct_windows = windows.select("passage", "width", "shingles").distinct()
    postings = stored(
        _build_postings(select_doc_texts(docs), distinct_windows), "postings"
    )
    matched = postings.filter("shingle IS NOT NULL")
    hits = stored(
        _find_window_occurrences(
            matched, _select_prefix_shingles(distinct_windows, matched), window_words
        ),
        "hits",
    )
    items_by_doc = (
        hits.select("doc_id", "passage")
        .distinct()
        .join(windows, "passage")
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_set(item_id)) AS item_ids"))
    )
    return (
        postings.filter("opens_document")
        .join(merge_spans(hits), "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .select(
            "doc_id",
            "n_words",
            total_span_length(col("spans")).alias("n_hit"),
            "spans",
            "item_ids",
        )
    )


def _with_words(texts: DataFrame) -> DataFrame:
    words = regexp_extract_all(ascii_lower("text"), lit(WORD_PATTERN), 0)
    return with_column_evaluated_once(texts, "words", words).drop("text")


def _windows(benchmark: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """Return each item's distinct windows, as a ``passage`` and ``shingles`` of ``width`` words."""
    starts_sql = f"sequence(1, greatest(size(words) - {window_words} + 1, 1))"
    shingles_sql = (
        "transform(sequence(1, size(words) - width + 1), i -> slice(words, i, width))"
    )
    return (
        _with_words(benchmark.select("item_id", text_or_empty()))
        .filter("size(words) > 0")
        .selectExpr("item_id", "words", f"explode({starts_sql}) AS first")
        .selectExpr("item_id", f"slice(words, first, {window_words}) AS words")
        .distinct()
        .selectExpr("*", f"least(size(words), {shingle_words}) AS width")
        .selectExpr(
            "item_id",
            "array_join(words, ' ') AS passage",
            "width",
            f"transform({shingles_sql}, shingle -> array_join(shingle, ' ')) AS shingles",
        )
    )


def _build_postings(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the positions at which benchmark shingles occur in each document.

    One row per document also has ``opens_document`` set, even if its ``shingle`` is null, which
    avoids a second pass for the word counts. If the benchmark is too large to broadcast, a Bloom
    filter drops most non-matching shingles before the shuffle.
    """
    vocabulary, metrics = store_with_metrics(
        windows.selectExpr("width", "explode(shingles) AS shingle").distinct(),
        "benchmark-shingles",
        bytes="coalesce(sum(octet_length(shingle) + 32), 0)",
        widths="coalesce(bit_or(shiftleft(1L, width)), 2)",
    )
    vocabulary = vocabulary.select("shingle")
    widths = [width for width in range(64) if metrics["widths"] >> width & 1]
    doc_shingles = (
        _with_words(texts)
        .withColumn("width", explode(lit(widths)))
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - width, 0))) AS place"
        )
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            "width",
            "place",
            _shingle_at_position(widths).alias("found"),
        )
        .withColumn("opens_document", expr(f"place = 0 AND width = {widths[0]}"))
    )
    if metrics["bytes"] <= MAX_BROADCAST_BYTES:
        vocabulary = broadcast(vocabulary)
    else:
        doc_shingles = apply_bloom_filter(
            doc_shingles, vocabulary.toDF("found"), "found", spared="opens_document"
        )
    return (
        doc_shingles.join(vocabulary, expr("found = shingle"), "left")
        .filter("shingle IS NOT NULL OR opens_document")
        .drop("found")
    )


def _shingle_at_position(widths: list[int]) -> Column:
    """Return the shingle at ``place``, or null if the document is too short.

    The expression is unrolled per width so that it stays within Spark codegen.
    """
    concat_args = {
        width: ", ' ', ".join(f"get(words, place + {i})" for i in range(width))
        for width in widths
    }
    cases = " ".join(
        f"WHEN {width} THEN concat({args})" for width, args in concat_args.items()
    )
    return expr(f"CASE width {cases} END")


def _select_prefix_shingles(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each window's rarest ``shingle`` and its offset within the window (``lead``).

    Windows containing a shingle that appears in no document are dropped.
    """
    shingle_counts = postings.groupBy("shingle").count()
    return (
        windows.selectExpr(
            "passage", "shingles", "posexplode(shingles) AS (lead, shingle)"
        )
        .join(shingle_counts, "shingle")
        .groupBy("passage", "shingles")
        .agg(expr("min(struct(count, lead)).lead AS lead"), expr("count(*) AS present"))
        .filter("present = size(shingles)")
        .selectExpr("passage", "shingles", "lead", "shingles[lead] AS shingle")
    )


def _find_window_occurrences(
    postings: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return ``doc_id``, ``passage``, ``start`` and ``end`` for every occurrence of a window.

    An occurrence lies within a run of consecutive postings. The run must be at least as long as
    the window and must extend far enough on both sides of the prefix shingle.
    """
    radius = window_words - 1
    doc_spec = "PARTITION BY doc_id, width ORDER BY place"
    run_spec = "PARTITION BY doc_id, width, stretch"
    context_spec = f"{run_spec} ORDER BY place ROWS BETWEEN {radius} PRECEDING AND {radius} FOLLOWING"
    runs = postings.selectExpr(
        "doc_id",
        "width",
        "place",
        "shingle",
        f"place - row_number() OVER ({doc_spec}) AS stretch",
    ).selectExpr(
        "*",
        f"int(count(*) OVER ({run_spec})) AS length",
        f"place - min(place) OVER ({run_spec}) AS ahead",
        f"collect_list(shingle) OVER ({context_spec}) AS nearby",
    )
    slice_start = f"greatest(least(ahead, {radius}) - lead, 0) + 1"
    return (
        runs.join(prefixes, "shingle")
        .filter("length >= size(shingles)")
        .filter("ahead >= lead AND length - ahead >= size(shingles) - lead")
        .filter(f"slice(nearby, {slice_start}, size(shingles)) = shingles")
        .selectExpr(
            "doc_id",
            "passage",
            "place - lead AS start",
            "place - lead + size(shingles) + width - 1 AS end",
        )
    )
