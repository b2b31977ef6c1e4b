"""Find, merge and redact text spans using only Spark expressions.

Offsets are zero-based and measured in code points, and ``end`` is exclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from staylens.functions.sql_text import quoted
from staylens.llm.corpus import prepare_lookup_table

CONTEXT_CHARS = 64


def build_regex_scan(kind: str, pattern: str, condition: Column) -> Column:
    """Build a scan of ``text`` for :func:`find_matches` that runs only where ``condition`` is true.

    It finds the leftmost non-overlapping matches of ``pattern``, which must not match empty text.
    """
    matches = array(regexp_extract_all("text", lit(pattern), 0))
    gaps = split("text", pattern).alias("gaps")
    with_gaps = transform(
        F.filter(matches, lambda values: size(values) > 0),
        lambda values: struct(lit(kind).alias("kind"), values.alias("matches"), gaps),
    )
    return when(condition, with_gaps).otherwise(array())


def find_matches(texts: DataFrame, key: str, scans: Sequence[Column]) -> DataFrame:
    """Run the regex scans and return one row per match.

    The columns are ``key``, ``kind``, ``start``, ``end``, ``value``, ``before`` and ``after``. The
    last two hold the surrounding context, stopping at the nearest match of the same kind.

    ``key`` must be unique. Offsets are cumulative sums of match and gap lengths, so the cost per
    match does not grow with the number of matches in a text, and only the matches are shuffled.
    """
    matches = (
        texts.select(key, inline(concat(*scans)))
        .selectExpr(key, "kind", "gaps", "posexplode(matches) AS (number, value)")
        .selectExpr(
            key,
            "kind",
            "number",
            "value",
            "length(gaps[number]) + length(value) AS advance",
            f"right(gaps[number], {CONTEXT_CHARS}) AS before",
            f"left(gaps[number + 1], {CONTEXT_CHARS}) AS after",
        )
    )
    window_spec = Window.partitionBy(key, "kind").orderBy("number")
    return matches.withColumn("end", F.sum("advance").over(window_spec)).selectExpr(
        key, "kind", "end - length(value) AS start", "end", "value", "before", "after"
    )


def merge_spans(spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` ranges into sorted ``spans`` per key."""
    window_prefix = (
        f"PARTITION BY {key} ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        spans.selectExpr(
            key,
            "start",
            "end",
            f"start > max(end) OVER ({window_prefix} 1 PRECEDING) AS opens",
        )
        .selectExpr("*", f"count_if(opens) OVER ({window_prefix} CURRENT ROW) AS run")
        .groupBy(key, "run")
        .agg(
            expr("struct(bigint(min(start)) AS start, bigint(max(end)) AS end) AS span")
        )
        .groupBy(key)
        .agg(expr("sort_array(collect_list(span)) AS spans"))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of merged spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, s: total + s.end - s.start
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after merged spans, including empty gaps."""
    return zip_with(
        array_prepend(spans["end"], lit(0).cast("long")),
        array_append(spans["start"], length.cast("long")),
        lambda start, end: struct(
            (start + 1).cast("int").alias("first"),
            (end - start).cast("int").alias("length"),
        ),
    )


def redact(
    docs: DataFrame, spans: DataFrame, marker: str, length_column: str | None = None
) -> DataFrame:
    """Replace each contiguous range of ``text`` covered by ``spans`` with ``marker``.

    ``spans`` has ``doc_id``, ``start`` and ``end``; its rows may overlap. ``length_column``, if
    given, is updated to the new length. Other columns and documents without spans are unchanged.
    """
    nested_docs = docs.select("doc_id", struct(*map(quoted, docs.columns)).alias("doc"))

    def replace_spans(chars: Column) -> Column:
        gaps = complement_spans(col("spans"), size(chars))
        parts = transform(
            gaps, lambda g: array_join(F.slice(chars, g.first, g.length), "")
        )
        return array_join(parts, marker)

    # A character array allows random access, whereas each substring call would rescan the text.
    redacted = transform(array(split("doc.text", "")), replace_spans)[0]
    joined = nested_docs.join(
        prepare_lookup_table(merge_spans(spans), "spans", "size(spans)"),
        "doc_id",
        "left",
    )
    joined = joined.select(
        "doc", when(col("spans").isNotNull(), redacted).alias("redacted")
    )
    doc = col("doc").withField("text", coalesce("redacted", "doc.text"))
    if length_column:
        doc = doc.withField(
            length_column, coalesce(F.length("redacted"), doc[length_column])
        )
    return joined.select(doc.alias("doc")).select("doc.*")
