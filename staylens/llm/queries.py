"""Queries that run each operator with production settings on a full table in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    crc32,
    expr,
    lit,
    sha2,
    size,
    struct,
)

from staylens.llm import (
    decontamination,
    embedding_dedup,
    jaccard,
    licenses,
    packing,
    personal_data,
    quality,
    repeats,
    secret_scan,
    tokens,
    url_filter,
)
from staylens.llm.corpus import read_table
from staylens.llm.spans import total_span_length

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

# Default URL filter rules, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity of at least 0.95, and keep one per group."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license family of each document."""
    docs = read_table(spark, data_dir, "documents")
    doc_licenses = licenses.detect_document_licenses(
        docs, licenses.train_on_corpus(docs)
    )
    return doc_licenses.withColumn("families", array_join("families", ","))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's removed and retained text after deduplicating 400-byte repeats.

    ``shares_passage`` flags documents that share over 50 consecutive words with another, even if
    the passage is below the byte threshold. ``n_shared_windows`` counts the matching windows.
    """
    docs = read_table(spark, data_dir, "documents")
    removal_stats = repeats.remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return (
        removal_stats.join(repeats.count_shared_windows(docs), "doc_id", "left")
        .fillna(0, "n_shared_windows")
        .withColumn("shares_passage", col("n_shared_windows") > 0)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, replacing the token ids with a checksum."""
    pieces = build_token_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize into pieces with ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokens.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 75% of their five-word shingles."""
    return jaccard.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether to keep it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality_by_source(docs, labels)


def score_quality_by_source(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents without URLs, using ``source`` as the host and ``lang`` as the path."""
    return quality.score_quality(docs, labels, host="source", path="lang")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII findings in each document.

    The counts and ``base_sha256`` cover the validated seeds, ordered by kind and then start.
    ``spans`` lists them as ``kind:start:end``, followed by learned findings, whose kinds have a
    ``_like`` suffix.
    """
    docs = read_table(spark, data_dir, "documents")
    findings = personal_data.find_personal_data(docs).select(
        "doc_id",
        col("seed").alias("base"),
        struct(~col("seed"), _kind_position(personal_data.PII_TYPES), "start").alias(
            "order"
        ),
        expr("if(seed, kind, kind || '_like') AS kind"),
        "start",
        "end",
    )
    return _build_span_report(docs, findings, personal_data.PII_TYPES)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the credentials in each document.

    The counts and ``base_sha256`` cover the base rules, ordered by start and then kind. ``spans``
    lists the findings of all rules in the same order, as ``kind:start:end``.
    """
    docs = read_table(spark, data_dir, "documents")
    kinds = tuple(rule.kind for rule in secret_scan.DEFAULT_RULES)
    base_kinds = tuple(rule.kind for rule in secret_scan.BASE_RULES)
    findings = secret_scan.find_secrets(docs).withColumns(
        {
            "base": col("kind").isin(*base_kinds),
            "order": struct("start", _kind_position(kinds)),
        }
    )
    return _build_span_report(docs, findings, base_kinds)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the default URL rules."""
    rules = spark.sql(
        f"FROM VALUES {', '.join(map(str, URL_RULES))} AS rules(host, path, verdict)"
    )
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    overlap = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_sql = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_sql}, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _kind_position(kinds: tuple[str, ...]) -> Column:
    return array_position(lit(list(kinds)), col("kind"))


def _build_span_report(
    docs: DataFrame, findings: DataFrame, base_kinds: tuple[str, ...]
) -> DataFrame:
    """Aggregate ``findings`` per document, using their ``order`` sort key and ``base`` flag."""
    entry_sql = "struct(order, base, concat_ws(':', kind, start, end) AS span)"
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(findings, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *(expr(f"count_if(kind = '{kind}') AS n_{kind}") for kind in base_kinds),
            expr(
                f"sort_array(collect_list({entry_sql}) FILTER (WHERE kind IS NOT NULL)) AS found"
            ),
        )
        .selectExpr(
            "* EXCEPT (found)",
            "sha2(array_join(filter(found, entry -> entry.base).span, ','), 256) AS base_sha256",
            "array_join(found.span, ',') AS spans",
        )
    )
