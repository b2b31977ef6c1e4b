"""Convert raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUT [--work-dir WORK]

Each stage takes a session, the previous stage's output, and the input table directory. All stages
except the last preserve the input columns. Rows with a null ``doc_id`` are dropped, duplicate IDs
resolve to the row with the maximum text value, and empty input produces empty output. Null text
is treated as empty but stays null in the output, and long texts are not truncated. A null language
or source is treated as a regular value. Extra columns have no effect, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylens.llm import decontamination, jaccard, packing, queries, secret_scan, spans
from staylens.llm.corpus import prepare_lookup_table, deduplicate_by_key, read_table
from staylens.llm.progress import CheckpointStore
from staylens.workspace import new_unique_path

SECRET_MARKER = "[SECRET]"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table."""
    scores = queries.score_quality_by_source(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_docs(docs, scores.filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group. Documents with no words are all kept."""
    return _exclude_docs(
        docs, jaccard.find_near_duplicate_groups(docs).filter("doc_id <> component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    overlap = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return _exclude_docs(docs, overlap.filter("n_hit > 0"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker and recompute ``n_chars`` for redacted documents."""
    findings = secret_scan.find_secrets(docs)
    return spans.redact(
        _deduplicate_docs(docs), findings, SECRET_MARKER, length_column="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ``ids`` and assign each a position in a sequence."""
    packed = packing.pack_pieces(
        queries.build_token_pieces(docs), queries.SEQUENCE_TOKENS
    )
    return packed.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result in ``work_dir``.

    ``work_dir`` defaults to a new path in the shared directory. Pass the ``work_dir`` of an
    interrupted run to resume after its last completed stage; the input tables must be unchanged.
    """
    checkpoints = CheckpointStore(
        spark, work_dir or new_unique_path(spark, "pipeline"), sf_dir
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not checkpoints.is_finished(name):
            checkpoints.finish(name, stage(spark, docs, sf_dir))
        docs = checkpoints.result(name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline, write its result, and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-dir", help="keep each stage here, and skip those already finished"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    work_dir = args.work_dir or new_unique_path(spark, "pipeline")
    run(spark, args.tables, work_dir).write.parquet(args.output)
    checkpoints = CheckpointStore(spark, work_dir, args.tables)
    for name, _ in STAGES:
        print(f"{name}: {checkpoints.result(name).count()} rows")


def _deduplicate_docs(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, "doc_id", "text", "source", "lang")


def _exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = prepare_lookup_table(rejected.select("doc_id"), "rejected").alias(
        "rejected"
    )
    join_condition = col("docs.doc_id") == col("rejected.doc_id")
    return (
        _deduplicate_docs(docs)
        .alias("docs")
        .join(rejected_ids, join_condition, "left_anti")
    )


if __name__ == "__main__":
    main()
