"""Stage checkpoints for long-running jobs, so a restart resumes from the interrupted stage."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.files import exists, read_text, write_text


class CheckpointStore:
    """A shared directory of per-stage Parquet checkpoints for one job over one ``source``.

    Each stage attempt writes to a new subdirectory, which is recorded in a commit marker once the
    write completes. Partial output is therefore never mistaken for a result, and nothing is ever
    deleted.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str, source: str):
        self._spark, self._folder = spark, checkpoint_dir
        source = source.rstrip("/")
        recorded_source = read_text(spark, f"{checkpoint_dir}/_source")
        if recorded_source is None:
            write_text(spark, f"{checkpoint_dir}/_source", source)
        elif recorded_source != source:
            raise ValueError(
                f"{checkpoint_dir} holds the work on {recorded_source}, not on {source}"
            )

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage has a committed checkpoint."""
        return exists(self._spark, self._marker(stage))

    def finish(self, stage: str, df: DataFrame) -> None:
        """Write a stage's output and commit the checkpoint."""
        attempt_dir = f"{stage}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{attempt_dir}")
        write_text(self._spark, self._marker(stage), attempt_dir)

    def result(self, stage: str) -> DataFrame:
        """Read the checkpoint of a completed stage."""
        attempt_dir = read_text(self._spark, self._marker(stage))
        return self._spark.read.parquet(f"{self._folder}/{attempt_dir}")

    def _marker(self, stage: str) -> str:
        return f"{self._folder}/_finished-{stage}"
