"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tippool.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    path = f"{_get_checkpoint_dir(spark)}/tippool-{label}-{uuid4().hex}"
    folder = Location(spark, path)
    folder.make_folder()
    folder.remove_on_exit()
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is evaluated only once.

    This truncates its lineage and freezes non-deterministic values, such as generated IDs.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    Location(df.sparkSession, checkpoint_path).remove_on_exit()
    return checkpointed_df


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tippool-"))
    return sc.getCheckpointDir()
