"""Checkpoint storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hiremill.session import is_local
from hiremill.sources import filesystem

# Cap the rows per row group. Near-duplicates compress so well that a row group of the default byte size can
# hold millions of them, and a row group cannot be split across read tasks.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": "65536"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hiremill-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by application ID for per-application cleanup."""
    return f"{get_checkpoint_dir(spark)}/hiremill-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to the checkpoint directory as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    checkpoint_path = new_checkpoint_path(spark, "step")
    df.write.options(**PARQUET_OPTIONS).parquet(checkpoint_path)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(checkpoint_path))
