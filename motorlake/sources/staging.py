"""Staging for intermediate results in the shared folder configured by ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from motorlake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = f"{tempfile.gettempdir()}/{unique_name('motorlake')}"
    files.make_temporary_folder(spark, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a folder or namespace name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


class StagingArea:
    """Manages staged tables, deleting them when the ``with`` block ends or, failing that, on application exit.

    Only folders created by this instance are deleted.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for staged_df in list(self._folders):
            self.free(staged_df)

    def stage(self, df: DataFrame, instead_of: DataFrame | None = None) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back, then delete the superseded table ``instead_of``.

        This truncates the lineage and survives executor loss, while preserving column pruning and predicate pushdown.
        """
        folder = temporary_folder(self.spark, "staged")
        df.write.mode("append").parquet(folder)
        staged_df = self.spark.read.schema(df.schema).parquet(folder)
        self._folders[staged_df] = folder
        self.free(instead_of)
        return staged_df

    def free(self, df: DataFrame | None) -> None:
        """Delete a staged table's files, or do nothing if it was not staged here. No plan may read them afterwards."""
        if df in self._folders:
            files.remove_temporary_folder(self.spark, self._folders.pop(df))


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder that is accessible to all executors and deleted on application exit."""
    folder = f"{get_shared_folder(spark)}/{unique_name(prefix)}"
    files.make_temporary_folder(spark, folder)
    return folder


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a returned plan reads multiple times. Its files are kept until application exit."""
    return StagingArea(df.sparkSession).stage(df)
