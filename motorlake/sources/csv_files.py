"""CSV file readers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlake.operators.joins import broadcast_join_if_small
from motorlake.sources.staging import stage


def read_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read CSV files with a header, failing on malformed lines or mismatched headers.

    All columns are strings, ready for ``conform_to_schema``, unless ``infer_schema`` is set, which adds an extra pass.
    """
    return spark.read.csv(
        path,
        header=True,
        inferSchema=infer_schema,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines as ``file_name``, ``line_no`` and ``line_text`` for line-level validation.

    Large files are still read in parallel: lines are numbered per block, then offset by earlier blocks' line counts.
    """
    block_keys = ["file_name", "block"]
    lines_df = stage(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    block_stats_df = lines_df.groupBy(*block_keys).agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("lines")
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_offset = (
        F.zeroifnull(F.sum("lines").over(preceding_window)) - F.col("first_serial") + 1
    )
    joined_df = broadcast_join_if_small(
        lines_df,
        block_stats_df.select(*block_keys, line_offset.alias("shift")),
        block_keys,
    )
    return joined_df.selectExpr("file_name", "serial + shift AS line_no", "line_text")
