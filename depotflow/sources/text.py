"""Read text files with line numbers, so that rejected lines can be traced to their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.sequences import SkewAwareWindow, row_number
from depotflow.schemas import TEXT_LINE
from depotflow.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a folder's files in name order, as ``line_no, line_text`` rows."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line_text"),
        F.lit(0).alias("whole"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
    )
    order_cols = ["file_path", "file_block_start", "place"]
    window = SkewAwareWindow.of(materialize(lines, "lines"), ["whole"], order_cols)
    return window.measure(line_no=row_number()).rows.select(TEXT_LINE.names)
