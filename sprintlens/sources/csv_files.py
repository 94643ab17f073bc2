"""Reading tracker CSV export files as text lines.

Spark's CSV reader applies one header to every file of a read, so files
whose columns come in different orders would be silently mixed up. The
files are read as text instead: each line keeps its file and its line
number, and ``export_lines.parse_export_lines`` matches every file's
values to its own header by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.operators.ordered import with_row_number


def read_export_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_name, line_no, line`` for every line of the given CSV files.

    ``file_name`` is the file's full path, so files of one name in several
    folders stay apart. Lines are numbered from 1 in file
    order: within each split of a file by their read position, then offset
    by the line counts of the file's earlier splits, so a large file is
    numbered by many tasks.
    """
    text = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = with_row_number(text, ["_path"], ["_pos"], F.col("_block"), out="line_no")
    # Spark gives paths with percent codes; a plus sign stands for itself there.
    path = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    return numbered.select(
        F.regexp_replace(path, "^file:/+", "/").alias("file_name"),
        "line_no",
        "line",
    )
