"""Convert between text files and a table of ``file_name``, ``line_no`` and ``line_text``.

Line numbers are used to identify headers, determine the latest report and locate rejected lines.
Large files are still read in parallel splits.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trapcast.filesystem import Folder
from trapcast.operators.joins import measured_join
from trapcast.runtime import materialize

# Only LF or CRLF ends a line. By default Spark also splits on a bare CR, which can appear inside
# a quoted field.
LINE_BREAK = "\n"

_BYTE_ORDER_MARK = "\ufeff"

_SPLIT_KEY = ["file_name", "_part", "_offset"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a file, folder or glob."""
    return add_line_numbers(
        add_file_metadata(spark.read.text(path, lineSep=LINE_BREAK), path)
    )


def add_file_metadata(text_df: DataFrame, path: str) -> DataFrame:
    """Add the source file and split to each line of a batch or streaming text scan of ``path``.

    File names are relative to ``path``. Part files in a ``file_name=...`` partition folder, as
    written by :func:`write_files`, are treated as one file with that name.
    """
    if "file_name" in text_df.columns:
        file_name = F.col("file_name").cast("string")
    else:
        root = re.sub(
            r"/[^/]*[*?\[{].*", "", Folder(text_df.sparkSession, path).absolute_path
        )
        file_path = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        file_name = F.regexp_replace(file_path, rf"\A(?:.*?{re.escape(root)}/|.*/)", "")
    return text_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_path").alias("_part"),
        F.col("_metadata.file_block_start").alias("_offset"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
        ),
    )


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Add 1-based line numbers to the output of :func:`add_file_metadata`.

    The input must not have been shuffled. A line's number is its position within its split plus
    the number of lines in the file's preceding splits.
    """
    lines = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    cumulative_window = Window.partitionBy("file_name").orderBy("_part", "_offset")
    line_no_offset = (
        F.sum("_size").over(cumulative_window) - F.col("_size") + 1 - F.col("_first")
    )
    splits = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(F.count("*").alias("_size"), F.min("_serial").alias("_first"))
        .select(*_SPLIT_KEY, line_no_offset.alias("_shift"))
    )
    return measured_join(lines, materialize(splits), _SPLIT_KEY).select(
        "file_name", (F.col("_serial") + F.col("_shift")).alias("line_no"), "line_text"
    )


def write_files(lines: DataFrame, folder: str) -> None:
    """Write archived lines as text files in a new ``folder``, splitting large files into parts.

    If a file's first line was not archived, an empty line is written so that no record is mistaken
    for the header. Reading strips a line's trailing CR and a part file's leading byte-order mark,
    so these are doubled where they belong to the archived text.
    """
    is_part_start_sql = (
        "monotonically_increasing_id() % shiftleft(1L, 33) = 0 OR line_no = 1"
    )
    has_leading_bom = F.col("starts_part") & F.col("line_text").startswith(
        _BYTE_ORDER_MARK
    )
    escaped_line = F.concat_ws(
        "",
        F.when(has_leading_bom, _BYTE_ORDER_MARK),
        "line_text",
        F.when(F.col("line_text").endswith("\r"), "\r"),
    )
    first_line = F.expr(
        "coalesce(max(if(line_no = 1, line_text, NULL)), '') AS line_text"
    )
    headers = lines.groupBy("file_name").agg(F.lit(1).alias("line_no"), first_line)
    (
        headers.unionByName(lines.filter("line_no > 1"))
        .repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .withColumn("starts_part", F.expr(is_part_start_sql))
        .select("file_name", escaped_line)
        .write.partitionBy("file_name")
        .text(folder)
    )
