"""CSV files read straight from storage.

A file is read as lines by as many tasks as it has blocks. Each block numbers its
own lines, and the line counts of a file's earlier blocks shift them; from there the
files go through the same header-driven scan as landed upload lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shift_analytics.sources.uploads import scan_uploads


def _name_below(spark: SparkSession, folder: str) -> Column:
    """The path of a read file from ``folder`` on."""
    start = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getRawPath().rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    below = path.substr(F.instr(path, start) + len(start), F.length(path))
    return F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))


def write_csv_files(lines: DataFrame, folder: str) -> None:
    """Lay down (file_name, line_no, line) rows as one text file for each ``file_name``, lines in order.

    Names are plain relative paths below ``folder``, which should be new. Spark writes
    each file in one task; the files then get their names one by one, so this suits the
    number of files of one load.
    """
    spark = lines.sparkSession
    names = [r[0] for r in lines.select("file_name").distinct().collect()]
    numbered = spark.createDataFrame(list(enumerate(names)), "file_no int, file_name string")
    draft = f"{folder.rstrip('/')}/_unnamed"
    (
        lines.join(numbered, "file_name")
        .repartition("file_no")
        .sortWithinPartitions("file_no", "line_no")
        .select("file_no", "line")
        .write.partitionBy("file_no")
        .text(draft, lineSep="\n")
    )
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(draft).getFileSystem(spark._jsc.hadoopConfiguration())
    for number, name in enumerate(names):
        target = path(path(folder), name)
        files.mkdirs(target.getParent())
        for part in files.listStatus(path(f"{draft}/file_no={number}")):
            files.rename(part.getPath(), target)
    files.delete(path(draft), True)


def read_upload_lines(spark: SparkSession, paths: str | Sequence[str], below: str | None = None) -> DataFrame:
    """CSV files as (file_name, line_no, line) rows, line numbers from 1.

    A final newline does not make an extra empty line; a carriage return
    before a newline stays on its line, as in the landed upload lines. Files are named
    by their full path, or with ``below`` by their path from that folder on; then
    subfolders are read too.
    """
    found = spark.read.text(
        paths if isinstance(paths, str) else list(paths), lineSep="\n", recursiveFileLookup=below is not None
    )
    lines = found.select(
        (F.col("_metadata.file_path") if below is None else _name_below(spark, below)).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file_name", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select(
        "file_name", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")
    )
    return lines.join(shifts, ["file_name", "block"]).select(
        "file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line"
    )


def read_movement_csv(
    spark: SparkSession, paths: str | Sequence[str], skip_surplus_lines: bool = True
) -> DataFrame:
    """Movement rows of CSV files, all values text, fields taken by header name.

    With ``skip_surplus_lines`` a line with more fields than its header is
    dropped (the single scan policy for both report tables); otherwise its
    surplus fields are ignored.
    """
    return scan_uploads(read_upload_lines(spark, paths), skip_surplus_lines)
