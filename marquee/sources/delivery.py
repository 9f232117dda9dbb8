"""Reads the feeds of a delivery: `movies`, `ratings`, `tags` and `ids`."""

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.joins import with_join_hint
from marquee.session import reliable_checkpoint
from marquee.sources.store import TableStore
from marquee.sources.tables import IMPORT_LINES


def read_feed(delivery: TableStore, feed: str) -> DataFrame:
    """Read one feed as `(line_id, raw_line)` rows, with ids increasing in file order.

    The feed is the text file, or directory of text files, `<feed>.csv`. A delivery without it must
    have been staged as the table `import_lines`.
    """
    path = f"{delivery.root}/{feed}.csv"
    if delivery.files.exists(path) or not delivery.has(IMPORT_LINES):
        return read_numbered_lines(delivery.spark, path)
    return delivery.read(IMPORT_LINES).where(F.col("feed") == feed).drop("feed")


def signature(delivery: TableStore, *feeds: str) -> str:
    """Return a hash of the feeds' file metadata for change detection."""
    paths = [f"{delivery.root}/{feed}.csv" for feed in feeds] + delivery.paths(
        IMPORT_LINES
    )
    return hashlib.sha256(
        repr([delivery.files.signature(path) for path in paths]).encode()
    ).hexdigest()


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path`, numbering lines from 1 across all files in name order."""
    return assign_line_ids(with_split_metadata(spark.read.text(path, lineSep="\n")))


def with_split_metadata(lines: DataFrame) -> DataFrame:
    """Select `raw_line`, its `file` and its split's `start` offset from a batch or streaming text source."""
    return lines.selectExpr(
        f"{lines.columns[0]} AS raw_line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
    )


def assign_line_ids(lines: DataFrame) -> DataFrame:
    """Convert the output of `with_split_metadata`, still in scan order, to `(line_id, raw_line)` rows.

    Each split's id offset comes from cumulative line counts, so the lines are never sorted or
    collected. Spark may split the files differently on each read, so they are read only once.
    """
    lines = reliable_checkpoint(
        lines.withColumn("position", F.monotonically_increasing_id())
    )
    split_sizes = lines.groupBy("file", "start").agg(
        F.count("*").alias("n_lines"), F.max("position").alias("last")
    )
    cumulative_lines = F.sum("n_lines").over(Window.orderBy("file", "start"))
    id_offsets = reliable_checkpoint(
        split_sizes.select(
            "file", "start", (cumulative_lines - F.col("last")).alias("shift")
        )
    )
    return lines.join(with_join_hint(id_offsets), ["file", "start"]).selectExpr(
        "position + shift AS line_id", "raw_line"
    )
