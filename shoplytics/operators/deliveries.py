"""Which delivered file counts, and which month it carries.

A shop may deliver a month again under the same path; the later delivery
replaces the earlier one. Feed-file metadata is one row per file, far
smaller than the lines, so joining it to the lines is left to Spark's
size-based planning: it is broadcast while its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (and re-checked at run time by
adaptive execution), and shuffled on ``file_id`` otherwise, where adaptive
skew handling splits the files that hold most of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.months import month_from_path


def delivered_files(feed_files: DataFrame) -> DataFrame:
    """Feed files with ``month`` and ``superseded``.

    Per path, only the delivery with the latest ``delivered_at`` (then the
    larger ``file_id``) counts; every other delivery of that path is
    superseded. Output: ``file_id, feed_id, path, delivered_at, month,
    superseded``.
    """
    newest_first = Window.partitionBy("path").orderBy(
        F.col("delivered_at").desc(), F.col("file_id").desc()
    )
    return (
        feed_files.select("file_id", "feed_id", "path", "delivered_at")
        .withColumn("month", month_from_path(F.col("path")))
        .withColumn("superseded", F.row_number().over(newest_first) > 1)
    )


def current_files(feed_files: DataFrame) -> DataFrame:
    """``file_id, month`` of the deliveries that count (one per path)."""
    return delivered_files(feed_files).filter(~F.col("superseded")).select("file_id", "month")


def lines_of_current_files(order_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Order lines of the current delivery of each path, tagged with ``month``."""
    return order_lines.join(current_files(feed_files), "file_id", "inner")
