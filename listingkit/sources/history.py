"""The listing history: cleaned snapshots stored by capture date.

Each run recomputes the capture dates touched by newly stored ad rows from
all rows of those dates, and overwrites exactly those date partitions
(dynamic partition overwrite).  Late rows therefore land in their
snapshot's date on the next run, and rerunning a date replaces it instead
of adding copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.operators import listing as L

HISTORY_COLUMNS = [*L.LISTING_COLUMNS, "capture_date", "captured_at"]


def dated(listing: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The listing with the time and date at which each snapshot was captured."""
    snaps = snapshots.select("snapshot_id", "captured_at")
    return (listing.join(snaps, "snapshot_id", "left")
            .withColumn("capture_date", F.to_date("captured_at")).select(*HISTORY_COLUMNS))


def append_history(new_rows: DataFrame, stored_rows: DataFrame, snapshots: DataFrame, path: str) -> None:
    """Store the cleaned snapshots of every capture date that ``new_rows``
    touch, computed from ``stored_rows`` (all ad rows held so far)."""
    snaps = snapshots.select("snapshot_id", F.to_date("captured_at").alias("capture_date"))
    touched = new_rows.select("snapshot_id").distinct().join(snaps, "snapshot_id").select("capture_date").distinct()
    day_snaps = snaps.join(touched, "capture_date", "left_semi").select("snapshot_id")
    rows = stored_rows.join(day_snaps, "snapshot_id", "left_semi")
    (dated(L.listing_clean(rows, snapshots), snapshots)
     # Range partitioning splits a large date (or snapshot) over many writers.
     .repartitionByRange("capture_date", "snapshot_id", "seq")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("capture_date").parquet(path))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def scan_history(spark: SparkSession, path: str, after: dt.date, before: dt.date, region: str) -> DataFrame:
    """Stored rows of a region within capture dates (both inclusive); the date
    test prunes partitions and the region test is pushed to the scan."""
    return (read_history(spark, path)
            .where(F.col("capture_date").between(F.lit(after), F.lit(before)) & (F.col("region") == F.lit(region))))
