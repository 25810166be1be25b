"""Captured pages from a Parquet table or from a folder of loose HTML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.sources.tables import PAGE_CAPTURES


def read_pages(spark: SparkSession, path: str, pattern: str = "*.html") -> DataFrame:
    """Pages with the ``page_captures`` schema.

    A ``.parquet`` path is read as the table.  Any other path is a folder of
    loose HTML files (searched recursively, ``pattern`` filtering names):
    each file is one page whose URL is its path, decoded as UTF-8, with its
    modification time as capture time; page_id is a hash of the path, and
    search fields (snapshot, site, page numbers) are NULL.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(PAGE_CAPTURES).parquet(path)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    return files.select(
        F.xxhash64("path").alias("page_id"), F.lit(None).cast("string").alias("snapshot_id"),
        F.lit(None).cast("string").alias("site"), F.col("path").alias("url"),
        F.lit(None).cast("int").alias("source_no"), F.lit(None).cast("int").alias("page_no"),
        F.col("modificationTime").cast("timestamp_ntz").alias("captured_at"),
        F.decode("content", "UTF-8").alias("html"))
