"""Incremental ingestion with Structured Streaming.

Three streams, each resumable from its checkpoint without loss or repeats:

* stored ad rows into an ads table that keeps one copy of every ad however
  late a copy arrives;
* captured pages into a per-page status report and raw ad records;
* captured ad pages into the append-only contact log.

The ads stream deduplicates against the table itself rather than against
streaming state, so the state does not grow with the history and no row is
ever dropped for lateness.  Every micro-batch writes its own folder
(``batch_id=N``) in overwrite mode: a batch replayed after a failure
replaces its own output, which makes the sinks idempotent.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from listingkit.operators import cards as CD
from listingkit.operators import extract as E
from listingkit.operators import pages as PG
from listingkit.sources.tables import LISTING_ADS, PAGE_CAPTURES

AD_KEY = ["snapshot_id", "seq"]


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None,
                single_file: bool = False) -> DataFrame:
    """A file stream over a folder of Parquet files (new files are picked up
    by later runs), or over one Parquet file when ``single_file`` is set.

    A single file is addressed through a one-file glob with its folder as the
    base path, since file streams list folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not single_file:
        return reader.parquet(path)
    parent, name = os.path.split(path.rstrip("/"))
    return reader.option("basePath", parent).parquet(os.path.join(parent, f"{name[:-1]}[{name[-1]}]"))


def _existing(spark: SparkSession, table: str, batch_id: int, columns: list[str]) -> DataFrame | None:
    try:
        stored = spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.where(F.col("batch_id") != batch_id).select(*columns)


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))


def ingest_ads(spark: SparkSession, source: str, table: str, checkpoint: str,
               max_files: int | None = None, single_file: bool = False) -> StreamingQuery:
    """Stream stored ad rows into ``table``, keeping one copy of each
    (snapshot_id, seq); runs until the source holds nothing new."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(AD_KEY)
        seen = _existing(batch.sparkSession, table, batch_id, AD_KEY)
        if seen is not None:
            fresh = fresh.join(seen, AD_KEY, "left_anti")
        _write_batch(fresh, table, batch_id)

    return (file_stream(spark, source, LISTING_ADS, max_files, single_file).writeStream
            .foreachBatch(upsert).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_ads_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("batch_id")


def ingest_pages(spark: SparkSession, source: str, out: str, checkpoint: str,
                 max_files: int | None = None, single_file: bool = False) -> StreamingQuery:
    """Stream captured pages: a status row per page (``pages``), and the
    records of one parse of every routed search page (``records``: end
    flags, cards, board links and board ads).  Ranking is left to a later
    batch job over the stored records, because a snapshot can span several
    micro-batches; ``raw_ads_from_records`` builds its input."""
    report_table = os.path.join(out, "pages")
    records_table = os.path.join(out, "records")

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = batch.withColumn(
            "extractor", F.when(F.col("snapshot_id").isNotNull(), PG.extractor_expr(F.col("site"), F.col("url"))))
        report = routed.select("page_id", "snapshot_id",
                               PG.page_status_expr(F.col("site"), F.col("url"), F.col("html")).alias("status"),
                               "extractor")
        _write_batch(report, report_table, batch_id)
        _write_batch(CD.page_pass(batch), records_table, batch_id)

    return (file_stream(spark, source, PAGE_CAPTURES, max_files, single_file).writeStream
            .foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def raw_ads_from_records(spark: SparkSession, out: str) -> DataFrame:
    """Raw ads (stored-ad schema) from the records kept by ``ingest_pages``."""
    return CD.ads_from_pass_rows(spark.read.parquet(os.path.join(out, "records")).drop("batch_id"))


def capture_contacts(spark: SparkSession, source: str, log_table: str, checkpoint: str,
                     max_files: int | None = None, single_file: bool = False) -> StreamingQuery:
    """Stream captured ad pages into the contact log: one row per page with
    the page's capture time as the log time, in a folder per batch."""

    def log(batch: DataFrame, batch_id: int) -> None:
        _write_batch(E.contact_records(batch).withColumnRenamed("captured_at", "logged_at"), log_table, batch_id)

    return (file_stream(spark, source, PAGE_CAPTURES, max_files, single_file).writeStream
            .foreachBatch(log).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


CAPTURED = "page_id long, link string, phone string, status string, logged_at timestamp_ntz, batch_id long"


def captured_contacts(spark: SparkSession, log_table: str) -> DataFrame:
    """The rows logged so far, with their ``batch_id``."""
    try:
        return spark.read.schema(CAPTURED).parquet(log_table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CAPTURED)
