"""From stored ad rows to the typed, ranked listing.

Order of work, as on the printed listing sheet: copies of a re-delivered
batch are removed, every row (failed extractions included) gets its position
in the snapshot, failures are split off, the search rank within a vehicle
configuration is taken on the raw texts, and only then are prices, year and
specs cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingkit.functions import text as tx
from listingkit.operators.ranking import BUCKET, DEFAULT_BUCKET_WIDTH, bucket, numbered_by_groups, rows_before, same

CONFIG = ["mark_model", "complectation", "modification", "year"]
GROUP = ["snapshot_id", *CONFIG]

LISTING_COLUMNS = [
    "snapshot_id", "seq", "mark_model", "complectation", "modification", "year", "dealer",
    "price_with_discount", "price_no_discount", "with_nds", "link", "condition", "in_stock",
    "services", "tags", "photos", "region", "position_total", "position_actual",
]


def ranked_rows(ads: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Distinct stored rows with both search positions.

    Rows equal in snapshot_id and seq are copies, so any of them is the row.
    position_total counts every row of the snapshot, failures included;
    position_actual counts the snapshot's ads sharing the raw configuration
    texts (a missing trim read as ''), and is NULL on failed rows.

    One shuffle by snapshot and bucket of ``seq`` serves the removal of
    copies, the counts and the numbering.
    """
    rest = [c for c in ads.columns if c not in ("snapshot_id", "seq")]
    laid = ads.withColumn(BUCKET, bucket("seq", bucket_width)).repartition("snapshot_id", BUCKET)
    rows = laid.groupBy("snapshot_id", BUCKET, "seq").agg(F.max(F.struct(*rest)).alias("ad"))
    texts = F.struct("ad.mark_model", F.coalesce("ad.complectation", F.lit("")).alias("complectation"), "ad.modification", "ad.year")
    rows = rows.withColumn("texts", F.when(F.col("ad.error").isNull(), texts))

    sizes = rows.groupBy("snapshot_id", BUCKET, "texts").agg(F.count("*").alias("_size"))
    buckets_before = Window.partitionBy("snapshot_id").orderBy(BUCKET).rangeBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("snapshot_id").alias("_of"), F.col(BUCKET).alias("_in"), F.col("texts").alias("_texts"),
        F.coalesce(F.sum("_size").over(buckets_before), F.lit(0)).alias("_all_before"),
        rows_before(["snapshot_id", "texts"], [F.col(BUCKET)]).alias("_before"))

    by_seq = Window.partitionBy("snapshot_id", BUCKET).orderBy("seq")
    numbered = rows.withColumn("_place", F.row_number().over(by_seq)).withColumn(
        "_place_of_texts", F.row_number().over(Window.partitionBy("snapshot_id", BUCKET, "texts").orderBy("seq")))
    placed = numbered.join(offsets, same(numbered, offsets, {"snapshot_id": "_of", BUCKET: "_in", "texts": "_texts"}))
    return placed.select(
        "snapshot_id", "seq", "ad.*", (F.col("_all_before") + F.col("_place")).cast("long").alias("position_total"),
        F.when(F.col("texts").isNotNull(), F.col("_before") + F.col("_place_of_texts")).cast("long").alias("position_actual"))


def clean_listing(ranked: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Typed listing from ranked rows: ads only, then cleaned, with the
    search region."""
    ads = ranked.where(F.col("error").isNull())
    cleaned = ads.select(
        "snapshot_id", "seq", "mark_model",
        F.coalesce(F.col("complectation"), F.lit("")).alias("complectation"),
        tx.drop_thin_spaces("modification").alias("modification"),
        tx.text_int("year").alias("year"),
        "dealer",
        tx.all_digits_long("price_with_discount").alias("price_with_discount"),
        tx.all_digits_long("price_no_discount").alias("price_no_discount"),
        "with_nds", "link", "condition",
        tx.plain_spaces("in_stock").alias("in_stock"),
        "services", "tags", "photos", "position_total", "position_actual",
    )
    regions = snapshots.select("snapshot_id", "region")
    return cleaned.join(regions, "snapshot_id", "left").select(*LISTING_COLUMNS)


def listing_clean(ads: DataFrame, snapshots: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    return clean_listing(ranked_rows(ads, bucket_width), snapshots)


def extraction_rejects(ranked: DataFrame) -> DataFrame:
    """Failed extractions with the snapshot position they held."""
    return ranked.where(F.col("error").isNotNull()).select("snapshot_id", "seq", "position_total", "error")


def listing_row_order(listing: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Display order of the listing sheet: by configuration, then search order.

    No task sorts a whole snapshot or configuration: the ads of a configuration
    are put in order in buckets of position_actual.  Raw texts that clean to
    one configuration share positions; position_total puts those in order.
    """
    rows = listing.select("snapshot_id", "seq", *CONFIG, "position_actual", "position_total",
                          bucket("position_actual", bucket_width).alias(BUCKET))
    return numbered_by_groups(rows, ["snapshot_id"], [*CONFIG, BUCKET], ["position_actual", "position_total"],
                              "row_no").select("snapshot_id", "seq", "row_no")
