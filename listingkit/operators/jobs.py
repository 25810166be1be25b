"""Job tables: which searches to process, for whom, and what to call the files.

Job tables hold one row per client request.  Joins against them are plain
equi-joins: adaptive execution broadcasts the job side when its measured
size is under the broadcast threshold and keeps a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingkit.functions import text as tx

SEARCH_KEY = ["site", "region", "mark", "search_url"]

# Subject of a mail carrying several comparison files.
MANY_FILES_SUBJECT = "Сравнительные таблицы"
# Leading words of file name stems: comparison per client and site, ad details per task.
COMPARISON_WORD = "Сравнение"
DETAILS_WORD = "Объявления"
# Middle words of the contact report's name.
CONTACT_WORDS = "телефоны объявлений"


def active_jobs(jobs: DataFrame, mode: str | None = None) -> DataFrame:
    """Rows whose active flag is a yes word; ``mode`` picks scheduled or
    on-request report jobs."""
    out = jobs.where(tx.is_yes("active"))
    if mode is not None:
        out = out.where(F.col("mode") == F.lit(mode))
    return out


def distinct_searches(report_jobs: DataFrame) -> DataFrame:
    """Each distinct search behind the active jobs, with the jobs using it."""
    return active_jobs(report_jobs).groupBy(*SEARCH_KEY).agg(
        F.sort_array(F.collect_list("job_id")).alias("job_ids"))


def fan_out_to_clients(report_jobs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every snapshot of a search paired with each active job on that search."""
    jobs = active_jobs(report_jobs).select("job_id", "client_dealer", *SEARCH_KEY)
    snaps = snapshots.select("snapshot_id", "captured_at", *SEARCH_KEY)
    return (snaps.join(jobs, SEARCH_KEY, "inner")
            .select("job_id", "snapshot_id", "client_dealer", "captured_at"))


def comparison_stem(day: Column) -> Column:
    """``Сравнение <client> (<site>) <dd.MM.yyyy>``."""
    return F.concat(F.lit(COMPARISON_WORD + " "), F.col("client"), F.lit(" ("), F.col("site"), F.lit(") "), day)


def _date_text(run_date: dt.date) -> str:
    return run_date.strftime("%d.%m.%Y")


def contact_report_name(mark: str, model: str | None, run_date: dt.date) -> str:
    """``<mark> <model> телефоны объявлений <dd.MM.yyyy>``, without the model if any will do."""
    return " ".join(filter(None, (mark, model, CONTACT_WORDS, _date_text(run_date))))


def report_names(report_jobs: DataFrame, detail_tasks: DataFrame, run_date: dt.date) -> DataFrame:
    """File name stems of every job's report for a run date."""
    day = F.lit(_date_text(run_date))
    comparison = report_jobs.select(
        F.lit("comparison").alias("kind"), "job_id",
        comparison_stem(day).alias("stem"))
    details = detail_tasks.select(
        F.lit("details").alias("kind"), "job_id",
        F.concat(F.lit(DETAILS_WORD + " "), F.col("name"), F.lit(" "), day).alias("stem"))
    return comparison.unionByName(details)


def delivery_manifest(report_jobs: DataFrame, produced_jobs: DataFrame, run_date: dt.date) -> DataFrame:
    """Per recipient list: expected and produced comparison files of a run
    date, whether all are ready, the addresses and the mail subject.

    ``produced_jobs`` holds the ``job_id`` of every job whose report has rows
    for the run date; a recipient row is emitted whether ready or not.
    """
    day = _date_text(run_date)
    jobs = active_jobs(report_jobs).where(F.col("emails").isNotNull())
    produced = produced_jobs.select("job_id").distinct().withColumn("_produced", F.lit(True))
    stem = comparison_stem(F.lit(day))
    per_job = jobs.join(produced, "job_id", "left").select(
        "emails", F.coalesce("_produced", F.lit(False)).alias("_produced"), stem.alias("_stem"))
    agg = per_job.groupBy("emails").agg(
        F.count(F.lit(1)).cast("long").alias("expected"),
        F.count_if("_produced").cast("long").alias("produced"),
        F.sort_array(F.collect_list(F.when(F.col("_produced"), F.col("_stem")))).alias("files"),
    )
    pieces = F.transform(F.split(F.col("emails"), ","), lambda x: F.trim(x))
    return agg.select(
        "emails", "expected", "produced", "files",
        (F.col("produced") == F.col("expected")).alias("ready"),
        F.filter(pieces, lambda x: x != F.lit("")).alias("addresses"),
        F.when(F.size("files") == 1, F.element_at("files", 1))
        .otherwise(F.lit(f"{MANY_FILES_SUBJECT} {day}")).alias("subject"),
    )


def task_link_explode(detail_tasks: DataFrame) -> DataFrame:
    """One row per start link of each active detail task, in written order."""
    return active_jobs(detail_tasks).select(
        "job_id", "name", F.posexplode(F.split(F.col("links"), ", ", -1)).alias("pos", "link")
    ).select("job_id", "name", (F.col("pos") + 1).cast("int").alias("link_no"), "link")


#: Lower-case names of the sites whose searches can be read.
KNOWN_SITES = ("авто.ру", "автору", "авито")


def report_job_check(report_jobs: DataFrame, snapshots: DataFrame, ads: DataFrame) -> DataFrame:
    """Whether each report job can be compared with its client, or what is missing.

    ``ads`` are stored ads; they are reduced to one row per snapshot and
    dealer before they meet the jobs.
    """
    pairs = report_jobs.select("job_id", "client_dealer", *SEARCH_KEY).join(
        snapshots.select("snapshot_id", "captured_at", *SEARCH_KEY), SEARCH_KEY)
    captured = pairs.groupBy("job_id").agg(F.count("*").alias("n"), F.max("captured_at").alias("last_captured_at"))
    dealers = ads.where("error is null").groupBy("snapshot_id", "dealer").agg(
        F.max(tx.all_digits_long("price_with_discount").isNotNull()).alias("priced"))
    is_client = F.coalesce(F.col("dealer") == F.col("client_dealer"), F.lit(False))
    seen = pairs.join(dealers, "snapshot_id").groupBy("job_id").agg(
        F.max(is_client).alias("has_client"), F.max(is_client & F.col("priced")).alias("has_price"))
    status = (F.when(~tx.is_yes("active"), "inactive")
              .when(~F.coalesce(F.lower("site").isin(*KNOWN_SITES), F.lit(False)), "unknown_site")
              .when(F.col("n").isNull(), "no_snapshot").when(F.col("has_client").isNull(), "no_ads")
              .when(~F.col("has_client"), "client_absent").when(~F.col("has_price"), "client_unpriced").otherwise("ok"))
    return report_jobs.join(captured, "job_id", "left").join(seen, "job_id", "left").select(
        "job_id", status.alias("status"), F.coalesce("n", F.lit(0)).cast("long").alias("snapshots"), "last_captured_at")
