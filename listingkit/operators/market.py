"""Market size from category pages, goods price lists and capture checks.

All joins here are equi-joins on small extracted records (one row per page
or per listed make); page HTML never crosses a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingkit.functions import links
from listingkit.operators.jobs import active_jobs
from listingkit.operators.pages import AUTO_SITES, BOARD_SITE

JOB_COLUMNS = ["region", "goods_type", "type_of_vehicle", "body_type", "url"]


def market_size_report(count_jobs: DataFrame, statuses: DataFrame, totals: DataFrame) -> DataFrame:
    """Advertised total per active category job and capture of its page.

    ``statuses`` has page_id, url, captured_at and status; ``totals`` has
    page_id and advertised_count.
    """
    jobs = active_jobs(count_jobs).select("job_id", *JOB_COLUMNS)
    ok = statuses.where(F.col("status") == "ok").select("page_id", "url", "captured_at")
    captures = jobs.join(ok, "url", "inner")
    return captures.join(totals.select("page_id", "advertised_count"), "page_id", "left").select(
        "job_id", "page_id", "captured_at", *JOB_COLUMNS, F.col("advertised_count").alias("total_count"))


def market_mark_counts(count_jobs: DataFrame, marks: DataFrame) -> DataFrame:
    """Each make row of an active job's category captures with the category's
    details and total; ``marks`` has both counts and the page's url."""
    jobs = active_jobs(count_jobs).select("job_id", *JOB_COLUMNS)
    return jobs.join(marks, "url", "inner").select(
        "job_id", "page_id", "captured_at", *JOB_COLUMNS, "total_count", "row_no", "mark", "count")


def market_size_trend(report: DataFrame) -> DataFrame:
    """Change of a job's advertised total from its previous capture."""
    w = Window.partitionBy("job_id").orderBy("captured_at", "page_id")
    prev = F.lag("total_count").over(w)
    return report.select("job_id", "page_id", "captured_at", "total_count",
                         prev.alias("previous_total")).withColumn(
        "change", F.col("total_count") - F.col("previous_total"))


def url_prefixes(url: Column) -> Column:
    """The URL and every prefix of it that ends right before an ``&``."""
    parts = F.split(url, "&", -1)
    idx = F.sequence(F.lit(1), F.size(parts))
    return F.transform(idx, lambda n: F.array_join(F.slice(parts, 1, n), "&"))


def search_capture_plan(searches: DataFrame, model_pages: DataFrame) -> DataFrame:
    """The URLs to open next for each search, numbered from 1.

    ``searches`` has site, region, mark and search_url; ``model_pages`` the
    model links (``hrefs``) of captured make pages.  An auto-site search is
    opened model by model, as listed on the latest page captured for it or
    for the same address with more parameters; without such a page it is
    opened as it stands.  A board search asks for local results first.
    Searches of other sites, or without a URL, have nothing to open.
    """
    key = ["site", "region", "mark", "search_url"]
    site = F.lower("site")
    starts = searches.select(*key, F.regexp_replace("search_url", r"(?U)^\s+|\s+$", "").alias("start"))
    # Each address of a page up to one of its parameters, so that pages are found by an equi-join.
    steps = F.split("url", "(?=[?&])", -1)
    addresses = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), ""))
    known = model_pages.select("page_id", "captured_at", "hrefs", F.explode(addresses).alias("start"))
    latest = starts.join(known, "start", "left").groupBy(*key, "start").agg(
        F.max_by("hrefs", F.struct("captured_at", "page_id")).alias("hrefs"))
    as_is = F.array("start")
    models = F.transform("hrefs", lambda href: links.model_search_link(links.absolute_auto_link(href), F.col("start")))
    urls = F.when(site.isin(*AUTO_SITES), F.when(F.size("hrefs") > 0, models).otherwise(as_is)).when(
        site == BOARD_SITE, F.array(links.local_board_search(F.col("start"))))
    return latest.where("start is not null").select(*key, F.posexplode(urls).alias("_pos", "url")).select(
        *key, (F.col("_pos") + 1).alias("url_no"), "url")


def goods_price_report(goods_jobs: DataFrame, pages: DataFrame, goods: DataFrame) -> DataFrame:
    """Every offer of a goods job's product per capture date, cheapest first
    and unpriced offers first of all.

    A page belongs to a job when its URL equals the job's URL or continues it
    with ``&``; that test is an equi-join on the page URL's ``&`` prefixes.
    """
    keyed = pages.select("page_id", "page_no", "captured_at",
                         F.explode(url_prefixes(F.col("url"))).alias("url"))
    owned = goods_jobs.select("job_id", "url").join(keyed, "url", "inner").drop("url")
    rows = owned.join(goods, "page_id", "inner").withColumn("run_date", F.to_date("captured_at"))
    rows = rows.withColumn("price", F.coalesce(F.col("price"), F.lit(0).cast("long")))
    w = Window.partitionBy("job_id", "run_date").orderBy(
        "price", F.col("page_no").asc_nulls_last(), "page_id", "item_no")
    return rows.select("job_id", "run_date", F.row_number().over(w).cast("long").alias("row_no"),
                       "title", "dealer", "price", "geo", "link", "description")


def capture_status_summary(statuses: DataFrame) -> DataFrame:
    return (statuses.groupBy("site", F.to_date("captured_at").alias("capture_date"), "status")
            .agg(F.count(F.lit(1)).cast("long").alias("pages")))


def snapshot_completeness(ads: DataFrame, pages: DataFrame, totals: DataFrame) -> DataFrame:
    """Stored ads of each snapshot against the count the site advertised."""
    per_seq = ads.groupBy("snapshot_id", "seq").agg(F.max(F.col("error").isNotNull().cast("int")).alias("_err"))
    counts = per_seq.groupBy("snapshot_id").agg(
        F.count_if(F.col("_err") == 0).cast("long").alias("ads"),
        F.count_if(F.col("_err") == 1).cast("long").alias("error_rows"))
    advertised = (pages.where(F.col("snapshot_id").isNotNull()).select("page_id", "snapshot_id", "page_no")
                  .join(totals.where(F.col("advertised_count").isNotNull()), "page_id", "inner")
                  .groupBy("snapshot_id")
                  .agg(F.min_by("advertised_count", F.struct(F.col("page_no").isNull(), "page_no", "page_id"))
                       .alias("advertised_count")))
    return counts.join(advertised, "snapshot_id", "left").select(
        "snapshot_id", "ads", "error_rows", "advertised_count",
        (F.col("advertised_count") - F.col("ads")).alias("shortfall"))


def oversized_search_split(roots: DataFrame, captures: DataFrame, links: DataFrame, cap: int) -> DataFrame:
    """Leaf searches covering each root job's market.

    ``roots`` holds job_id and url; ``captures`` one row per url with its
    latest capture's page_id and advertised total; ``links`` the category
    links (page_id, link) of captured pages.  Each level is one join; the
    loop ends when no search is replaced.  It always ends, since no search is
    looked at twice.  An oversized search without subcategories is kept as
    ``truncated``.
    """
    frontier = roots.select("job_id", "url", F.lit(0).alias("depth"))
    visited = frontier.select("job_id", "url")
    leaves = []
    while True:
        looked = frontier.join(captures, "url", "left")
        oversized = F.col("total_count") > F.lit(cap)
        status = (F.when(F.col("page_id").isNull(), F.lit("missing"))
                  .when(F.col("total_count").isNull(), F.lit("unknown"))
                  .when(~oversized, F.lit("leaf")))
        # Stored in the shared checkpoint folder, since both the leaves and the next level come from it.
        looked = looked.withColumn("status", status).checkpoint()
        leaves.append(looked.where(F.col("status").isNotNull())
                      .select("job_id", "url", "depth", "total_count", "status"))
        big = looked.where(F.col("status").isNull())
        children = (big.select("job_id", F.col("url").alias("parent"), "depth", "total_count", "page_id")
                    .join(links.select("page_id", F.col("link").alias("url")), "page_id", "left")
                    .where(F.col("url").isNull() | (F.col("url") != F.col("parent"))))
        has_child = children.groupBy("job_id", "parent").agg(F.count("url").alias("_n"))
        stuck = (big.join(has_child.withColumnRenamed("parent", "url"), ["job_id", "url"], "left")
                 .where(F.coalesce(F.col("_n"), F.lit(0)) == 0)
                 .select("job_id", "url", "depth", "total_count", F.lit("truncated").alias("status")))
        leaves.append(stuck)
        nxt = (children.where(F.col("url").isNotNull())
               .select("job_id", "url", (F.col("depth") + 1).alias("depth"))
               .join(visited, ["job_id", "url"], "left_anti").distinct())
        # Cut the lineage of each level into the shared checkpoint folder.
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt.select("job_id", "url"))
        frontier = nxt
    out = leaves[0]
    for part in leaves[1:]:
        out = out.unionByName(part)
    w = Window.partitionBy("job_id", "url").orderBy("depth")
    return (out.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
            .select("job_id", "url", F.col("depth").cast("int").alias("depth"),
                    F.col("total_count").cast("long").alias("total_count"), "status"))
