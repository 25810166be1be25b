"""Ad records from captured pages: listing cards, board car ads, ad details.

The Python stage of each job only returns the raw texts of a card; the
modification string, model name, year, VAT flag, availability, condition,
promotions and photo count are composed afterwards with native
expressions.  The result has the stored-ad schema, so the listing, offer
and report jobs run unchanged on ads extracted from pages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingkit.functions import extractors as X
from listingkit.functions import text as tx
from listingkit.operators import extract as E
from listingkit.operators import pages as PG
from listingkit.operators.market import url_prefixes
from listingkit.session import work_dir

S, L, I, B, ARR = E.S, E.L, E.I, E.B, E.ARR

RAW_AD_COLUMNS = [
    "snapshot_id", "seq", "mark_model", "complectation", "modification", "year", "dealer",
    "price_with_discount", "price_no_discount", "with_nds", "link", "condition", "in_stock",
    "services", "tags", "photos", "error", "ingested_at",
]

# Defaults of availability when a card shows none, per site.
AUTO_DEFAULT_STOCK = "В наличии"
BOARD_DEFAULT_STOCK = "На заказ"
ENGINE_HOURS = "моточас"
VAT_MARK = "с НДС"
NEW_CONDITION = "новый"

PAGE_COLUMNS = ("page_id", "snapshot_id", "source_no", "page_no", "captured_at", "url", "html")


# Cards are ranked in buckets of this many numbers: 64 pages.
SEQ_BUCKET = 1 << 26


def card_seq(source_no: Column, page_no: Column, item_no: Column) -> Column:
    """Order of a card within its snapshot: source, then page, then item; a
    page that could not be read stands before the page's first card."""
    return ((F.coalesce(source_no, F.lit(0)).cast("long") * F.lit(1 << 40))
            + (F.coalesce(page_no, F.lit(0)).cast("long") * F.lit(1 << 20)) + F.coalesce(item_no, F.lit(0)).cast("long"))


def _slashes(*parts: Column) -> Column:
    """Parts joined with '/', every '/' then set off by exactly one space on
    each side (a part that already holds ' / ' keeps single spaces)."""
    return F.regexp_replace(F.concat_ws("/", *parts), "[ \u00a0\u2009]*/[ \u00a0\u2009]*", " / ")


# -- auto-site result cards --------------------------------------------------

AUTO_RAW = E.schema_of(
    ("page_id", L), ("snapshot_id", S), ("source_no", I), ("page_no", I), ("captured_at", E.T.TimestampNTZType()),
    ("card_no", I), ("link", S), ("mark_model", S), ("first_cells", ARR), ("second_cells", ARR),
    ("commercial", B), ("year", S), ("prices", ARR), ("with_nds", B), ("km_age", S), ("stock", S),
    ("dealer", S), ("place_html", S), ("tags", ARR), ("more_text", S), ("slides", I), ("error", S))


def _auto_reader(commercial: bool):
    def read(rec: dict) -> Iterable[dict]:
        meta = {k: rec[k] for k in ("page_id", "snapshot_id", "source_no", "page_no", "captured_at")}
        for i, card in enumerate(X.autoru_cards(E.tree(rec), commercial), start=1):
            error = None if card["link"] is not None else "card without title link"
            yield {**meta, "card_no": i, **card, "error": error}
    return read


def autoru_cards(pages: DataFrame, commercial: bool = False, read: Callable[..., DataFrame] = E.map_pages) -> DataFrame:
    """Raw ads of auto-site listing pages (car or commercial layout)."""
    raw = read(pages, _auto_reader(commercial), AUTO_RAW, columns=PAGE_COLUMNS)
    return compose_auto_cards(raw, F.lit(commercial))


def compose_auto_cards(raw: DataFrame, commercial: Column) -> DataFrame:
    """Stored-ad columns from the raw texts of auto-site cards."""
    first, second = F.col("first_cells"), F.col("second_cells")
    modification = F.when(commercial, F.array_join(first, " / ")).otherwise(
        F.lower(_slashes(F.get(first, 2), F.get(first, 0), F.get(first, 1), F.get(second, 0))))
    ok = F.col("error").isNull()

    def content(c: Column) -> Column:
        return F.when(ok, c)

    return raw.select(
        "snapshot_id", card_seq(F.col("source_no"), F.col("page_no"), F.col("card_no")).alias("seq"),
        content(F.col("mark_model")).alias("mark_model"),
        content(F.when(F.col("link").contains("new"), F.coalesce(F.get(second, 1), F.lit("")))
                .otherwise(F.lit(""))).alias("complectation"),
        content(modification).alias("modification"),
        content(F.col("year")).alias("year"),
        content(F.coalesce(F.col("dealer"), F.lit(""))).alias("dealer"),
        content(F.get(F.col("prices"), 0)).alias("price_with_discount"),
        content(F.coalesce(F.get(F.col("prices"), 1), F.get(F.col("prices"), 0))).alias("price_no_discount"),
        content(F.col("with_nds")).alias("with_nds"),
        content(F.col("link")).alias("link"),
        content(F.col("km_age")).alias("condition"),
        content(F.coalesce(tx.plain_spaces("stock"), F.lit(AUTO_DEFAULT_STOCK))).alias("in_stock"),
        content(E.promotions(F.col("place_html"))).alias("services"),
        content(F.col("tags")).alias("tags"),
        content(E.photo_count(F.col("more_text"), F.col("slides"))).alias("photos"),
        "error", F.col("captured_at").alias("ingested_at"),
    )


# -- board commercial cards --------------------------------------------------

BOARD_CARD_RAW = E.schema_of(
    ("page_id", L), ("snapshot_id", S), ("source_no", I), ("page_no", I), ("captured_at", E.T.TimestampNTZType()),
    ("card_no", I), ("title", S), ("params", S), ("dealer", S), ("price_text", S), ("badge", S), ("href", S),
    ("link_title", S), ("error", S))


def _board_card_reader(rec: dict) -> Iterable[dict]:
    meta = {k: rec[k] for k in ("page_id", "snapshot_id", "source_no", "page_no", "captured_at")}
    for i, card in enumerate(X.avito_cards(E.tree(rec)), start=1):
        error = None if card["title"] is not None and card["price_text"] is not None else "card without title or price"
        yield {**meta, "card_no": i, **card, "error": error}


def avito_cards(pages: DataFrame, read: Callable[..., DataFrame] = E.map_pages) -> DataFrame:
    """Raw ads of board commercial-vehicle search pages."""
    return compose_board_cards(read(pages, _board_card_reader, BOARD_CARD_RAW, columns=PAGE_COLUMNS))


def compose_board_cards(raw: DataFrame) -> DataFrame:
    """Stored-ad columns from the raw texts of board commercial cards."""
    params = F.coalesce(F.col("params"), F.lit(""))
    hours = params.contains(ENGINE_HOURS)
    pieces = F.split(params, ",", -1)
    title = F.split(F.col("title"), ",", -1)
    badge = F.col("badge")
    ok = F.col("error").isNull()

    def content(c: Column) -> Column:
        return F.when(ok, c)

    price = tx.all_digits_long("price_text").cast("string")
    after_quote = F.substring_index(F.col("link_title"), "»", -1)
    return raw.select(
        "snapshot_id", card_seq(F.col("source_no"), F.col("page_no"), F.col("card_no")).alias("seq"),
        content(F.get(title, 0)).alias("mark_model"),
        content(F.lit("")).alias("complectation"),
        content(F.lower(F.when(hours, F.coalesce(F.get(pieces, 1), F.lit(""))).otherwise(params))).alias("modification"),
        content(F.element_at(title, -1)).alias("year"),
        content(F.coalesce(F.col("dealer"), F.lit(""))).alias("dealer"),
        content(price).alias("price_with_discount"),
        content(price).alias("price_no_discount"),
        content(F.col("price_text").contains(VAT_MARK)).alias("with_nds"),
        content(PG.absolute_board_link(F.col("href"))).alias("link"),
        content(F.when(hours, F.get(pieces, 0)).otherwise(F.lit(NEW_CONDITION))).alias("condition"),
        content(F.when(badge.isNull(), F.lit(BOARD_DEFAULT_STOCK))
                .when(badge.contains(tx.IN_STOCK), F.lit(tx.IN_STOCK)).otherwise(badge)).alias("in_stock"),
        content(F.array().cast("array<string>")).alias("services"),
        content(F.array().cast("array<string>")).alias("tags"),
        content(F.when(F.col("link_title").contains("»"),
                       tx.all_digits_long(after_quote).try_cast("int"))).alias("photos"),
        "error", F.col("captured_at").alias("ingested_at"),
    )


# -- board car ad pages ------------------------------------------------------

BOARD_CAR_RAW = E.schema_of(
    ("page_id", L), ("url", S), ("title", S), *[(k, S) for k in X.BOARD_LABELS], ("price_text", S),
    ("list_price", S), ("condition", S), ("badge", S), ("dealer", S), ("gallery_items", I))


def _board_car_reader(rec: dict) -> Iterable[dict]:
    fields = X.avito_car(E.tree(rec))
    if fields is not None:
        yield {"page_id": rec["page_id"], "url": rec["url"], **fields}


def avito_car_ads(pages: DataFrame, read: Callable[..., DataFrame] = E.map_pages) -> DataFrame:
    """One raw ad per board car ad page, keyed by the page URL as ``link``."""
    return compose_board_car_ads(read(pages, _board_car_reader, BOARD_CAR_RAW,
                                      columns=("page_id", "url", "html")))


def compose_board_car_ads(raw: DataFrame) -> DataFrame:
    """Stored-ad columns (without position) from the raw texts of board car ad pages."""
    generation = F.trim(F.substring_index(F.coalesce(F.col("generation"), F.lit("")), "(", 1))
    model = F.get(F.split(F.col("title"), ",", -1), 0)
    power = F.regexp_extract(F.coalesce(F.col("engine"), F.lit("")), r"\((.*?)\)", 1)
    body = F.replace(F.col("body"), F.lit("-дверный"), F.lit(" дв."))
    capacity = F.coalesce(F.col("capacity"), F.lit("0"))
    return raw.select(
        "page_id", F.col("url").alias("link"),
        F.when(generation == "", model).otherwise(F.concat_ws(" ", model, generation)).alias("mark_model"),
        F.col("complectation"),
        F.lower(_slashes(body, capacity, power, F.col("engine_type"), F.col("transmission"), F.col("drive")))
        .alias("modification"),
        F.col("year"), F.coalesce(F.col("dealer"), F.lit("")).alias("dealer"),
        F.col("price_text").alias("price_with_discount"), F.col("list_price").alias("price_no_discount"),
        F.lit(False).alias("with_nds"), "condition",
        F.coalesce(F.col("badge"), F.lit(BOARD_DEFAULT_STOCK)).alias("in_stock"),
        F.array().cast("array<string>").alias("services"), F.array().cast("array<string>").alias("tags"),
        F.coalesce(F.col("gallery_items"), F.lit(1)).alias("photos"),
    )


# One pass over all routed pages: every page yields its end flag, and ok
# pages also yield their records, tagged by kind.
PASS_SCHEMA = E.schema_of(
    ("kind", S), ("page_id", L), ("snapshot_id", S), ("source_no", I), ("page_no", I),
    ("captured_at", E.T.TimestampNTZType()), ("is_end", B), ("card_no", I), ("commercial", B),
    *[(f.name, f.dataType) for f in AUTO_RAW.fields if f.name not in
      ("page_id", "snapshot_id", "source_no", "page_no", "captured_at", "card_no", "commercial")],
    *[(f.name, f.dataType) for f in BOARD_CARD_RAW.fields if f.name not in
      ("page_id", "snapshot_id", "source_no", "page_no", "captured_at", "card_no", "dealer", "error")],
    *[(f.name, f.dataType) for f in BOARD_CAR_RAW.fields if f.name not in
      ("page_id", "title", "price_text", "dealer", "badge", "year")],
    ("link_no", I),
)


def _page_pass(rec: dict) -> Iterable[dict]:
    meta = {k: rec[k] for k in ("page_id", "snapshot_id", "source_no", "page_no", "captured_at")}
    if rec["status"] != "ok" and not any(marker in rec["html"] for marker in (*X.END_MARKERS, *X.NEXT_BUTTONS)):
        # Nothing on the page can end the results, so it need not be parsed.
        yield {"kind": "page", **meta, "is_end": False}
        return
    root = E.tree(rec)
    yield {"kind": "page", **meta, "is_end": X.is_end_page(root)}
    if rec["status"] != "ok":
        return
    kind = rec["extractor"]
    if kind in ("autoru_cards", "autoru_commercial"):
        commercial = kind == "autoru_commercial"
        for i, card in enumerate(X.autoru_cards(root, commercial), start=1):
            error = None if card["link"] is not None else "card without title link"
            yield {"kind": "auto_card", **meta, "card_no": i, **card, "error": error}
    elif kind == "avito_cards":
        for i, card in enumerate(X.avito_cards(root), start=1):
            error = None if card["title"] is not None and card["price_text"] is not None else "card without title or price"
            yield {"kind": "board_card", **meta, "card_no": i, **card, "error": error}
    elif kind == "avito_cars" and rec["page_no"] is not None:
        for i, href in enumerate(X.ad_hrefs(root, rec["url"] or ""), start=1):
            yield {"kind": "board_link", **meta, "link_no": i, "href": href}
    elif kind == "avito_cars":
        fields = X.avito_car(root)
        if fields is not None:
            yield {"kind": "board_ad", **meta, "url": rec["url"], **fields}


def routed_pages(pages: DataFrame) -> DataFrame:
    """Search pages of known sites with their extractor and status."""
    return (pages.where(F.col("snapshot_id").isNotNull())
            .withColumn("extractor", PG.extractor_expr(F.col("site"), F.col("url")))
            .where(F.col("extractor").isNotNull())
            .withColumn("status", PG.page_status_expr(F.col("site"), F.col("url"), F.col("html"))))


def page_pass(pages: DataFrame) -> DataFrame:
    """One Python pass over routed search pages: every page yields its end
    flag (kind ``page``), and ok pages also yield their records (kinds
    ``auto_card``, ``board_card``, ``board_link`` and ``board_ad``)."""
    return E.map_pages(routed_pages(pages), _page_pass, PASS_SCHEMA,
                       columns=(*PAGE_COLUMNS, "extractor", "status"))


def ads_from_pass_rows(rows: DataFrame) -> DataFrame:
    """Raw ads from the records of a page pass.

    The local cut-off is a window over these narrow rows per (snapshot,
    source), and board car links are matched to their ad pages with an
    equi-join on the extracted records.  Ranking happens later on the union.
    """
    first_end = F.min(F.when((F.col("kind") == "page") & F.col("is_end"), F.col("page_no"))).over(
        Window.partitionBy("snapshot_id", "source_no"))
    kept = (rows.withColumn("_first_end", first_end)
            .where((F.col("kind").isNull() | (F.col("kind") != "page"))
                   & (F.col("_first_end").isNull() | F.col("page_no").isNull()
                      | (F.col("page_no") <= F.col("_first_end")))))
    # A row without a kind stands for a page that could not be read.
    auto = compose_auto_cards(kept.where("kind is null or kind = 'auto_card'"), F.coalesce("commercial", F.lit(False)))
    board = compose_board_cards(kept.where(F.col("kind") == "board_card"))
    links = kept.where(F.col("kind") == "board_link").select(
        "snapshot_id", "source_no", "page_no", "link_no", "captured_at",
        PG.absolute_board_link(F.col("href")).alias("link"))
    board_ads = kept.where(F.col("kind") == "board_ad")
    ads = compose_board_car_ads(board_ads).join(board_ads.select("page_id", "snapshot_id"), "page_id").drop("page_id")
    cars = _match_board_links(links, ads)
    return auto.select(*RAW_AD_COLUMNS).unionByName(board.select(*RAW_AD_COLUMNS)).unionByName(cars)


def ads_from_pages(pages: DataFrame) -> DataFrame:
    """Raw ads of every routed snapshot, parsing each page exactly once.

    The pass output (records only, no HTML) feeds several branches, so it is
    checkpointed to the shared folder first.
    """
    work_dir(pages.sparkSession)
    return ads_from_pass_rows(page_pass(pages).checkpoint(eager=True))


def _match_board_links(links: DataFrame, ads: DataFrame) -> DataFrame:
    """Each board search link, in order, with its ad page's fields; an error
    row when the ad page is missing or unusable."""
    joined = links.join(ads, ["snapshot_id", "link"], "left")
    missing = F.col("mark_model").isNull() & F.col("dealer").isNull()
    return joined.select(
        "snapshot_id", card_seq(F.col("source_no"), F.col("page_no"), F.col("link_no")).alias("seq"),
        *[F.when(~missing, F.col(c)).alias(c) for c in RAW_AD_COLUMNS
          if c not in ("snapshot_id", "seq", "error", "ingested_at")],
        F.when(missing, F.lit("ad page missing or unusable")).alias("error"),
        F.col("captured_at").alias("ingested_at"),
    ).select(*RAW_AD_COLUMNS)


# -- auto-site ad detail pages -----------------------------------------------

DETAIL_RAW = E.schema_of(
    ("page_id", L), ("url", S), ("sale_json", S), *[(c, S) for c in E.SPEC_FIELDS], ("run_text", S),
    *[(f"{c}_text", S) for c in E.DISCOUNT_FIELDS], ("description", S), ("tags", ARR), ("in_stock", S))

DETAIL_COLUMNS = [
    "mark", "model", "complectation", "price", "body", "volume", "power", "transmission", "engine_type",
    "drive", "year", "color", "description", "vin", "trade_in", "credit", "insurance", "max_discount",
    "condition", "run", "tags", "in_stock", "link",
]


def _detail_reader(rec: dict) -> Iterable[dict]:
    root = E.tree(rec)
    cells = {k: (v.strip() if isinstance(v, str) else v) for k, v in X.autoru_detail(root).items()}
    yield {"page_id": rec["page_id"], "url": rec["url"], "sale_json": X.sale_attributes(root), **cells}


def autoru_details(pages: DataFrame, read: Callable[..., DataFrame] = E.map_pages) -> DataFrame:
    """Twenty-two fields and the link of each auto-site ad page."""
    raw = read(pages, _detail_reader, DETAIL_RAW)
    url = F.col("url")
    condition = (F.when(url.contains("new"), F.lit("новая")).when(url.contains("used"), F.lit("с пробегом"))
                 .otherwise(F.lit("")))
    cols = {**E.sale_attribute_map(F.col("sale_json")), **E.spec_column_map(),
            "condition": condition, "link": url, "description": F.col("description"),
            "tags": F.col("tags"), "in_stock": F.col("in_stock")}
    return raw.select("page_id", *[cols[c].alias(c) for c in DETAIL_COLUMNS])


def ad_details_report(tasks: DataFrame, pages: DataFrame) -> DataFrame:
    """Per active detail task, one row of details per ad reached from its
    start links, in the order the links were found."""
    from listingkit.operators.jobs import task_link_explode

    starts = task_link_explode(tasks).withColumnRenamed("link", "start")
    keyed = pages.select("page_id", "page_no", F.explode(url_prefixes(F.col("url"))).alias("start"))
    start_pages = starts.join(keyed, "start", "inner").select("job_id", "name", "link_no", "page_id", "page_no")
    link_pages = pages.join(start_pages.select("page_id"), "page_id", "left_semi")
    found = E.ad_link_extract(link_pages).withColumnRenamed("link_no", "pos").join(start_pages, "page_id")
    first_seen = found.groupBy("job_id", "name", "link").agg(
        F.min(F.struct("link_no", F.col("page_no"), "page_id", "pos")).alias("_order"))
    ad_pages = PG.ok_pages(pages.where(F.col("url").contains("/sale/")))
    latest = ad_pages.groupBy("url").agg(F.max_by("page_id", F.struct("captured_at", "page_id")).alias("page_id"))
    details = autoru_details(ad_pages.join(latest.select("page_id"), "page_id", "left_semi")).drop("page_id")
    return (first_seen.join(details, "link", "inner")
            .select("job_id", "name", "_order", *DETAIL_COLUMNS))
