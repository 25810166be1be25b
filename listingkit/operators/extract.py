"""Extraction jobs: a table of captured pages in, a table of records out.

Each job is one narrow ``mapInArrow`` stage: the pages are filtered and
projected natively first (status, URL kind), only the needed columns are
sent to Python, every page is parsed once, and raw strings come back in
Arrow batches.  Typing and cleaning then run as native expressions.
Pages are dealt over all cores first; joins happen on the extracted records.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.functions import extractors as X
from listingkit.functions import text as tx
from listingkit.functions.html import Node, parse, strip
from listingkit.operators import pages as PG
from listingkit.session import ship_package

S, L, I, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType()
ARR = T.ArrayType(T.StringType())

_ARROW = {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
          T.BooleanType: pa.bool_(), T.DoubleType: pa.float64(), T.TimestampNTZType: pa.timestamp("us")}


#: Records are sent on after so many characters of pages.
SENT_AFTER = 1 << 20


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.ArrayType):
        return pa.list_(_arrow_type(dtype.elementType))
    return _ARROW[type(dtype)]


def schema_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def reading_stage(reader: Callable[[dict], Iterable[dict]], schema: T.StructType, columns: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task of ``map_pages``: batches of pages in, batches of records out.

    A batch may hold thousands of pages.  Only one page at a time is unpacked,
    and records are sent on after every ``SENT_AFTER`` characters of pages, so
    the memory of a task doesn't grow with its batches.
    """
    names = schema.fieldNames()
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def records_of(page: dict) -> list[dict]:
        try:
            return list(reader(page))
        except Exception as error:  # whatever a page holds, the others are still read
            return [{**page, "error": f"{type(error).__name__}: {error}"}] if "error" in names else []

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, read = {n: [] for n in names}, 0
            for i in range(batch.num_rows):
                page = {c: batch.column(c)[i].as_py() for c in columns}
                for rec in records_of(page):
                    for n in names:
                        out[n].append(rec.get(n))
                read += len(page["html"] or "")
                if read >= SENT_AFTER:
                    yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)
                    out, read = {n: [] for n in names}, 0
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)
            del batch  # not to be held while the next one arrives
    return stage


def map_pages(pages: DataFrame, reader: Callable[[dict], Iterable[dict]], schema: T.StructType,
              columns: tuple[str, ...] = ("page_id", "url", "html"), where: Column | None = None) -> DataFrame:
    """Run ``reader`` on every page row (a dict of ``columns``) and collect the
    records it yields into a DataFrame of ``schema``.

    A page on which the reader fails never stops the job.  It gives one row
    with what is known of the page and the message as ``error`` if the schema
    has that column, and no row otherwise.  ``where`` chooses the pages; it
    can use their ``status``.
    """
    if where is not None:
        pages = PG.with_status(pages).where(where)
    ship_package(pages.sparkSession)
    # Reading a page takes far longer than moving it, and page files can be few and large.
    return pages.select(*columns).repartition("page_id").mapInArrow(reading_stage(reader, schema, columns), schema)


def tree(page: dict) -> Node:
    """The parsed page; readers of the same page share it."""
    if "tree" not in page:
        page["tree"] = parse(page["html"])
    return page["tree"]


FAILURE = schema_of(("extraction", S), ("page_id", L), ("url", S), ("error", S))


def page_failures(pages: DataFrame, extractions: dict[str, Callable[..., DataFrame]]) -> DataFrame:
    """``extraction, page_id, url, error`` for each page on which one of the extractions fails.

    An extraction takes the pages and the function that runs its reader.  All
    readers of a page run one after another, so it is moved and parsed once.
    """
    chosen, readers, needed = [], [], {"page_id", "url", "html"}
    for name, extraction in extractions.items():
        def note(some, reader, schema, columns=(), where=None):
            chosen.append(F.when(F.lit(True) if where is None else where, F.lit(len(readers))))
            readers.append((name, reader))
            needed.update(columns)
            return map_pages(some, reader, schema, columns or ("page_id", "url", "html"), where)
        extraction(pages, read=note)

    def check(page: dict) -> Iterable[dict]:
        for i in page["readers"]:
            name, reader = readers[i]
            try:
                list(reader(page))
            except Exception as error:
                yield {**page, "extraction": name, "error": f"{type(error).__name__}: {error}"}

    asked = PG.with_status(pages).withColumn("readers", F.array_compact(F.array(*chosen)))
    return map_pages(asked, check, FAILURE, (*sorted(needed), "readers"))


# -- search and category pages ---------------------------------------------

def _end_flags(rec: dict) -> Iterable[dict]:
    yield {"page_id": rec["page_id"], "is_end": X.is_end_page(tree(rec))}


def end_flags(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    """page_id and whether the page ends the local results."""
    return read(pages, _end_flags, schema_of(("page_id", L), ("is_end", B)))


def local_page_cutoff(pages: DataFrame) -> DataFrame:
    """Search pages up to and including each search's first end page.

    A page whose HTML holds none of the end-marker class names cannot be an
    end page, so only pages holding one are parsed; the rest are known not
    to end the results without leaving the JVM.
    """
    searches = pages.where(F.col("snapshot_id").isNotNull())
    html = F.col("html")
    may_end = F.lit(False)
    for marker in (*X.END_MARKERS, *X.NEXT_BUTTONS):
        may_end = may_end | html.contains(marker)
    flags = end_flags(searches.where(may_end))
    meta = searches.select("page_id", "snapshot_id", "source_no", "page_no")
    marked = meta.join(flags, "page_id", "left").withColumn("is_end", F.coalesce("is_end", F.lit(False)))
    return PG.keep_local_pages(marked)


def _totals(rec: dict) -> Iterable[dict]:
    t = X.page_totals(tree(rec), rec["url"] or "")
    yield {"page_id": rec["page_id"], **t}


def page_totals_extract(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    """Advertised ad count, last page number and end flag of search and category pages."""
    chosen = ~F.col("url").contains("/sale/") & ~F.col("url").contains("zapchasti_i_aksessuary") & PG.is_ok()
    raw = read(pages, _totals, schema_of(("page_id", L), ("count_text", S), ("submit_zero", B),
                                         ("last_page_text", S), ("is_end", B)), where=chosen)
    return raw.select(
        "page_id", _advertised_count("count_text").alias("advertised_count"),
        tx.all_digits_long("last_page_text").try_cast("int").alias("last_page_no"),
        "is_end")


def _advertised_count(text: str) -> Column:
    return F.coalesce(tx.all_digits_long(text), F.when(F.col("submit_zero"), F.lit(0).cast("long")))


def _marks(rec: dict) -> Iterable[dict]:
    for row in X.mark_rows(tree(rec)):
        yield {"page_id": rec["page_id"], **row, "mark": strip(row["mark"])}


def mark_count_extract(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    """One row per make listed with its count on a category page."""
    # Only pages holding a make row can yield rows; others never reach Python.
    listed = F.col("html").contains("popular-rubricator/links/row") & PG.is_ok()
    raw = read(pages, _marks, schema_of(("page_id", L), ("row_no", I), ("mark", S), ("count_text", S)), where=listed)
    return raw.select("page_id", "row_no", "mark",
                      tx.first_number(F.coalesce(F.col("count_text"), F.lit(""))).alias("count"))


def _category_marks(rec: dict) -> Iterable[dict]:
    root = tree(rec)
    totals = X.page_totals(root, rec["url"] or "")
    for row in X.mark_rows(root):
        yield {"page_id": rec["page_id"], "url": rec["url"], "captured_at": rec["captured_at"],
               "total_text": totals["count_text"], "submit_zero": totals["submit_zero"], **row, "mark": strip(row["mark"])}


def category_mark_counts(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    """Makes listed on category pages with their counts and the page's
    advertised total, from one reading of each page."""
    listed = F.col("html").contains("popular-rubricator/links/row") & PG.is_ok()
    raw = read(pages, _category_marks,
               schema_of(("page_id", L), ("url", S), ("captured_at", T.TimestampNTZType()), ("total_text", S),
                         ("submit_zero", B), ("row_no", I), ("mark", S), ("count_text", S)),
               columns=("page_id", "url", "captured_at", "html"), where=listed)
    return raw.select("page_id", "url", "captured_at", _advertised_count("total_text").alias("total_count"),
                      "row_no", "mark", tx.first_number(F.coalesce(F.col("count_text"), F.lit(""))).alias("count"))


def _category(rec: dict) -> Iterable[dict]:
    yield {"page_id": rec["page_id"], "url": rec["url"], "hrefs": X.category_hrefs(tree(rec))}


def category_link_extract(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    """Ordered subcategory links of board category pages; a page with none stands for itself."""
    chosen = F.col("snapshot_id").isNull() & F.col("url").contains("gruzoviki_i_spetstehnika") & PG.is_ok()
    raw = read(pages, _category, schema_of(("page_id", L), ("url", S), ("hrefs", ARR)), where=chosen)
    exploded = raw.select("page_id", "url", F.posexplode_outer("hrefs").alias("pos", "href"))
    return exploded.select(
        "page_id",
        (F.coalesce(F.col("pos"), F.lit(0)) + 1).cast("int").alias("link_no"),
        F.when(F.col("pos").isNull(), F.col("url")).otherwise(PG.absolute_board_link(F.col("href"))).alias("link"))


def _models(rec: dict) -> Iterable[dict]:
    hrefs = X.model_hrefs(tree(rec))
    if hrefs:
        yield {"page_id": rec["page_id"], "url": rec["url"], "captured_at": rec["captured_at"],
               "hrefs": [h for h in hrefs if h is not None]}


def model_links(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    """page_id, url, captured_at and the ordered model links (``hrefs``) of
    each make page that lists its models."""
    listed = PG.ok_pages(pages.where(F.col("html").contains(X.MODEL_LINK)))
    return read(listed, _models, schema_of(("page_id", L), ("url", S), ("captured_at", T.TimestampNTZType()),
                                                ("hrefs", ARR)), columns=("page_id", "url", "captured_at", "html"))


def _ad_count(rec: dict) -> Iterable[dict]:
    yield {"extractor": rec["extractor"], "captured_at": rec["captured_at"], "ads": X.ad_count(tree(rec), rec["extractor"])}


def layout_break_watch(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    """Per day and extractor: valid search pages, those without any ad, and all ads.

    A rising share of empty pages tells that a site changed its layout.
    """
    kind = PG.extractor_expr(F.col("site"), F.col("url"))
    searched = PG.ok_pages(pages.where("snapshot_id is not null and page_no is not null")).withColumn("extractor", kind).where("extractor is not null")
    counted = read(searched, _ad_count, schema_of(("extractor", S), ("captured_at", T.TimestampNTZType()), ("ads", L)),
                   columns=("page_id", "url", "extractor", "captured_at", "html"))
    return counted.groupBy("extractor", F.to_date("captured_at").alias("capture_date")).agg(
        F.count("*").alias("pages"), F.count_if(F.col("ads") == 0).alias("empty_pages"), F.sum("ads").alias("ads"))


# -- ad pages ----------------------------------------------------------------

def _description(rec: dict) -> Iterable[dict]:
    yield {"page_id": rec["page_id"], "link": rec["url"], "description": X.description(tree(rec))}


def description_extract(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    chosen = PG.ok_pages(pages).where(F.col("url").contains("/sale/"))
    return read(chosen, _description, schema_of(("page_id", L), ("link", S), ("description", S)))


SALE_SCHEMA = T.StructType([T.StructField("sale-data-attributes", T.StructType([
    T.StructField("markName", S), T.StructField("modelName", S), T.StructField("price", L),
    T.StructField("power", I), T.StructField("transmission", S), T.StructField("engine-type", S),
    T.StructField("year", I)]))])


def sale_attribute_map(raw_json: Column) -> dict[str, Column]:
    """Fields of the sale attributes JSON by output name; invalid JSON gives
    NULL in all, a missing or mistyped field NULL in that one."""
    attrs = F.from_json(raw_json, SALE_SCHEMA).getField("sale-data-attributes")
    names = {"mark": "markName", "model": "modelName", "price": "price", "power": "power",
             "transmission": "transmission", "engine_type": "engine-type", "year": "year"}
    return {out: attrs.getField(src) for out, src in names.items()}


def unpack_sale_attributes(raw_json: Column) -> list[Column]:
    return [c.alias(n) for n, c in sale_attribute_map(raw_json).items()]


def valid_json(text: str) -> bool:
    """True for strict JSON; Spark's reader also takes single quotes and
    ignores what follows the first object."""
    try:
        json.loads(text)
    except (ValueError, RecursionError):
        return False
    return True


def _sale(rec: dict) -> Iterable[dict]:
    raw = X.sale_attributes(tree(rec))
    if raw is not None:
        yield {"page_id": rec["page_id"], "sale_json": raw if valid_json(raw) else None}


def sale_attribute_unpack(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    chosen = PG.ok_pages(pages).where(F.col("url").contains("/sale/") & F.col("html").contains("sale-data-attributes"))
    raw = read(chosen, _sale, schema_of(("page_id", L), ("sale_json", S)))
    return raw.select("page_id", *unpack_sale_attributes(F.col("sale_json")))


SPEC_FIELDS = ("body", "engine", "drive", "color", "vin", "complectation")
DISCOUNT_FIELDS = ("trade_in", "credit", "insurance", "max_discount")


def _specs(rec: dict) -> Iterable[dict]:
    cells = X.spec_cells(tree(rec))
    yield {"page_id": rec["page_id"], **{k: strip(v) for k, v in cells.items()}}


def spec_column_map() -> dict[str, Column]:
    """Typed specification columns from the raw labelled texts, by name."""
    first_word = F.get(F.split(F.col("engine"), "[ \t\n\u00a0\u2009]+"), 0)
    cols = {c: F.col(c) for c in ("body", "engine")}
    cols["volume"] = F.when(first_word.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), first_word.try_cast("double"))
    cols.update({c: F.col(c) for c in ("drive", "color", "vin", "complectation")})
    cols["run"] = tx.all_digits_long("run_text")
    cols.update({c: tx.all_digits_long(f"{c}_text") for c in DISCOUNT_FIELDS})
    return cols


SPEC_RAW = schema_of(("page_id", L), *[(c, S) for c in SPEC_FIELDS], ("run_text", S),
                     *[(f"{c}_text", S) for c in DISCOUNT_FIELDS])


def ad_spec_columns(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    chosen = PG.ok_pages(pages).where(F.col("url").contains("/sale/"))
    raw = read(chosen, _specs, SPEC_RAW)
    return raw.select("page_id", *[c.alias(n) for n, c in spec_column_map().items()])


def _contact(rec: dict) -> Iterable[dict]:
    c = X.contact(tree(rec)) if rec["status"] == "ok" else {"has_button": None, "phone_text": None}
    yield {"page_id": rec["page_id"], "link": rec["url"], "status_in": rec["status"], **c,
           "phone_text": strip(c["phone_text"]), "captured_at": rec["captured_at"]}


def contact_records(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    """Phone, sold or failed look-up from captured ad pages, with capture time."""
    raw = read(pages, _contact, schema_of(("page_id", L), ("link", S), ("status_in", S), ("has_button", B),
                                          ("phone_text", S), ("captured_at", T.TimestampNTZType())),
               columns=("page_id", "url", "html", "status", "captured_at"), where=F.col("url").contains("/sale/"))
    status = (F.when(F.col("status_in") != "ok", F.lit("error"))
              .when(~F.col("has_button"), F.lit("sold"))
              .when(F.col("phone_text").isNotNull(), F.lit("ok"))
              .otherwise(F.lit("error")))
    return raw.select("page_id", "link", F.when(status == "ok", F.col("phone_text")).alias("phone"),
                      status.alias("status"), "captured_at")


def contact_extract(pages: DataFrame) -> DataFrame:
    return contact_records(pages).drop("captured_at")


# -- listing cards -----------------------------------------------------------

# Icon and class markers of paid promotions inside a card's place block.
PREMIUM_MARKERS = ("IconSvg_vas-premium", "IconSvg_vas-icon-top-small", "IconSvg_name_SvgVasIconTopSmall")
RAISED_MARKERS = ("IconSvg_vas-icon-fresh", "IconSvg_name_SvgVasIconFresh", "MetroListPlace__content ")
PREMIUM = "премиум"
RAISED = "поднятие в поиске"


def promotions(place_html: Column) -> Column:
    def any_of(markers: tuple[str, ...]) -> Column:
        cond = F.lit(False)
        for m in markers:
            cond = cond | place_html.contains(m)
        return cond
    return F.array_compact(F.array(F.when(any_of(PREMIUM_MARKERS), F.lit(PREMIUM)),
                                   F.when(any_of(RAISED_MARKERS), F.lit(RAISED))))


def photo_count(more_text: Column, slides: Column) -> Column:
    return F.when(more_text.isNotNull(), tx.all_digits_long(more_text).try_cast("int")).otherwise(slides)


def _promotions(rec: dict) -> Iterable[dict]:
    for i, card in enumerate(X.card_promotions(tree(rec)), start=1):
        yield {"page_id": rec["page_id"], "card_no": i, **card}


def card_promotions(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    routed = PG.ok_pages(pages).where(
        PG.extractor_expr(F.col("site"), F.col("url")).isin("autoru_cards", "autoru_commercial")
        & F.col("snapshot_id").isNotNull() & F.col("html").contains(X.CARD))
    raw = read(routed, _promotions, schema_of(("page_id", L), ("card_no", I), ("link", S), ("place_html", S),
                                                   ("tags", ARR), ("more_text", S), ("slides", I)))
    return raw.select("page_id", "card_no", "link", promotions(F.col("place_html")).alias("services"), "tags",
                      photo_count(F.col("more_text"), F.col("slides")).alias("photos"))


def _goods(rec: dict) -> Iterable[dict]:
    for i, item in enumerate(X.goods_items(tree(rec)), start=1):
        yield {"page_id": rec["page_id"], "item_no": i, **{k: strip(v) for k, v in item.items()}}


def goods_extract(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    chosen = F.col("url").contains("zapchasti_i_aksessuary") & F.col("html").contains("data-marker") & PG.is_ok()
    raw = read(pages, _goods, schema_of(("page_id", L), ("item_no", I), ("title", S), ("dealer", S), ("price_text", S),
                                        ("geo", S), ("href", S), ("description", S)), where=chosen)
    return raw.select(
        "page_id", "item_no", "title", F.coalesce(F.col("dealer"), F.lit("")).alias("dealer"),
        tx.all_digits_long("price_text").alias("price"), "geo",
        PG.absolute_board_link(F.col("href")).alias("link"), "description")


def _links(rec: dict) -> Iterable[dict]:
    for i, href in enumerate(X.ad_hrefs(tree(rec), rec["url"] or ""), start=1):
        yield {"page_id": rec["page_id"], "url": rec["url"], "link_no": i, "href": href}


def ad_link_extract(pages: DataFrame, read: Callable[..., DataFrame] = map_pages) -> DataFrame:
    """Ordered ad links of cabinet, auto-site listing and board car-search pages."""
    u = F.col("url")
    h = F.col("html")
    holds_links = (h.contains("OfferSnippetRoyalSpec__title") | h.contains("iva-item-sliderLink")
                   | h.contains(X.CARD_TITLE))
    chosen = (u.contains("cabinet") | u.contains("agency") | u.contains("avtomobili") | u.contains("/cars/")) & holds_links & PG.is_ok()
    raw = read(pages, _links, schema_of(("page_id", L), ("url", S), ("link_no", I), ("href", S)), where=chosen)
    is_board = (F.col("url").startswith(PG.BOARD_HOST) & F.col("url").contains("avtomobili")
                & ~F.col("url").contains("cabinet") & ~F.col("url").contains("agency"))
    return raw.select("page_id", "link_no",
                        F.when(is_board, PG.absolute_board_link(F.col("href"))).otherwise(F.col("href")).alias("link"))
