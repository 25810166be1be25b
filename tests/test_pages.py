"""Page jobs on small pages built here.

All pages, names, phone numbers and prices below are made up for the test;
they only imitate the markup the extractors read.
"""

from __future__ import annotations

import datetime as dt

import pytest

from listingkit.operators import extract as E
from listingkit.operators import pages as PG
from listingkit.operators import market as M
from listingkit.sources.tables import PAGE_CAPTURES

NBSP = "\u00a0"
T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def page(page_id, url, body, site="авито", snapshot_id=None, source_no=None, page_no=None,
         title="Страница", captured_at=T0, closed=True):
    html = f"<html><head><title>{title}</title></head><body>{body}</body>"
    if closed:
        html += "</html>"
    return (page_id, snapshot_id, site, url, source_no, page_no, captured_at, html)


@pytest.fixture()
def pages_of(spark):
    def make(*rows):
        return spark.createDataFrame(list(rows), PAGE_CAPTURES)
    return make


def by_id(df, key="page_id"):
    return {r[key]: r for r in df.collect()}


def test_white_space_of_any_length_may_follow_a_complete_page(spark):
    endings = {"</html>": True, "</HTML>\r\n": True, "</html>" + " \n" * PG.END_BYTES: True, "</html>" + "\t" * (PG.END_BYTES - 3): True,
               "</html" + " " * PG.END_BYTES: False, "</html>" + "я" * PG.END_BYTES: False, "": False, None: None}
    rows = spark.createDataFrame([(e,) for e in endings], "html string")
    assert {r.html: r.complete for r in rows.select("html", PG.is_complete(rows.html).alias("complete")).collect()} == endings


def test_page_status_rules(pages_of):
    df = pages_of(
        page(1, "https://board.example/a", "ok"),
        page(2, "https://board.example/b", "x", title="404 Страница не найдена"),
        page(3, "https://board.example/c", "<h1><span>Такой страницы</span> нет</h1>"),
        page(4, "https://board.example/d", "x", title="Капча: подтвердите, что вы не робот"),
        page(5, "https://auto.example/auth/?r=x", "x", site="авто.ру"),
        page(6, "https://board.example/auth", "x"),
        page(7, "https://board.example/e", "Объявление снято с публикации"),
        page(8, "https://board.example/f", "<div>cut off", closed=False),
        page(9, "https://board.example/g", "x", title="Ошибка 404"),
        page(10, "https://auto.example/x", "Войдите, чтобы пользоваться сервисом дальше", site="автору"),
    )
    got = {r.page_id: r.status for r in PG.page_status(df).collect()}
    assert got == {1: "ok", 2: "not_found", 3: "not_found", 4: "challenge", 5: "login_wall", 6: "ok",
                   7: "withdrawn", 8: "truncated", 9: "ok", 10: "login_wall"}


def test_page_routing(pages_of):
    df = pages_of(
        page(1, "https://auto.example/city/cars/aster/new/?page=1", "", site="авто.ру", snapshot_id="s"),
        page(2, "https://auto.example/city/lcv/aster/new/?page=1", "", site="автору", snapshot_id="s"),
        page(3, "https://auto.example/cabinet/sales/?dealer=1", "", site="авто.ру", snapshot_id="s"),
        page(4, "https://board.example/city/avtomobili/novyy/aster?p=1", "", snapshot_id="s"),
        page(5, "https://board.example/city/gruzoviki_i_spetstehnika/aster?p=1", "", snapshot_id="s"),
        page(6, "https://board.example/city/avtomobili/x", "", site="Авито", snapshot_id="s"),
        page(7, "https://auto.example/city/cars/aster/new/", "", site="авто.ру"),
    )
    got = {r.page_id: r.extractor for r in PG.page_routing(df).collect()}
    assert got == {1: "autoru_cards", 2: "autoru_commercial", 3: "cabinet", 4: "avito_cars", 5: "avito_cards"}


def test_page_totals(pages_of):
    df = pages_of(
        page(1, "https://board.example/c1", f'<span data-marker="page-title/count">1{NBSP}234 567</span>'),
        page(2, "https://board.example/c2",
             '<button data-marker="search-filters/submit-button"> Показать объявления </button>'),
        page(3, "https://board.example/c3", "<p>no counter</p>"),
        page(4, "https://auto.example/x/cars/y/", '<span class="ButtonWithLoader__content">Показать 3 348 предложений</span>'
             '<a class="ListingPagination__page">1</a><a class="ListingPagination__page">7</a>'
             '<a class="Button ListingPagination__next Button_disabled">Дальше</a>', site="авто.ру"),
        page(5, "https://auto.example/cars/new/sale/x/", "detail page", site="авто.ру"),
        page(6, "https://board.example/c4", '<span data-marker="page-title/count">много</span>'),
    )
    got = by_id(E.page_totals_extract(df))
    assert set(got) == {1, 2, 3, 4, 6}
    assert (got[1].advertised_count, got[1].is_end) == (1234567, False)
    assert got[2].advertised_count == 0
    assert got[3].advertised_count is None
    assert (got[4].advertised_count, got[4].last_page_no, got[4].is_end) == (3348, 7, True)
    assert got[6].advertised_count is None


def test_mark_counts_and_category_links(pages_of):
    rows = ('<div data-marker="popular-rubricator/links">'
            '<div data-marker="popular-rubricator/links/row"><a data-marker="popular-rubricator/link" href="/c/g/aster"> Aster </a>'
            f'<span data-marker="popular-rubricator/count">1 234{NBSP}567 объявлений</span></div>'
            '<div data-marker="popular-rubricator/links/row"><a data-marker="popular-rubricator/link" href="https://board.example/c/g/brenna">Brenna</a>'
            '<span data-marker="popular-rubricator/count">нет</span></div></div>')
    df = pages_of(
        page(1, "https://board.example/c/gruzoviki_i_spetstehnika/g", rows),
        page(2, "https://board.example/c/gruzoviki_i_spetstehnika/h", "<p>empty</p>"),
        page(3, "https://board.example/c/gruzoviki_i_spetstehnika/s", rows, snapshot_id="s"),
    )
    marks = sorted((r.page_id, r.row_no, r.mark, r["count"]) for r in E.mark_count_extract(df).collect())
    assert marks == [(1, 1, "Aster", 1234567), (1, 2, "Brenna", 0), (3, 1, "Aster", 1234567), (3, 2, "Brenna", 0)]
    links = sorted((r.page_id, r.link_no, r.link) for r in E.category_link_extract(df).collect())
    assert links == [(1, 1, "https://board.example/c/g/aster"), (1, 2, "https://board.example/c/g/brenna"),
                     (2, 1, "https://board.example/c/gruzoviki_i_spetstehnika/h")]


def test_description_keeps_span_text_once(pages_of):
    df = pages_of(
        page(1, "https://auto.example/cars/new/sale/a/", '<div class="CardDescriptionHTML"><span>a</span><br>b<span>c</span></div>',
             site="авто.ру"),
        page(2, "https://auto.example/cars/new/sale/b/",
             '<div class="CardDescriptionHTML"><span>x<span>y</span></span><br/><p>z</p></div>', site="авто.ру"),
        page(3, "https://auto.example/cars/new/sale/c/", "<p>none</p>", site="авто.ру"),
    )
    got = {r.page_id: r.description for r in E.description_extract(df).collect()}
    assert got == {1: "a\nc", 2: "xy\n", 3: None}


def test_goods_cards(pages_of):
    body = ('<div data-marker="item"><h3 itemprop="name"> Масло 5W-30 </h3>'
            '<div class="iva-item-sellerInfo-x"><p>Магазин</p></div>'
            f'<p data-marker="item-price">1{NBSP}650 ₽</p><meta itemprop="description" content="desc">'
            '<div class="geo-root-Ab"><span>Город</span></div><a itemprop="url" href="/c/z/oil_1"></a></div>'
            '<div data-marker="item"><h3 itemprop="name">Фильтр</h3><p data-marker="item-price">Цена не указана</p>'
            '<a itemprop="url" href="https://board.example/c/z/f_2"></a></div>')
    df = pages_of(page(1, "https://board.example/c/zapchasti_i_aksessuary?q=maslo&p=1", body))
    got = sorted(E.goods_extract(df).collect(), key=lambda r: r.item_no)
    assert [(r.title, r.dealer, r.price, r.geo, r.link, r.description) for r in got] == [
        ("Масло 5W-30", "Магазин", 1650, "Город", "https://board.example/c/z/oil_1", "desc"),
        ("Фильтр", "", None, None, "https://board.example/c/z/f_2", None)]


def test_goods_price_report_puts_unpriced_first(spark, pages_of):
    items = "".join(f'<div data-marker="item"><h3 itemprop="name">g{i}</h3><p data-marker="item-price">{p}</p></div>'
                    for i, p in enumerate(["900 ₽", "нет цены", "450 ₽"]))
    df = pages_of(page(1, "https://board.example/c/zapchasti_i_aksessuary?q=oil&p=2", items, page_no=2),
                  page(2, "https://board.example/c/zapchasti_i_aksessuary?q=oil2", items, page_no=1))
    jobs = spark.createDataFrame([(1, "oil", "https://board.example/c/zapchasti_i_aksessuary?q=oil")],
                                 "job_id long, name string, url string")
    got = M.goods_price_report(jobs, df, E.goods_extract(df)).orderBy("row_no").collect()
    assert [(r.row_no, r.price, r.title) for r in got] == [(1, 0, "g1"), (2, 450, "g2"), (3, 900, "g0")]


def test_ad_links(pages_of):
    cabinet = ('<div class="Listing__item"><a class="OfferSnippetRoyalSpec__title" href="https://auto.example/cars/new/sale/a/1/">A</a></div>'
               '<a class="OfferSnippetRoyalSpec__title" href="https://auto.example/outside/">B</a>'
               '<div class="Listing__item"><a class="OfferSnippetRoyalSpec__title" href="https://auto.example/cars/new/sale/a/1/">A</a></div>')
    board = ('<div class="items-items-x"><a class="iva-item-sliderLink-y" href="/c/avtomobili/a_1"></a>'
             '<a class="iva-item-sliderLink-y" href="/c/avtomobili/a_2"></a></div>'
             '<div class="items-items-x"><a class="iva-item-sliderLink-y" href="/other/avtomobili/a_3"></a></div>')
    listing = '<a class="Link ListingItemTitle__link" href="https://auto.example/cars/new/group/a/1/">A</a>'
    df = pages_of(page(1, "https://auto.example/cabinet/sales/?dealer=1&page=1", cabinet, site="авто.ру"),
                  page(2, "https://board.example/c/avtomobili/novyy/a?p=1", board),
                  page(3, "https://auto.example/c/cars/a/new/?page=1", listing, site="авто.ру"))
    got = sorted((r.page_id, r.link_no, r.link) for r in E.ad_link_extract(df).collect())
    assert got == [(1, 1, "https://auto.example/cars/new/sale/a/1/"), (1, 2, "https://auto.example/cars/new/sale/a/1/"),
                   (2, 1, "https://board.example/c/avtomobili/a_1"), (2, 2, "https://board.example/c/avtomobili/a_2"),
                   (3, 1, "https://auto.example/cars/new/group/a/1/")]


def test_sale_attributes_and_specs(pages_of):
    good = ('<div id="sale-data-attributes" data-bem=\'{"sale-data-attributes": {"markName": "Aster", "modelName": "M1", '
            '"price": 2100000, "power": "много", "transmission": "робот", "engine-type": "бензин", "year": 2024}}\'></div>'
            '<div class="CardInfoGroupedRow__cellTitle">Кузов</div><div class="CardInfoGroupedRow__cellValue"> седан </div>'
            '<div class="CardInfoGroupedRow__cellTitle">Двигатель</div><div class="CardInfoGroupedRow__cellValue">1.5 л / 147 л.с.</div>'
            '<span class="CardInfoGroupedRow__cellValue_complectationName">Base</span>'
            f'<div class="CardInfoRow__cell">Пробег</div><div class="CardInfoRow__cell">45{NBSP}000 км</div>'
            '<div class="CardDiscountList__itemName">В кредит</div><div class="CardDiscountList__itemValue">до 100 000 ₽</div>')
    electric = ('<div id="sale-data-attributes" data-bem="{not json"></div>'
                '<div class="CardInfoGroupedRow__cellTitle">Двигатель</div><div class="CardInfoGroupedRow__cellValue">электро / 204 л.с.</div>')
    df = pages_of(page(1, "https://auto.example/cars/new/sale/a/1/", good, site="авто.ру"),
                  page(2, "https://auto.example/cars/new/sale/a/2/", electric, site="авто.ру"),
                  page(3, "https://auto.example/cars/new/sale/a/3/", "<p>no attributes</p>", site="авто.ру"))
    attrs = by_id(E.sale_attribute_unpack(df))
    assert set(attrs) == {1, 2}
    a = attrs[1]
    assert (a.mark, a.model, a.price, a.power, a.transmission, a.engine_type, a.year) == (
        "Aster", "M1", 2100000, None, "робот", "бензин", 2024)
    assert all(v is None for k, v in attrs[2].asDict().items() if k != "page_id")
    specs = by_id(E.ad_spec_columns(df))
    s1, s2 = specs[1], specs[2]
    assert (s1.body, s1.engine, s1.volume, s1.complectation, s1.run, s1.credit, s1.trade_in) == (
        "седан", "1.5 л / 147 л.с.", 1.5, "Base", 45000, 100000, None)
    assert (s2.volume, s2.body, specs[3].vin) == (None, None, None)


def test_card_promotions(pages_of):
    card = ('<div class="ListingItem"><a class="Link ListingItemTitle__link" href="https://auto.example/cars/new/group/a/{n}/">A</a>'
            '<div class="ListingItem__placeBlock">{place}</div>{extra}</div>')
    cards = (card.format(n=1, place='<svg class="IconSvg IconSvg_vas-premium"></svg><span class="MetroListPlace__content ">M</span>',
                         extra='<div class="Badge">Гарантия</div><div class="Badge">Гарантия</div><div class="BrazzersMore__text">Ещё 12 фото</div>')
             + card.format(n=2, place='<span class="MetroListPlace__content">M</span>',
                           extra='<div class="Brazzers__page"></div><div class="Brazzers__page"></div>'))
    df = pages_of(page(1, "https://auto.example/c/cars/a/new/?page=1",
                       f'<div class="ListingCars_outputType_list">{cards}</div>', site="авто.ру", snapshot_id="s"))
    got = sorted(E.card_promotions(df).collect(), key=lambda r: r.card_no)
    assert [(r.card_no, r.services, r.tags, r.photos) for r in got] == [
        (1, ["премиум", "поднятие в поиске"], ["Гарантия", "Гарантия"], 12), (2, [], [], 2)]


def test_contacts(pages_of):
    df = pages_of(
        page(1, "https://auto.example/cars/new/sale/a/1/", '<div class="OfferPhone__showPhoneText">Показать</div>'
             f'<div class="SellerPopup__phoneNumber"> +7 000 000-00-00{NBSP}</div>', site="авто.ру"),
        page(2, "https://auto.example/cars/new/sale/a/2/", "<p>sold</p>", site="авто.ру"),
        page(3, "https://auto.example/cars/new/sale/a/3/", '<div class="OfferPhone__showPhoneText">Показать</div>', site="авто.ру"),
        page(4, "https://auto.example/cars/new/sale/a/4/", "x", site="авто.ру", title="404"),
        page(5, "https://auto.example/cars/x/", "x", site="авто.ру"),
    )
    got = {r.page_id: (r.phone, r.status) for r in E.contact_extract(df).collect()}
    assert got == {1: ("+7 000 000-00-00", "ok"), 2: (None, "sold"), 3: (None, "error"), 4: (None, "error")}


def test_local_cutoff(pages_of):
    nxt = '<span class="styles-module-listItem_arrow_next styles-module-item_disabled"></span>'
    df = pages_of(
        page(1, "https://board.example/s?p=1", "", snapshot_id="s", source_no=1, page_no=1),
        page(2, "https://board.example/s?p=2", nxt, snapshot_id="s", source_no=1, page_no=2),
        page(3, "https://board.example/s?p=3", "", snapshot_id="s", source_no=1, page_no=3),
        page(4, "https://board.example/s?p=4", '<h2 class="items-extraTitle-x">Other cities</h2>',
             snapshot_id="s", source_no=1, page_no=4),
        page(5, "https://board.example/t?p=1", "", snapshot_id="s", source_no=2, page_no=1),
        page(6, "https://board.example/t?p=2", "", snapshot_id="s", source_no=2, page_no=2),
        page(7, "https://board.example/u", "", snapshot_id=None),
    )
    assert sorted(r.page_id for r in E.local_page_cutoff(df).collect()) == [1, 2, 5, 6]


def test_oversized_split(spark, pages_of):
    def category(pid, url, count, links=(), captured_at=T0):
        rows = "".join(f'<div data-marker="popular-rubricator/links/row"><a data-marker="popular-rubricator/link" href="{h}">m</a></div>'
                       for h in links)
        counter = f'<span data-marker="page-title/count">{count}</span>' if count is not None else ""
        return page(pid, url, counter + rows, captured_at=captured_at)

    g = "https://board.example/c/gruzoviki_i_spetstehnika"
    df = pages_of(
        category(1, f"{g}/all", "9 000", [f"/c/gruzoviki_i_spetstehnika/a", f"/c/gruzoviki_i_spetstehnika/b",
                                         f"/c/gruzoviki_i_spetstehnika/all"]),
        category(2, f"{g}/a", "6 000", [f"/c/gruzoviki_i_spetstehnika/b"]),
        category(3, f"{g}/b", "100"),
        category(4, f"{g}/big", "7 000"),
        category(5, f"{g}/big", "4 000", captured_at=T0 - dt.timedelta(days=1)),
        category(6, f"{g}/unknown", None),
    )
    roots = spark.createDataFrame([(1, f"{g}/all"), (2, f"{g}/big"), (3, f"{g}/missing"), (4, f"{g}/unknown")],
                                  "job_id long, url string")
    ok = PG.ok_pages(df).select("page_id", "url", "captured_at")
    from pyspark.sql import Window, functions as F
    latest = Window.partitionBy("url").orderBy(F.col("captured_at").desc(), F.col("page_id").desc())
    last = ok.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").select("page_id", "url")
    totals = E.page_totals_extract(df).select("page_id", F.col("advertised_count").alias("total_count"))
    got = M.oversized_search_split(roots, last.join(totals, "page_id", "left"), E.category_link_extract(df), 5000)
    rows = sorted((r.job_id, r.url.rsplit("/", 1)[1], r.depth, r.total_count, r.status) for r in got.collect())
    assert rows == [(1, "b", 1, 100, "leaf"), (2, "big", 0, 7000, "truncated"),
                    (3, "missing", 0, None, "missing"), (4, "unknown", 0, None, "unknown")]


def test_search_capture_plan(spark, pages_of):
    search = "https://auto.example/r/cars/aster/new/?sort=x"
    later = [T0 + dt.timedelta(hours=h) for h in range(6)]

    def models(*hrefs):
        return "".join(f'<a class="ListingPopularMMM__itemName" href="{h}">m</a>' for h in hrefs)

    pages = pages_of(
        page(1, search, models("/old/"), site="авто.ру", captured_at=later[0]),
        page(2, search + "&page=2", models("/m1/new/?from=top", "https://auto.example/m2/?output_type=table", "/m1/new/"),
             site="авто.ру", captured_at=later[1]),
        page(3, search + "y", models("/another-search/"), site="авто.ру", captured_at=later[2]),
        page(4, search, models("/cut-off/"), site="авто.ру", captured_at=later[3], closed=False),
        page(5, search, "no models", site="авто.ру", captured_at=later[4]))
    searches = spark.createDataFrame([
        ("авто.ру", "r", "models", search + " "), ("Автору", None, "as it is", " https://auto.example/r/cars/none/"),
        ("авито", "r", "local", "https://board.example/cars"), ("авито", "r", "given", "https://board.example/cars?localPriority=0"),
        ("другой", "r", "unknown site", "https://x.example/"), ("авито", "r", "no url", None),
    ], "site string, region string, mark string, search_url string")
    got = sorted((r.mark, r.url_no, r.url) for r in M.search_capture_plan(searches, E.model_links(pages)).collect())
    assert got == [
        ("as it is", 1, "https://auto.example/r/cars/none/"),
        ("given", 1, "https://board.example/cars?localPriority=0"),
        ("local", 1, "https://board.example/cars?localPriority=1"),
        ("models", 1, "https://auto.example/m1/new/?sort=x&output_type=list"),
        ("models", 2, "https://auto.example/m2/?sort=x&output_type=list"),
        ("models", 3, "https://auto.example/m1/new/?sort=x&output_type=list")]
