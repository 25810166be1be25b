"""Card, board ad and ad-detail extraction, completeness and export views on
pages and rows built here.  All names, prices and links are made up for the
test."""

from __future__ import annotations

import datetime as dt

from listingkit.functions import extractors as X
from listingkit.functions.html import parse
from listingkit.operators import cards as CD
from listingkit.operators import export as EX
from listingkit.operators import extract as E
from listingkit.operators import market as M
from listingkit.sources.tables import LISTING_ADS, PAGE_CAPTURES

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
NBSP = "\u00a0"


def doc(body, title="t"):
    return f"<html><head><title>{title}</title></head><body>{body}</body></html>"


def pages(spark, *rows):
    return spark.createDataFrame(list(rows), PAGE_CAPTURES)


def test_a_class_written_twice_gives_one_card():
    card = '<div class="ListingItem ListingItem"><a class="ListingItemTitle__link" href="/a">Van</a></div>'
    root = parse(doc(f'<div class="ListingCars_outputType_list">{card}</div>'))
    assert [c["link"] for c in X.autoru_cards(root, False)] == ["/a"]


def test_commercial_cards_join_first_column_cells(spark):
    card = ('<div class="ListingItem"><a class="Link ListingItemTitle__link" href="https://auto.example/cars/used/x/1/">Van</a>'
            '<div class="ListingItemTechSummaryDesktop__column"><div class="ListingItemTechSummaryDesktop__cell">2.2 л</div>'
            '<div class="ListingItemTechSummaryDesktop__cell">Фургон</div></div>'
            '<div class="ListingItem__year">2022</div><div class="ListingItem__price"><div>1 000 ₽</div></div>'
            '<div class="ListingItem__kmAge">45 000 км</div></div>')
    df = pages(spark, (1, "s", "авто.ру", "https://auto.example/c/lcv/x/?page=1", 1, 1, T0,
                       doc(f'<div class="ListingCars_outputType_list">{card}</div>')))
    row = CD.autoru_cards(df, commercial=True).first()
    assert (row.modification, row.complectation, row.price_no_discount, row.in_stock, row.condition, row.dealer) == (
        "2.2 л / Фургон", "", "1 000 ₽", "В наличии", "45 000 км", "")


def test_board_commercial_cards(spark):
    items = ('<div data-marker="item"><h3 itemprop="name">Brenna X, 2021</h3>'
             '<p data-marker="item-specific-params">12 моточасов, ковш 1 м3, масса 20 т</p>'
             f'<p data-marker="item-price">3{NBSP}500 000 ₽ с НДС</p><span class="SnippetBadge-title-oSImJ">В наличии на складе</span>'
             '<a itemprop="url" href="/c/gruzoviki_i_spetstehnika/brenna_x_1" title="Brenna X » 7 фото"></a></div>'
             '<div data-marker="item"><h3 itemprop="name">Aster Y, 2024</h3><p data-marker="item-specific-params">Седан, 1.5 л</p>'
             '<div class="iva-item-sellerInfo-q"><p>Дилер</p></div><p data-marker="item-price">900 000 ₽</p>'
             '<a itemprop="url" href="/c/gruzoviki_i_spetstehnika/aster_y_2" title="Aster Y » 3 фото"></a></div>'
             '<div data-marker="item"><p>no title</p></div>')
    df = pages(spark, (1, "s", "авито", "https://board.example/c/gruzoviki_i_spetstehnika/x?p=1", 1, 1, T0,
                       doc(f'<div data-marker="catalog-serp">{items}</div>')))
    rows = sorted(CD.avito_cards(df).collect(), key=lambda r: r.seq)
    a, b, bad = rows
    assert (a.mark_model, a.year, a.modification, a.condition, a.price_with_discount, a.with_nds, a.in_stock,
            a.link, a.photos, a.dealer) == (
        "Brenna X", " 2021", " ковш 1 м3", "12 моточасов", "3500000", True, "В наличии",
        "https://board.example/c/gruzoviki_i_spetstehnika/brenna_x_1", 7, "")
    assert (b.modification, b.condition, b.in_stock, b.dealer, b.with_nds) == ("седан, 1.5 л", "новый", "На заказ", "Дилер", False)
    assert bad.error is not None and bad.mark_model is None


def test_board_car_ad_pages(spark):
    def label(name, value):
        return f'<li><span class="noAccent">{name}: </span>{value}</li>'

    body = ('<h1 itemprop="name">Aster M1, 2023</h1><ul>'
            + label("Поколение", "II (2020—2024)") + label("Модификация", "1.5 л AT (150 л.с.)")
            + label("Тип двигателя", "бензин") + label("Коробка передач", "автомат") + label("Привод", "передний")
            + label("Тип кузова", "5-дверный внедорожник") + label("Год выпуска", "2023") + "</ul>"
            + '<div class="style-price-value-main-x"><span content="2780000">2 780 000 ₽</span></div>'
            + '<div class="style-newLabel-y">Новый</div><div class="style-seller-info-name-z"><a href="/b">Салон</a></div>')
    second = '<h1 itemprop="name">Aster M1, 2023</h1><div class="images-preview-previewWrapper-a"><div></div><div></div></div>'
    df = pages(spark, (1, "s", "авито", "https://board.example/c/avtomobili/aster_m1_1", None, None, T0, doc(body)),
               (2, "s", "авито", "https://board.example/c/avtomobili/aster_m1_2", None, None, T0, doc(second)),
               (3, "s", "авито", "https://board.example/c/avtomobili/gone", None, None, T0, doc("<p>gone</p>")))
    got = {r.page_id: r for r in CD.avito_car_ads(df).collect()}
    assert set(got) == {1, 2}
    a = got[1]
    assert (a.mark_model, a.complectation, a.modification, a.year, a.dealer, a.price_no_discount, a.in_stock,
            a.photos, a.with_nds) == (
        "Aster M1 II", None, "5 дв. внедорожник / 0 / 150 л.с. / бензин / автомат / передний", "2023", "Салон",
        "2780000", "На заказ", 1, False)
    assert (got[2].mark_model, got[2].photos) == ("Aster M1", 2)


def test_ad_detail_pages(spark):
    body = ('<div id="sale-data-attributes" data-bem=\'{"sale-data-attributes": {"markName": "Aster", "modelName": "M1",'
            ' "price": 2100000, "power": 150, "transmission": "робот", "engine-type": "бензин", "year": 2024}}\'></div>'
            '<div class="CardInfoGroupedRow__cellTitle">Двигатель</div><div class="CardInfoGroupedRow__cellValue">1.5 л / 150 л.с.</div>'
            '<div class="CardDescriptionHTML"><span>Новый</span><br><span>в наличии</span></div>'
            '<div class="CardDescription__badgesItem">Гарантия</div><div class="CardImageGallery__badges">В наличии</div>')
    df = pages(spark, (1, None, "авто.ру", "https://auto.example/cars/new/sale/aster/m1/1/", None, None, T0, doc(body)),
               (2, None, "авто.ру", "https://auto.example/cars/used/sale/aster/m1/2/", None, None, T0, doc("<p></p>")))
    got = {r.link: r for r in CD.autoru_details(df).collect()}
    a = got["https://auto.example/cars/new/sale/aster/m1/1/"]
    assert (a.mark, a.model, a.price, a.power, a.volume, a.description, a.tags, a.in_stock, a.condition, a.year) == (
        "Aster", "M1", 2100000, 150, 1.5, "Новый\nв наличии", ["Гарантия"], "В наличии", "новая", 2024)
    b = got["https://auto.example/cars/used/sale/aster/m1/2/"]
    assert (b.mark, b.condition, b.description, b.tags) == (None, "с пробегом", None, [])


def test_snapshot_completeness(spark):
    ads = spark.createDataFrame([
        ("s1", 1, "M", None, None, "2024", "D", "1", "1", False, "l1", "n", "В наличии", [], [], 1, None, T0),
        ("s1", 1, "M", None, None, "2024", "D", "1", "1", False, "l1", "n", "В наличии", [], [], 1, None, T0),
        ("s1", 2, None, None, None, None, None, None, None, None, None, None, None, None, None, None, "boom", T0),
        ("s2", 1, "M", None, None, "2024", "D", "1", "1", False, "l2", "n", "В наличии", [], [], 1, None, T0),
    ], LISTING_ADS)
    counter = '<span data-marker="page-title/count">{}</span>'
    pg = pages(spark,
               (10, "s1", "авито", "https://board.example/s1?p=2", 1, 2, T0, doc(counter.format("5"))),
               (11, "s1", "авито", "https://board.example/s1?p=1", 1, 1, T0, doc(counter.format("1 200"))),
               (12, "s1", "авито", "https://board.example/s1?p=0", 1, None, T0, doc(counter.format("7"))),
               (13, "s2", "авито", "https://board.example/s2?p=1", 1, 1, T0, doc("<p>no counter</p>")))
    got = {r.snapshot_id: (r.ads, r.error_rows, r.advertised_count, r.shortfall)
           for r in M.snapshot_completeness(ads, pg, E.page_totals_extract(pg)).collect()}
    assert got == {"s1": (1, 1, 1200, 1199), "s2": (1, 0, None, None)}


def test_export_views(spark):
    df = spark.createDataFrame([(1, "Aster M1", True, ["a", "b"], None, "https://x.example/1", 2000000)],
                               "job_id long, mark_model string, with_nds boolean, tags array<string>, "
                               "stock long, link string, price_with_discount long")
    row = EX.localize(df, EX.REPORT_LABELS).first().asDict()
    assert row == {"job_id": "1", "Марка, модель": "Aster M1", "Цена с НДС": "да", "Стикеры": "a | b",
                   "В наличии": "", "Ссылка": "https://x.example/1", "Цена со скидками": "2000000"}
    widths = {r.column: r.width for r in EX.column_widths(df, ["job_id"]).collect()}
    assert widths == {"mark_model": 10, "with_nds": 13, "tags": 7, "stock": 13, "link": 20, "price_with_discount": 13}


def test_ad_details_report_follows_start_links(spark):
    tasks = spark.createDataFrame([(1, "да", "Склад А", "https://auto.example/cabinet/sales/?dealer=1, https://auto.example/diler/x/"),
                                   (2, "нет", "Склад Б", "https://auto.example/cabinet/sales/?dealer=1")],
                                  "job_id long, active string, name string, links string")
    cabinet = ('<div class="Listing__item"><a class="OfferSnippetRoyalSpec__title" href="https://auto.example/cars/new/sale/a/{0}/">A</a></div>')
    ad = ('<div id="sale-data-attributes" data-bem=\'{{"sale-data-attributes": {{"markName": "Aster", "modelName": "M{0}",'
          ' "price": {0}00000}}}}\'></div>')
    pg = pages(spark,
               (1, None, "авто.ру", "https://auto.example/cabinet/sales/?dealer=1&page=1", None, 1, T0,
                doc(cabinet.format(1) + cabinet.format(2))),
               (2, None, "авто.ру", "https://auto.example/cabinet/sales/?dealer=1&page=2", None, 2, T0,
                doc(cabinet.format(1) + cabinet.format(3))),
               (3, None, "авто.ру", "https://auto.example/cars/new/sale/a/1/", None, None, T0, doc(ad.format(1))),
               (4, None, "авто.ру", "https://auto.example/cars/new/sale/a/2/", None, None, T0, doc(ad.format(2))),
               (5, None, "авто.ру", "https://auto.example/cars/new/sale/a/3/", None, None, T0, doc(ad.format(3), title="404")))
    rows = CD.ad_details_report(tasks, pg).orderBy("_order").collect()
    assert [(r.job_id, r.model, r.price) for r in rows] == [(1, "M1", 100000), (1, "M2", 200000)]


def test_market_size_chain(spark):
    jobs = spark.createDataFrame([(1, "да", "Город", "Транспорт", "Автобусы", None, "https://board.example/c/g/bus"),
                                  (2, "Нет", "Город", "Транспорт", "Прицепы", None, "https://board.example/c/g/trailer"),
                                  (3, "да", "Город", "Транспорт", "Грузовики", "Самосвал", "https://board.example/c/g/none")],
                                 "job_id long, active string, region string, goods_type string, type_of_vehicle string, "
                                 "body_type string, url string")
    row = ('<div data-marker="popular-rubricator/links/row"><a data-marker="popular-rubricator/link" href="/c/g/bus/{0}">{0}</a>'
           '<span data-marker="popular-rubricator/count">{1}</span></div>')
    pg = pages(spark,
               (1, None, "авито", "https://board.example/c/g/bus", None, None, T0,
                doc('<span data-marker="page-title/count">1 000</span>' + row.format("Aster", "600") + row.format("Brenna", "400"))),
               (2, None, "авито", "https://board.example/c/g/bus", None, None, T0 + dt.timedelta(days=7),
                doc('<span data-marker="page-title/count">1 100</span>')),
               (3, None, "авито", "https://board.example/c/g/bus", None, None, T0 + dt.timedelta(days=8),
                doc("x", title="404")),
               (4, None, "авито", "https://board.example/c/g/trailer", None, None, T0, doc('<span data-marker="page-title/count">5</span>')))
    from listingkit.operators import pages as PG

    statuses = PG.with_status(pg).select("page_id", "url", "captured_at", "status")
    report = M.market_size_report(jobs, statuses, E.page_totals_extract(pg))
    assert sorted((r.job_id, r.page_id, r.total_count) for r in report.collect()) == [(1, 1, 1000), (1, 2, 1100)]
    marks = M.market_mark_counts(jobs, E.category_mark_counts(pg)).collect()
    assert sorted((r.page_id, r.row_no, r.mark, r["count"], r.total_count) for r in marks) == [
        (1, 1, "Aster", 600, 1000), (1, 2, "Brenna", 400, 1000)]
    trend = sorted((r.page_id, r.previous_total, r.change) for r in M.market_size_trend(report).collect())
    assert trend == [(1, None, None), (2, 1000, 100)]
