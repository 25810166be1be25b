"""A page that can't be read, or holds a number too large, never stops a job.

The pages are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from listingkit.operators import cards as CD
from listingkit.operators import extract as E
from listingkit.sources.tables import PAGE_CAPTURES

AT = dt.datetime(2026, 3, 2, 10)
LONG = "123456789012"
BROKEN = "page that breaks the reader"
CARD = ('<div class="ListingCars_outputType_list"><div class="ListingItem"><a class="ListingItemTitle__link" href="https://auto.example/new/1">M</a>'
        f'<div class="BrazzersMore__text">{LONG}</div></div></div>')
GOODS = '<div data-marker="item"><h3 itemprop="name">Oil</h3></div>'
MARKS = '<div data-marker="popular-rubricator/links/row"><a data-marker="popular-rubricator/link" href="/a">A</a></div>'
BOARD = (f'<div data-marker="catalog-serp"><div data-marker="item"><h3 itemprop="name">Truck, 2020</h3><p data-marker="item-price">5</p>'
         f'<a itemprop="url" href="/x" title="«x» {LONG}"></a></div></div>')
ADS = "https://auto.example/cars/new/sale/"
AUTO = "https://auto.example/c/cars/"
CASES = {
    "end_flags": (E.end_flags, AUTO, CARD), "page_totals": (E.page_totals_extract, AUTO, f'<a class="ListingPagination__page">{LONG}</a>'),
    "mark_counts": (E.mark_count_extract, "https://board.example/t", MARKS), "category_marks": (E.category_mark_counts, "https://board.example/t", MARKS),
    "category_links": (E.category_link_extract, "https://board.example/gruzoviki_i_spetstehnika", MARKS),
    "model_links": (E.model_links, AUTO, '<a class="ListingPopularMMM__itemName" href="/m">M</a>'),
    "descriptions": (E.description_extract, ADS, '<div class="CardDescriptionHTML"><span>text</span></div>'),
    "sale_attributes": (E.sale_attribute_unpack, ADS, '<i id="sale-data-attributes" data-bem="{}"></i>'),
    "specs": (E.ad_spec_columns, ADS, "x"), "contacts": (E.contact_extract, ADS, "x"), "promotions": (E.card_promotions, AUTO, CARD),
    "goods": (E.goods_extract, "https://board.example/zapchasti_i_aksessuary", GOODS), "ad_links": (E.ad_link_extract, AUTO, CARD),
    "auto_cards": (CD.autoru_cards, AUTO, CARD), "board_cards": (CD.avito_cards, "https://board.example/t", BOARD),
    "board_cars": (CD.avito_car_ads, "https://board.example/avtomobili", '<h1 itemprop="name">A, 2020</h1>'), "details": (CD.autoru_details, ADS, "x"),
    "layout": (E.layout_break_watch, AUTO, CARD),
}


def pages(spark, url, body, snapshot="s1"):
    snapshot = None if "gruzoviki" in url else snapshot
    site = "авито" if "board" in url else "авто.ру"
    rows = [(i, snapshot, site, url, 1, i, AT, f"<html>{text}</html>") for i, text in enumerate((body, body + BROKEN, body))]
    return spark.createDataFrame(rows, PAGE_CAPTURES)


def breaking(reader):
    """The reader, but failing on one page."""
    def read(page):
        if BROKEN in page["html"]:
            raise ValueError("made to fail")
        return reader(page)
    return read


@pytest.mark.parametrize("name", CASES)
def test_one_broken_page_leaves_the_others(spark, name):
    extraction, url, body = CASES[name]
    captured = pages(spark, url, body)
    unbroken = lambda chosen, reader, *rest, **more: E.map_pages(chosen, breaking(reader), *rest, **more)
    args = {"read": unbroken}
    if name == "contacts":
        extraction = E.contact_records
    found = extraction(captured, **args).collect()
    if name == "layout":
        assert [(r.pages, r.empty_pages, r.ads) for r in found] == [(2, 0, 2)]
        return
    errors = [r for r in found if "error" in r and r.error]
    assert len(found) - len(errors) == 2
    assert [r.error for r in errors] == (["ValueError: made to fail"] if name in ("auto_cards", "board_cards") else [])


def test_failures_are_listed(spark, monkeypatch):
    whole = E.X.mark_rows
    monkeypatch.setattr(E, "_marks", breaking(E._marks))
    found = E.page_failures(pages(spark, "https://board.example/t", MARKS), {"marks": E.mark_count_extract, "totals": E.page_totals_extract})
    assert [tuple(r) for r in found.collect()] == [("marks", 1, "https://board.example/t", "ValueError: made to fail")]
    assert E.X.mark_rows is whole


def test_a_search_page_that_fails_keeps_its_place(spark, monkeypatch):
    monkeypatch.setattr(CD, "_page_pass", breaking(CD._page_pass))
    ads = CD.ads_from_pages(pages(spark, AUTO, CARD)).orderBy("seq").collect()
    assert [(r.snapshot_id, r.error) for r in ads] == [("s1", None), ("s1", "ValueError: made to fail"), ("s1", None)]


def test_numbers_too_large_are_null(spark):
    assert {r.last_page_no for r in E.page_totals_extract(pages(spark, *CASES["page_totals"][1:])).collect()} == {None}
    assert {r.photos for r in E.card_promotions(pages(spark, AUTO, CARD)).collect()} == {None}
    assert {r.photos for r in CD.autoru_cards(pages(spark, AUTO, CARD)).collect()} == {None}
    assert {r.photos for r in CD.avito_cards(pages(spark, *CASES["board_cards"][1:])).collect()} == {None}


def test_extractions_share_one_reading_of_a_page(spark):
    seen = spark.sparkContext.accumulator(0)
    whole = E.tree

    def counted(page):
        seen.add("tree" not in page)
        return whole(page)

    readers = {n: (lambda page: [page["page_id"] for _ in [counted(page)]]) for n in ("a", "b", "c")}
    found = E.page_failures(pages(spark, AUTO, CARD), {
        n: lambda captured, read, reader=reader: read(captured, reader, E.schema_of(("page_id", E.L))) for n, reader in readers.items()})
    assert found.collect() == []
    assert seen.value == 3
