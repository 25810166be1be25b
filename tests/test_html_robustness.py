"""Page readers never fail on broken markup: unclosed and stray tags,
attributes without values, scripts holding markup, pages cut off anywhere.

The fragments below are made up for the test.
"""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listingkit.functions import extractors as X
from listingkit.functions import html
from listingkit.functions.html import parse

FRAGMENTS = [
    '<div class="ListingCars_outputType_list">', '<div class="ListingItem">', "</div>", "<br>", "<br/>",
    '<a class="Link ListingItemTitle__link" href="https://auto.example/cars/new/a/">', "</a>",
    '<div class="ListingItemTechSummaryDesktop__column">', '<div class="ListingItemTechSummaryDesktop__cell">x',
    '<div class="ListingItem__price">', "1 000 ₽", '<span data-marker="page-title/count">', "</span>",
    '<div data-marker="item">', '<h3 itemprop="name">t', "</h3>", '<p data-marker="item-price">', "</p>",
    '<div class="CardDescriptionHTML">', "<span>", "<script>var s = '</p><div>';</script>",
    '<div id="sale-data-attributes" data-bem=\'{"sale-data-attributes": {"price": "x"}}\'>',
    '<div class="CardInfoGroupedRow__cellTitle">Двигатель', '<div class="CardInfoGroupedRow__cellValue">электро',
    '<div data-marker="popular-rubricator/links/row">', '<a data-marker="popular-rubricator/link" href="/x">',
    '<input disabled>', "<!-- comment <div> -->", "&amp;&nbsp;&#8201;", '<div class="items-items-1">',
    '<a class="iva-item-sliderLink-2" href="/c/avtomobili/a">', '<div class="Listing__item">',
    '<a class="OfferSnippetRoyalSpec__title">', '<h1 itemprop="name">A, 2020', '<span>Поколение: </span>II (',
    '<div class="OfferPhone__showPhoneText">', "<", "<div", 'class="', ">", "</", "</html>",
]


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.sampled_from(FRAGMENTS), max_size=40), cut=st.integers(0, 2000))
def test_readers_survive_broken_pages(parts, cut):
    html = "".join(parts)[:cut]
    root = parse(html)
    X.is_end_page(root)
    X.page_totals(root, "https://board.example/c")
    X.page_totals(root, "https://auto.example/c/cars/a/")
    X.mark_rows(root)
    X.category_hrefs(root)
    X.model_hrefs(root)
    assert X.description(root) is None or isinstance(X.description(root), str)
    X.goods_items(root)
    for url in ("https://auto.example/cabinet/sales/?dealer=1", "https://board.example/c/avtomobili/a", "https://auto.example/c/cars/"):
        X.ad_hrefs(root, url)
    X.sale_attributes(root)
    X.spec_cells(root)
    X.card_promotions(root)
    X.contact(root)
    X.autoru_cards(root, False)
    X.autoru_cards(root, True)
    X.avito_car(root)
    X.avito_cards(root)
    X.autoru_detail(root)


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.sampled_from([*FRAGMENTS, '<p title="a>b">', "<P Class='x'>", "<title>", "</title>", "</ p>"]), max_size=40), cut=st.integers(0, 2000))
def test_plain_tags_are_read_as_the_tokenizer_reads_them(parts, cut):
    text = "".join(parts)[:cut]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(html, "PLAIN_TAG", re.compile("(?!)"))
        expected = parse(text).outer_html()
    assert parse(text).outer_html() == expected


def test_empty_and_missing_pages():
    for html in (None, "", "   ", "<", "</div></div>"):
        root = parse(html)
        assert X.autoru_cards(root, False) == []
        assert X.description(root) is None
