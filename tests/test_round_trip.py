"""Round trip: stored ads rendered as auto-site listing cards, then extracted.

The markup written here imitates listing pages for the test; the ad fields
come from the sample tables.
"""

from __future__ import annotations

import datetime as dt
import html

import pytest

from pyspark.sql import functions as F

from listingkit.operators import cards as CD
from listingkit.sources.tables import PAGE_CAPTURES, Tables
from tests.conftest import data_dir

ICONS = {"премиум": "IconSvg_vas-premium", "поднятие в поиске": "IconSvg_vas-icon-fresh"}


def e(text) -> str:
    return html.escape(text or "", quote=True)


def render_card(ad) -> str:
    parts = (ad.modification or "").split(" / ")
    body, drive = parts[0], parts[-1] if len(parts) > 1 else ""
    gearbox = parts[-2] if len(parts) > 2 else ""
    engine = "/".join(parts[1:-2])
    cells1 = "".join(f'<div class="ListingItemTechSummaryDesktop__cell">{e(c)}</div>' for c in (engine, gearbox, body))
    cells2 = "".join(f'<div class="ListingItemTechSummaryDesktop__cell">{e(c)}</div>'
                     for c in (drive, ad.complectation or ""))
    place = "".join(f'<svg class="IconSvg {ICONS[s]}"></svg>' for s in (ad.services or []))
    if ad.dealer:
        place = f'<a class="ListingItem__salonName" href="https://auto.example/diler/">{e(ad.dealer)}</a>' + place
    badges = "".join(f'<div class="Badge Badge_color_gray">{e(t)}</div>' for t in (ad.tags or []))
    photos = f'<div class="BrazzersMore__text">Ещё {ad.photos} фото</div>' if ad.photos is not None else ""
    nds = '<div class="ListingItem__withNds">с НДС</div>' if ad.with_nds else ""
    stock = f'<div class="ListingItem__stock">{e(ad.in_stock)}</div>' if ad.in_stock is not None else ""
    year = f'<div class="ListingItem__year">{e(ad.year)}</div>' if ad.year is not None else ""
    km = f'<div class="ListingItem__kmAge">{e(ad.condition)}</div>' if ad.condition is not None else ""
    return (f'<div class="ListingItem"><a class="Link ListingItemTitle__link" href="{e(ad.link)}">{e(ad.mark_model)}</a>'
            f'<div class="ListingItem__summary"><div><div class="{"ListingItemTechSummaryDesktop__column"}">{cells1}</div>'
            f'<div class="ListingItemTechSummaryDesktop__column">{cells2}</div></div></div>'
            f'{year}'
            f'<div class="ListingItem__price"><div>{e(ad.price_with_discount)}</div><div>{e(ad.price_no_discount)}</div></div>'
            f'{nds}{km}{stock}'
            f'<div class="ListingItem__placeBlock">{place}</div>{badges}{photos}</div>')


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cards_round_trip(spark, folder):
    t = Tables(spark, data_dir(folder))
    ads = (t.listing_ads.where(F.col("error").isNull() & F.col("link").contains("new")
                               & F.col("price_with_discount").isNotNull() & F.col("price_no_discount").isNotNull())
           .dropDuplicates(["snapshot_id", "seq"]).orderBy("snapshot_id", "seq").collect())
    assert len(ads) > 100
    pages, expected = [], {}
    per_page = 20
    for start in range(0, len(ads), per_page):
        chunk = ads[start:start + per_page]
        page_no = start // per_page + 1
        body = "".join(render_card(a) for a in chunk)
        doc = (f"<html><head><title>Список</title></head><body>"
               f'<div class="ListingCars_outputType_list">{body}</div></body></html>')
        pages.append((page_no, "snap", "авто.ру", f"https://auto.example/c/cars/x/new/?page={page_no}",
                      1, page_no, dt.datetime(2026, 3, 2), doc))
        for i, a in enumerate(chunk, start=1):
            expected[(page_no, i)] = a
    df = spark.createDataFrame(pages, PAGE_CAPTURES)
    got = CD.autoru_cards(df).collect()
    assert len(got) == len(ads)
    for row in got:
        page_no, card_no = (row.seq >> 20) & ((1 << 20) - 1), row.seq & ((1 << 20) - 1)
        a = expected[(page_no, card_no)]
        assert row.error is None
        assert (row.mark_model, row.link, row.year, row.price_with_discount, row.price_no_discount) == (
            a.mark_model or "", a.link, a.year, a.price_with_discount, a.price_no_discount)
        assert row.complectation == (a.complectation or "")
        if a.modification is not None:
            assert row.modification == a.modification.lower()
        assert row.dealer == (a.dealer or "")
        assert row.with_nds == bool(a.with_nds)
        assert row.condition == a.condition
        assert row.in_stock == (a.in_stock.replace("\u00a0", " ") if a.in_stock is not None else "В наличии")
        assert row.services == list(a.services or [])
        assert row.tags == list(a.tags or [])
        assert row.photos == (a.photos if a.photos is not None else 0)
