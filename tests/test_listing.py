"""The competitor comparison on a worked example, plus invariants.

Dealer names, prices and links are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from listingkit.operators import listing as L
from listingkit.operators import offers as O
from listingkit.sources.tables import LISTING_ADS, SEARCH_SNAPSHOTS

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
STATUS = {"S": "В наличии", "T": "В пути", "O": "На заказ", "R": "Забронирован"}


def ad(seq, model, trim, year, dealer, discounted, listed, status, snapshot="s1", error=None, link=None):
    return (snapshot, seq, model, trim, "1.5 л", year, dealer, discounted, listed, False,
            link or f"https://auto.example/a/{snapshot}/{seq}", "Новый", STATUS.get(status, status),
            [], [], 1, error, T0)


GOLDEN = [
    ad(1, "M1", "Base", "2023", "Beta", "от 2 100 000 ₽", "2 300 000 ₽", "S"),
    ad(2, "M1", "Base", "2023", "Alfa", "2 050 000 ₽", "2 250 000 ₽", "T"),
    ad(3, "M2", None, "2024", "Beta", "3 000 000 ₽", "3 000 000 ₽", "O"),
    ad(4, "M1", "Base", "2023", "Alfa", "2 000 000 ₽", "2 400 000 ₽", "S"),
    ad(5, "M1", "Base", "2023", "Beta", "1 900 000 ₽", "2 350 000 ₽", "S"),
    ad(6, "M1", "Base", "2023", "Gamma", "2 000 000 ₽", "2 000 000 ₽", "R"),
    ad(7, "M1", "Base", "2023", "", "Цена не указана", "Цена не указана", "S"),
    ad(8, "M2", None, "н/д", "Alfa", "2 800 000 ₽", "2 900 000 ₽", "S"),
    ad(9, "M2", None, "н/д", "Beta", "2 700 000 ₽", "2 950 000 ₽", "S"),
]

EXPECTED = {
    ("M1", "Base", 2023, "Beta"): (1900000, 2350000, -100000, -50000, 1, 4, 2, None),
    ("M1", "Base", 2023, "Alfa"): (2000000, 2400000, 0, 0, 2, 3, 1, 1),
    ("M1", "Base", 2023, "Gamma"): (2000000, 2000000, 0, -400000, 3, 5, None, None),
    ("M1", "Base", 2023, ""): (None, None, None, None, 4, 6, 1, None),
    ("M2", "", 2024, "Beta"): (3000000, 3000000, None, None, 1, 1, None, 1),
    ("M2", "", None, "Beta"): (2700000, 2950000, -100000, 50000, None, 2, None, None),
    ("M2", "", None, "Alfa"): (2800000, 2900000, 0, 0, None, 1, None, None),
}


def snapshots(spark, ids=("s1",)):
    return spark.createDataFrame([(i, "авто.ру", "Город", "Aster", f"https://auto.example/{i}", T0) for i in ids],
                                 SEARCH_SNAPSHOTS)


def gap(spark, rows, client="Alfa", bucket_width=L.DEFAULT_BUCKET_WIDTH):
    ads = spark.createDataFrame(rows, LISTING_ADS)
    ids = sorted({r[0] for r in rows})
    listing = L.clean_listing(L.ranked_rows(ads, bucket_width), snapshots(spark, ids))
    return O.client_price_gap(O.dealer_offers(listing), client)


def as_map(df):
    return {(r.mark_model, r.complectation, r.year, r.dealer):
            (r.price_with_discount, r.price_no_discount, r.price_with_discount_difference,
             r.price_no_discount_difference, r.position_price, r.position_actual, r.stock, r.for_order)
            for r in df.collect()}


def test_golden_case(spark):
    assert as_map(gap(spark, GOLDEN)) == EXPECTED


def test_golden_case_in_many_buckets(spark):
    assert as_map(gap(spark, GOLDEN, bucket_width=2)) == EXPECTED


def test_copies_and_failures(spark):
    rows = GOLDEN + [GOLDEN[3], GOLDEN[3]] + [
        ("s1", 10, None, None, None, None, None, None, None, None, None, None, None, None, None, None, "timeout", T0)]
    assert as_map(gap(spark, rows)) == EXPECTED
    ranked = L.ranked_rows(spark.createDataFrame(rows, LISTING_ADS))
    rejects = L.extraction_rejects(ranked).collect()
    assert [(r.seq, r.position_total, r.error) for r in rejects] == [(10, 10, "timeout")]


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 7))
def test_order_and_partitioning_do_not_matter(spark, seed, parts):
    rows = list(GOLDEN) + [ad(seq, "M1", "Base", "2023", "Beta", "1 000 ₽", "1 000 ₽", "S", snapshot="s2")
                           for seq in (30, 10, 20)]
    random.Random(seed).shuffle(rows)
    ads = spark.createDataFrame(rows, LISTING_ADS).repartition(parts)
    listing = L.clean_listing(L.ranked_rows(ads), snapshots(spark, ("s1", "s2")))
    got = {(r.snapshot_id, r.seq): (r.position_total, r.position_actual) for r in listing.collect()}
    assert got[("s2", 10)] == (1, 1) and got[("s2", 30)] == (3, 3)
    s1 = {k[1]: v for k, v in got.items() if k[0] == "s1"}
    assert s1 == {1: (1, 1), 2: (2, 2), 3: (3, 1), 4: (4, 3), 5: (5, 4), 6: (6, 5), 7: (7, 6), 8: (8, 1), 9: (9, 2)}


def test_ranks_run_one_to_n_and_offers_are_unique(spark):
    offers = O.dealer_offers(L.listing_clean(spark.createDataFrame(GOLDEN, LISTING_ADS), snapshots(spark)))
    rows = offers.collect()
    keys = [(r.snapshot_id, r.mark_model, r.complectation, r.modification, r.year, r.dealer) for r in rows]
    assert len(keys) == len(set(keys))
    ranks = sorted(r.position_price for r in rows if r.mark_model == "M1")
    assert ranks == [1, 2, 3, 4]


def numbers(rows, order):
    """1, 2, 3 ... by snapshot in the given order, NULLs last."""
    sheets = {}
    for row in sorted(rows, key=lambda r: [(v is None, v) for v in (r[c] for c in order)]):
        sheets.setdefault(row["snapshot_id"], []).append(row["seq"])
    return {(sheet, seq): i for sheet, seqs in sheets.items() for i, seq in enumerate(seqs, 1)}


def test_sheet_order_equals_a_plain_sort(spark):
    from tests.conftest import data_dir
    from listingkit.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.01"))
    listing = L.listing_clean(t.listing_ads, t.search_snapshots)
    expected = numbers(listing.collect(), [*L.CONFIG, "position_actual", "position_total"])
    for width in (7, L.DEFAULT_BUCKET_WIDTH):
        found = L.listing_row_order(listing, width).collect()
        assert {(r.snapshot_id, r.seq): r.row_no for r in found} == expected and len(found) == len(expected) > 1000


def test_positions_equal_a_plain_sort_in_many_buckets(spark):
    from tests.conftest import data_dir
    from listingkit.sources.tables import Tables

    ads = Tables(spark, data_dir("sf0.01")).listing_ads
    expected = numbers({(r.snapshot_id, r.seq): r for r in ads.collect()}.values(), ["seq"])
    # Width 7 splits every snapshot into hundreds of buckets.
    found = L.ranked_rows(ads, bucket_width=7).collect()
    assert {(r.snapshot_id, r.seq): r.position_total for r in found} == expected and len(found) == len(expected)
