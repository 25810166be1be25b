"""Small made-up inputs at the edges: deep nesting, broken values, long chains."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from listingkit.functions import extractors as X
from listingkit.functions.html import parse
from listingkit.operators import market
from listingkit.operators.extract import spec_column_map, valid_json
from listingkit.plans.runs import store_listings
from listingkit.sources.editions import Editions
from listingkit.sources.tables import Tables
from tests.conftest import data_dir


def test_deeply_nested_markup_is_read_and_written():
    deep = "<span>" * 10000 + "text<br>more" + "</span>" * 10000
    root = parse(f'<div class="CardDescriptionHTML">{deep}</div>')
    assert X.description(root) == "text\nmore"
    assert root.outer_html().count("<span>") == 10000


@pytest.mark.parametrize("text, valid", [('{"a": 1}', True), ('{"a": 1} more', False), ("{'a': 1}", False), ("", False)])
def test_sale_attributes_have_to_be_strict_json(text, valid):
    assert valid_json(text) == valid


def test_engine_volume_is_a_plain_number(spark):
    rows = spark.createDataFrame([("2.0 л",), ("2.0d",), ("NaN",), ("-",), (None,)], "engine string")
    assert [r[0] for r in rows.select(spec_column_map()["volume"]).collect()] == [2.0, None, None, None, None]


def test_oversized_searches_are_followed_to_the_end(spark):
    depth = 12
    roots = spark.createDataFrame([(1, "u0")], "job_id long, url string")
    captures = spark.createDataFrame([(f"u{i}", i, 9000 if i < depth else 10) for i in range(depth + 1)], "url string, page_id long, total_count long")
    links = spark.createDataFrame([(i, f"u{i + 1}") for i in range(depth)], "page_id long, link string")
    found = market.oversized_search_split(roots, captures, links, 5000).collect()
    assert [(r.url, r.depth, r.status) for r in found] == [(f"u{depth}", depth, "leaf")]


def test_history_keeps_the_ads_of_inactive_jobs(spark, scratch_dir):
    base = data_dir("sf0.001")
    run, tables = Editions(spark, os.path.join(scratch_dir, "out")), Tables(spark, base)
    store_listings(run, tables)
    run.publish()
    stored = run.read("history")
    dates = [r[0] for r in stored.select("capture_date").distinct().collect()]
    good = tables.listing_ads.where("error is null").select("snapshot_id").distinct()
    of_dates = tables.search_snapshots.where(F.to_date("captured_at").isin(dates)).join(good, "snapshot_id")
    assert stored.select("snapshot_id").distinct().count() == of_dates.count()
