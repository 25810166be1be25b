"""Readers of loose pages and of the contact lookup file; link helpers.

The files written here are made up for the test.
"""

from __future__ import annotations

import os
from listingkit.sources.lookup import read_lookup
from listingkit.sources.pages import read_pages


def test_loose_html_pages(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "pages", "day1")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.html"), "w", encoding="utf-8") as f:
        f.write("<html><head><title>Страница</title></head><body>привет</body></html>")
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as f:
        f.write("skip me")
    rows = read_pages(spark, os.path.join(scratch_dir, "pages")).collect()
    assert len(rows) == 1 and "привет" in rows[0].html and rows[0].url.endswith("a.html")


def test_cp1251_lookup_keeps_line_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "phones.csv")
    with open(path, "w", encoding="cp1251", newline="") as f:
        f.write("link,phone\nhttps://a/1,+7 000 000-00-01\nhttps://a/2,автомобиль продан\nhttps://a/1,+7 000 000-00-02\n")
    rows = read_lookup(spark, path).orderBy("log_seq").collect()
    assert [(r.link, r.phone) for r in rows] == [("https://a/1", "+7 000 000-00-01"), ("https://a/2", "автомобиль продан"),
                                                ("https://a/1", "+7 000 000-00-02")]
