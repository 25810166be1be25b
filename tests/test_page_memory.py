"""Reading pages takes little memory, however many pages a task is given.

The pages are made up for the test.
"""

from __future__ import annotations

import gc

import pyarrow as pa
import pytest

from listingkit.functions.html import Node, parse
from listingkit.operators import cards as CD
from listingkit.operators import extract as E

CARD = '<div class="ListingItem"><a class="ListingItemTitle__link" href="/a">M</a></div>'
PAGE_COLUMNS = ("page_id", "url", "html")
PASS_COLUMNS = (*CD.PAGE_COLUMNS, "extractor", "status")
READERS = {
    "card_promotions": (E._promotions, E.schema_of(("page_id", E.L), ("link", E.S)), PAGE_COLUMNS, CARD),
    "layout_break_watch": (E._ad_count, E.schema_of(("ads", E.L)), (*PAGE_COLUMNS, "extractor", "captured_at"), CARD),
    "incremental_page_ingest": (CD._page_pass, CD.PASS_SCHEMA, PASS_COLUMNS, CARD),
    "page_totals_extract": (E._totals, E.schema_of(("page_id", E.L), ("is_end", E.B)), PAGE_COLUMNS, CARD),
    "ad_link_extract": (E._links, E.schema_of(("page_id", E.L), ("href", E.S)), PAGE_COLUMNS, CARD),
    "competitor_report_from_pages": (lambda page: CD._page_pass({**page, "status": "ok", "extractor": "autoru_cards"}), CD.PASS_SCHEMA, PASS_COLUMNS, CARD),
    "snapshot_completeness": (lambda page: E._totals({**page, "url": "https://board.example/"}), E.schema_of(("page_id", E.L), ("count_text", E.S)), PAGE_COLUMNS, CARD),
}


def test_a_page_is_freed_when_it_is_done():
    gc.collect()
    gc.disable()
    try:
        root = parse(CARD * 3)
        assert len(root.find_all(lambda n: n.tag == "a")) == 3
        del root
        assert not [o for o in gc.get_objects() if isinstance(o, Node)]
    finally:
        gc.enable()


@pytest.mark.parametrize("name", READERS)
def test_records_are_sent_on_before_all_pages_are_read(name):
    reader, schema, columns, body = READERS[name]
    done = []

    def noting(page):
        done.append(page["page_id"])
        return reader(page)

    html = body + "x" * (E.SENT_AFTER // 2)
    batch = pa.RecordBatch.from_pylist([{**dict.fromkeys(columns), "page_id": i, "url": "/cars/", "html": html} for i in range(5)])
    sent = []
    for part in E.reading_stage(noting, schema, columns)(iter([batch])):
        sent.append((part.num_rows, len(done)))
    assert sent == [(2, 2), (2, 4), (1, 5)]
