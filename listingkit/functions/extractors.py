"""Per-page readers: one parsed page in, raw text fields out.

These run inside Arrow-batched extraction stages on the executors.  They
only locate elements and return their raw text or attributes; typing and
cleaning (digits, trimming, joining, defaults) happen afterwards as native
Spark expressions.  Selectors of each site live here, in one place.
"""

from __future__ import annotations

from listingkit.functions.html import Node, by_attr, by_class, by_class_part, by_tag, text_of

# Auto-site listing markup.
CARD = "ListingItem"
CARD_LIST = "ListingCars_outputType_list"
CARD_TITLE = "ListingItemTitle__link"
CARD_SUMMARY = "ListingItem__summary"
SPEC_COLUMN = "ListingItemTechSummaryDesktop__column"
SPEC_CELL = "ListingItemTechSummaryDesktop__cell"
PLACE_BLOCK = "ListingItem__placeBlock"
PAGINATION_PAGE = "ListingPagination__page"
TOTAL_BUTTON = "ButtonWithLoader__content"
# Classes and data markers that end the local results.
END_MARKERS = ("items-extraTitle",)
NEXT_BUTTONS = ("ListingPagination__next", "styles-module-listItem_arrow_next")
DISABLED = ("Button_disabled", "styles-module-item_disabled")
# Board markup.
SUBMIT_LABEL = "Показать объявления"
# Labels of the auto-site ad page.
SPEC_LABELS = {"body": "Кузов", "engine": "Двигатель", "drive": "Привод", "color": "Цвет", "vin": "VIN"}
DISCOUNT_LABELS = {"trade_in": "В трейд-ин", "credit": "В кредит", "insurance": "С каско",
                   "max_discount": "Максимальная"}
RUN_LABEL = "Пробег"
# Labels of the board car ad page ("Label: value" rows).
BOARD_LABELS = {
    "generation": "Поколение", "complectation": "Комплектация", "capacity": "Объём двигателя",
    "engine": "Модификация", "engine_type": "Тип двигателя", "transmission": "Коробка передач",
    "drive": "Привод", "body": "Тип кузова", "year": "Год выпуска",
}


def is_end_page(root: Node) -> bool:
    for n in root.iter():
        cls = n.attrs.get("class")
        if not cls:
            continue
        for marker in END_MARKERS:
            if marker in cls:
                return True
        for button in NEXT_BUTTONS:
            if button in cls and any(d in cls for d in DISABLED):
                return True
    return False


def page_totals(root: Node, url: str) -> dict:
    out = {"count_text": None, "submit_zero": False, "last_page_text": None, "is_end": is_end_page(root)}
    if url.startswith("https://board.example"):
        counter = root.find(by_attr("data-marker", "page-title/count"))
        if counter is not None:
            out["count_text"] = counter.text()
        else:
            button = root.find(by_attr("data-marker", "search-filters/submit-button"))
            out["submit_zero"] = button is not None and button.text().strip() == SUBMIT_LABEL
    else:
        out["count_text"] = text_of(root.find(by_class(TOTAL_BUTTON)))
    pages = root.find_all(by_class(PAGINATION_PAGE))
    if pages:
        out["last_page_text"] = pages[-1].text()
    return out


def mark_rows(root: Node) -> list[dict]:
    rows = []
    for i, row in enumerate(root.find_all(by_attr("data-marker", "popular-rubricator/links/row")), start=1):
        rows.append({"row_no": i,
                     "mark": text_of(row.find(by_attr("data-marker", "popular-rubricator/link"))),
                     "count_text": text_of(row.find(by_attr("data-marker", "popular-rubricator/count")))})
    return rows


#: Class of the model links on an auto-site make page.
MODEL_LINK = "ListingPopularMMM__itemName"


def model_hrefs(root: Node) -> list[str | None]:
    """Model links of an auto-site make page, in document order."""
    return [n.get("href") for n in root.find_all(by_class(MODEL_LINK))]


def category_hrefs(root: Node) -> list[str | None]:
    return [a.get("href") for a in root.find_all(
        lambda n: n.tag == "a" and n.get("data-marker") == "popular-rubricator/link")]


def description(root: Node) -> str | None:
    """Text inside spans (each text once) and a newline per br, in order."""
    box = root.find(by_class("CardDescriptionHTML"))
    if box is None:
        return None
    pieces: list[str] = []

    # A stack of its own copes with any depth of nesting.
    waiting: list[tuple[Node | str, bool]] = [(child, False) for child in reversed(box.children)]
    while waiting:
        item, in_span = waiting.pop()
        if isinstance(item, str):
            if in_span:
                pieces.append(item)
        elif item.tag == "br":
            pieces.append("\n")
        else:
            inside = in_span or item.tag == "span"
            waiting.extend((child, inside) for child in reversed(item.children))
    return "".join(pieces)


def goods_items(root: Node) -> list[dict]:
    items = []
    for item in root.find_all(by_attr("data-marker", "item")):
        seller_box = item.find(by_class_part("iva-item-sellerInfo"))
        seller = seller_box.find(by_tag("p")) if seller_box is not None else None
        link = item.find(by_tag("a", itemprop="url"))
        meta = item.find(by_tag("meta", itemprop="description"))
        items.append({
            "title": text_of(item.find(by_tag("h3", itemprop="name"))),
            "dealer": text_of(seller),
            "price_text": text_of(item.find(by_attr("data-marker", "item-price"))),
            "geo": text_of(item.find(lambda n: n.cls.startswith("geo-root"))),
            "href": link.get("href") if link is not None else None,
            "description": meta.get("content") if meta is not None else None,
        })
    return items


def ad_hrefs(root: Node, url: str) -> list[str | None]:
    if "cabinet" in url or "agency" in url:
        return [a.get("href") for box in root.find_all(by_class("Listing__item"))
                for a in box.find_all(lambda n: n.tag == "a" and n.has_class("OfferSnippetRoyalSpec__title"))]
    if url.startswith("https://board.example") and "avtomobili" in url:
        block = root.find(by_class_part("items-items"))
        if block is None:
            return []
        return [a.get("href") for a in block.find_all(lambda n: n.tag == "a" and n.class_contains("iva-item-sliderLink"))]
    if "/cars/" in url:
        return [a.get("href") for a in root.find_all(lambda n: n.tag == "a" and n.has_class(CARD_TITLE))]
    return []


def sale_attributes(root: Node) -> str | None:
    node = root.find(lambda n: n.get("id") == "sale-data-attributes" and "data-bem" in n.attrs)
    return node.get("data-bem") if node is not None else None


def spec_cells(root: Node) -> dict:
    """Raw texts of the ad page's labelled rows and discount list."""
    out: dict = {}
    titles = root.find_all(by_class("CardInfoGroupedRow__cellTitle"))
    for key, label in SPEC_LABELS.items():
        title = next((t for t in titles if label in t.text()), None)
        value = title.following(root, by_class("CardInfoGroupedRow__cellValue")) if title is not None else None
        out[key] = text_of(value)
    out["complectation"] = text_of(root.find(lambda n: n.tag == "span" and n.has_class(
        "CardInfoGroupedRow__cellValue_complectationName")))
    cells = root.find_all(by_class("CardInfoRow__cell"))
    run_cell = next((c for c in cells if c.text().strip() == RUN_LABEL), None)
    out["run_text"] = text_of(run_cell.following(root, by_class("CardInfoRow__cell"))) if run_cell else None
    names = root.find_all(by_class("CardDiscountList__itemName"))
    for key, label in DISCOUNT_LABELS.items():
        name = next((n for n in names if label in n.text()), None)
        value = name.following(root, by_class("CardDiscountList__itemValue")) if name is not None else None
        out[key + "_text"] = text_of(value)
    return out


def card_promotions(root: Node) -> list[dict]:
    out = []
    for card in root.find_all(by_class(CARD)):
        title = card.find(lambda n: n.tag == "a" and n.has_class(CARD_TITLE))
        place = card.find(by_class(PLACE_BLOCK))
        more = card.find(by_class("BrazzersMore__text"))
        out.append({
            "link": title.get("href") if title is not None else None,
            "place_html": place.outer_html() if place is not None else "",
            "tags": [b.text() for b in card.find_all(by_class("Badge"))],
            "more_text": text_of(more),
            "slides": len(card.find_all(by_class("Brazzers__page"))),
        })
    return out


def contact(root: Node) -> dict:
    button = root.find(by_class("OfferPhone__showPhoneText"))
    number = root.find(by_class("SellerPopup__phoneNumber"))
    return {"has_button": button is not None, "phone_text": text_of(number)}


def autoru_cards(root: Node, commercial: bool) -> list[dict]:
    """Raw fields of each result card of an auto-site listing page."""
    box = root.find(by_class(CARD_LIST))
    if box is None:
        return []
    out = []
    for card in box.find_all(by_class(CARD)):
        ix = card.index()
        title = ix.first(CARD_TITLE, "a")
        columns = ix.all(SPEC_COLUMN)
        first = [c.text() for c in columns[0].find_all(by_class(SPEC_CELL))] if columns else []
        second = [c.text() for c in columns[1].find_all(by_class(SPEC_CELL))] if len(columns) > 1 else []
        price_boxes = ix.all("ListingItem__price")
        prices = [p.text() for p in price_boxes]
        if len(price_boxes) == 1:
            inner = [p.text() for p in price_boxes[0].children if isinstance(p, Node)]
            prices = inner or prices
        place = ix.first(PLACE_BLOCK)
        out.append({
            "link": title.get("href") if title is not None else None,
            "mark_model": text_of(title),
            "first_cells": first,
            "second_cells": second,
            "commercial": commercial,
            "year": text_of(ix.first("ListingItem__year")),
            "prices": prices,
            "with_nds": ix.first("ListingItem__withNds") is not None,
            "km_age": text_of(ix.first("ListingItem__kmAge")),
            "stock": text_of(ix.first("ListingItem__stock")),
            "dealer": text_of(ix.first("ListingItem__salonName", "a")),
            "place_html": place.outer_html() if place is not None else "",
            "tags": [b.text() for b in ix.all("Badge")],
            "more_text": text_of(ix.first("BrazzersMore__text")),
            "slides": len(ix.all("Brazzers__page")),
        })
    return out


def _board_label(root: Node, label: str) -> str | None:
    """Value of a 'Label: value' row: the parent text after the label span."""
    span = root.find(lambda n: n.tag == "span" and label in n.text())
    if span is None:
        return None
    return root.parent_of(span).text().replace(f"{label}: ", "")


def avito_car(root: Node) -> dict | None:
    """Raw fields of a board car ad page; None when it has no title."""
    title = root.find(by_tag("h1", itemprop="name"))
    if title is None:
        return None
    fields = {key: _board_label(root, label) for key, label in BOARD_LABELS.items()}
    price = root.find(by_class_part("style-price-value-main"))
    price_span = price.find(by_tag("span")) if price is not None else None
    gallery = root.find(by_class_part("images-preview-previewWrapper"))
    seller = root.find(by_class_part("style-seller-info-name"))
    seller_link = seller.find(by_tag("a")) if seller is not None else None
    fields.update({
        "title": title.text(),
        "price_text": text_of(price),
        "list_price": price_span.get("content") if price_span is not None else None,
        "condition": text_of(root.find(by_class_part("style-newLabel"))),
        "badge": text_of(root.find(by_class_part("CardBadge-title"))),
        "dealer": text_of(seller_link),
        "gallery_items": len(gallery.children) if gallery is not None else None,
    })
    return fields


def avito_cards(root: Node) -> list[dict]:
    """Raw fields of each commercial vehicle card of a board search page."""
    serp = root.find(by_attr("data-marker", "catalog-serp"))
    if serp is None:
        return []
    out = []
    for item in serp.find_all(by_attr("data-marker", "item")):
        seller_box = item.find(by_class_part("iva-item-sellerInfo"))
        seller = seller_box.find(by_tag("p")) if seller_box is not None else None
        link = item.find(by_tag("a", itemprop="url"))
        out.append({
            "title": text_of(item.find(by_tag("h3", itemprop="name"))),
            "params": text_of(item.find(lambda n: n.tag == "p" and n.get("data-marker") == "item-specific-params")),
            "dealer": text_of(seller),
            "price_text": text_of(item.find(by_attr("data-marker", "item-price"))),
            "badge": text_of(item.find(lambda n: n.tag == "span" and n.class_contains("SnippetBadge-title-oSImJ"))),
            "href": link.get("href") if link is not None else None,
            "link_title": link.get("title") if link is not None else None,
        })
    return out


def autoru_detail(root: Node) -> dict:
    """Raw fields of an auto-site ad page beyond its sale attributes."""
    out = spec_cells(root)
    out["description"] = description(root)
    out["tags"] = [t.text() for t in root.find_all(by_class("CardDescription__badgesItem"))]
    out["in_stock"] = text_of(root.find(by_class("CardImageGallery__badges")))
    return out


def ad_count(root: Node, extractor: str) -> int:
    """How many ads a search page shows, by the extractor that reads it."""
    if extractor == "cabinet":
        return len(root.find_all(by_class("Listing__item")))
    if extractor == "avito_cars":
        block = root.find(by_class_part("items-items"))
        return len(block.find_all(lambda n: n.tag == "a" and n.class_contains("iva-item-sliderLink"))) if block is not None else 0
    if extractor == "avito_cards":
        return len({id(item) for serp in root.find_all(by_attr("data-marker", "catalog-serp"))
                    for item in serp.find_all(by_attr("data-marker", "item"))})
    box = root.find(by_class(CARD_LIST))
    return len(box.find_all(by_class(CARD))) if box is not None else 0
