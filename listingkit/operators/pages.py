"""Captured pages: status, routing and the local-results cut-off.

Status and routing are native string expressions, so the test of a page
runs in the JVM and only ok pages ever reach a Python extraction stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingkit.functions import links

# Site labels of the auto site and the board site.
AUTO_SITES = ("авто.ру", "автору")
BOARD_SITE = "авито"
BOARD_HOST = "https://board.example"

# Page texts that mark a page as unusable.
NOT_FOUND_HEADING = "Такой страницы"
LOGIN_TEXT = "Войдите, чтобы пользоваться сервисом дальше"
WITHDRAWN_TEXT = "Объявление снято с публикации"
CHALLENGE_WORDS = ("капча", "captcha")
# White space removed from the end of a page before looking for its closing tag.
TRAILING_SPACE = " \t\n\r\f\u000b"
CLOSING_TAG = "</html>"
# So many bytes at the end of a page mostly tell whether it is complete.
END_BYTES = 64


def title_text(html: Column) -> Column:
    return F.regexp_extract(html, r"(?is)<title\b[^>]*>(.*?)</title>", 1)


def is_complete(html: Column) -> Column:
    """Whether the page ends with ``</html>``, white space after it aside."""
    def trimmed(text: Column) -> Column:
        return F.rtrim(text, F.lit(TRAILING_SPACE))

    def closed(text: Column) -> Column:
        return F.lower(F.right(trimmed(text), F.lit(len(CLOSING_TAG)))) == F.lit(CLOSING_TAG)

    # Trimming walks through all of a text, so the whole page is only trimmed
    # if its last bytes hold too little besides white space.
    end = F.substring(html.cast("binary"), -END_BYTES, END_BYTES).cast("string")
    return closed(end) | ((F.length(trimmed(end)) < len(CLOSING_TAG)) & closed(html))


def page_status_expr(site: Column, url: Column, html: Column) -> Column:
    """ok, not_found, challenge, login_wall, withdrawn or truncated: the first
    rule that holds, in that order of precedence after not_found."""
    title = title_text(html)
    # The heading pattern only runs on pages that contain an h1 tag at all.
    has_h1 = html.contains("<h1") | html.contains("<H1")
    heading = has_h1 & html.rlike(r"(?i)<h1\b[^>]*>(?:<[^>]*>)*" + NOT_FOUND_HEADING)
    lowered = F.lower(title)
    challenge = lowered.contains(CHALLENGE_WORDS[0]) | lowered.contains(CHALLENGE_WORDS[1])
    login = site.isin(*AUTO_SITES) & (url.contains("auth") | html.contains(LOGIN_TEXT))
    return (F.when(title.startswith("404") | heading, F.lit("not_found"))
            .when(challenge, F.lit("challenge"))
            .when(login, F.lit("login_wall"))
            .when(html.contains(WITHDRAWN_TEXT), F.lit("withdrawn"))
            .when(~is_complete(html), F.lit("truncated"))
            .otherwise(F.lit("ok")))


def with_status(pages: DataFrame) -> DataFrame:
    return pages.withColumn("status", page_status_expr(F.col("site"), F.col("url"), F.col("html")))


def ok_pages(pages: DataFrame) -> DataFrame:
    """Pages that passed validation; the test runs before any extraction."""
    return pages.where(page_status_expr(F.col("site"), F.col("url"), F.col("html")) == "ok")


def is_ok() -> Column:
    """Whether a page passed validation, for pages ``with_status``."""
    return F.col("status") == "ok"


def page_status(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", page_status_expr(F.col("site"), F.col("url"), F.col("html")).alias("status"))


def extractor_expr(site: Column, url: Column) -> Column:
    """The card extractor for a search page, NULL for an unknown site."""
    auto = (F.when(url.contains("cabinet") | url.contains("agency"), F.lit("cabinet"))
            .when(F.get(F.split(url, "/"), 4) == F.lit("cars"), F.lit("autoru_cards"))
            .otherwise(F.lit("autoru_commercial")))
    board = F.when(url.contains("avtomobili"), F.lit("avito_cars")).otherwise(F.lit("avito_cards"))
    return F.when(site.isin(*AUTO_SITES), auto).when(site == F.lit(BOARD_SITE), board)


def page_routing(pages: DataFrame) -> DataFrame:
    routed = pages.where(F.col("snapshot_id").isNotNull()).select(
        "page_id", "snapshot_id", extractor_expr(F.col("site"), F.col("url")).alias("extractor"))
    return routed.where(F.col("extractor").isNotNull())


def keep_local_pages(flags: DataFrame) -> DataFrame:
    """Pages of each (snapshot, source) up to and including the first end page.

    ``flags`` holds page_id, snapshot_id, source_no, page_no and is_end; the
    window runs over these narrow rows only, never over page HTML.
    """
    w = Window.partitionBy("snapshot_id", "source_no")
    first_end = F.min(F.when(F.col("is_end"), F.col("page_no"))).over(w)
    return (flags.withColumn("_first_end", first_end)
            .where(F.col("_first_end").isNull() | (F.col("page_no") <= F.col("_first_end")))
            .select("page_id", "snapshot_id", "source_no", "page_no"))


absolute_board_link = links.absolute_board_link
