"""Column expressions for cleaning listing text.

All of these are native Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space characters found inside prices and specs.
NBSP = "\u00a0"   # no-break space
THIN = "\u2009"   # thin space

# Availability labels as shown on the sites.
IN_STOCK = "В наличии"
IN_TRANSIT = "В пути"
TO_ORDER = "На заказ"

# The yes word of the job tables' active flag.
YES = "да"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_digits_long(c: str | Column) -> Column:
    """Every digit of the text read as one long; NULL with no digit or on overflow.

    ``от 2 100 000 ₽`` gives 2100000.
    """
    return F.regexp_replace(col(c), "[^0-9]", "").try_cast("long")


def first_number(c: str | Column) -> Column:
    """The first number in a text, where digit groups may be split by spaces
    or U+00A0; 0 when the text has no digit.  ``1 234 567 ads`` gives 1234567."""
    found = F.regexp_extract(col(c), "[0-9]+(?:[ \u00a0]+[0-9]+)*", 0)
    return F.coalesce(all_digits_long(found), F.lit(0).cast("long"))


def text_int(c: str | Column) -> Column:
    """The text as an integer, else NULL (``н/д`` is NULL)."""
    return col(c).try_cast("int")


def drop_thin_spaces(c: str | Column) -> Column:
    """Delete U+2009 and turn U+00A0 into a plain space."""
    return F.translate(col(c), NBSP + THIN, " ")


def plain_spaces(c: str | Column) -> Column:
    """Turn U+00A0 into a plain space."""
    return F.translate(col(c), NBSP, " ")


def is_yes(c: str | Column) -> Column:
    """A job's active flag: lower-cased text exactly ``да``; NULL is no."""
    return F.coalesce(F.lower(col(c)) == F.lit(YES), F.lit(False))


def null_if_zero(c: Column) -> Column:
    return F.when(c != 0, c)
