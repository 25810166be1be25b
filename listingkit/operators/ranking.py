"""Row numbers that no task has to sort a whole snapshot for.

A snapshot may hold a third of all ads, so its rows are put in order in parts:
each part is numbered by itself, and moved up by the rows of the parts before
it.  Only the parts' sizes, counted where the rows already lie, travel again.

The sizes are counted from the finished rows, not from a few of their columns.
That way Spark finds that both need the same shuffle, and neither scans nor
shuffles the ads a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ads are put in order in parts of this many consecutive numbers.
DEFAULT_BUCKET_WIDTH = 1 << 16
BUCKET = "_rank_bucket"


def bucket(order: str, width: int) -> Column:
    return F.expr(f"`{order}` div {int(width)}")


def rows_before(keys: list[str], order: list[Column]) -> Column:
    """How many rows of its group lie in the parts before this one."""
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_size").over(before), F.lit(0))


def same(left: DataFrame, right: DataFrame, keys: dict[str, str]) -> Column:
    """Whether the keys of ``left`` equal those of ``right``; NULL equals NULL."""
    condition = F.lit(True)
    for a, b in keys.items():
        condition = condition & left[a].eqNullSafe(right[b])
    return condition


def numbered_by_groups(rows: DataFrame, sheet: list[str], groups: list[str], within: list[str], out: str) -> DataFrame:
    """Number the rows of each ``sheet`` from 1, by ``groups`` and then by ``within``, NULLs last.

    The rows of a group are gathered in a list, so groups have to be bounded.
    """
    keys = [*sheet, *groups]
    rest = [c for c in rows.columns if c not in keys]
    place = [part for c in within for part in (F.col(c).isNull(), F.col(c))]
    ordered = F.sort_array(F.collect_list(F.struct(F.struct(*place).alias("place"), F.struct(*rest).alias("row"))))
    lists = rows.groupBy(*keys).agg(ordered.alias("_rows"))
    sizes = lists.select(*keys, F.size("_rows").alias("_size"))
    offsets = sizes.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                           rows_before(sheet, [F.col(g).asc_nulls_last() for g in groups]).alias("_before"))
    placed = lists.join(offsets, same(lists, offsets, {k: f"_key{i}" for i, k in enumerate(keys)}))
    return placed.select(*keys, "_before", F.posexplode("_rows").alias("_place", "_row")).select(
        *keys, "_row.row.*", (F.col("_before") + F.col("_place") + 1).cast("long").alias(out))
