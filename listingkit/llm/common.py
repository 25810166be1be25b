"""Shared pieces of the corpus operators: table access, stored results, words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.session import run_folder

#: One or more ASCII blanks (space and U+0009 to U+000D), in Java's syntax.
BLANKS = r"[ \t-\r]+"
#: A character that belongs to a word.
WORD_CHARACTER = r"[^ \t-\r]"
#: A run of ASCII letters, ASCII digits and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: What stands between terms, once A-Z are lower-cased.
TERM_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage in a place that survives lost executors, keeps a
    costly stage from running again for each of its readers, and tells Spark
    the size of the result, so that a small one is broadcast and a large one
    is not.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII blanks."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def spaced_terms(text: Column) -> Column:
    """The terms of a text with A-Z lower-cased.  The first or last one is empty if a gap stands there."""
    return F.split(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), TERM_GAPS)


#: A group with more than this share of all rows is joined apart.
LARGE_SHARE = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join the groups (with ``n``, their number of rows) to their rows.

    There are fewer than 1/``LARGE_SHARE`` large groups, so every task gets
    them, and their rows stay where they are.
    """
    large = F.col("n") > rows.count() * LARGE_SHARE
    common = F.broadcast(groups.where(large))
    rest = rows.join(common.select(*keys), keys, "left_anti")
    return rows.join(common, keys).unionByName(rest.join(groups.where(~large), keys))
