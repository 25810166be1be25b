"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a word budget.  Complete passes over the source (epochs)
come first; the rest of the budget is filled by a weighted sample.  Every
document draws an exponential key whose rate is its quality weight, and the
documents with the smallest keys are taken until their words fill the budget.

Only one narrow bucket of keys per source is ever sorted: bucket totals tell
in which bucket the budget ends, so a source may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingkit.llm.common import WORD_CHARACTER, stored

#: Buckets per unit of the key's logarithm; one holds under 0.1% of a source.
FINENESS = 512


def quality_weight(text: Column) -> Column:
    """0.1 to 1: less for texts with many digits and markup-like characters."""
    odd = F.regexp_count(text, F.lit(r"[0-9#*$%&|<>{}=_~^\\]"))
    return F.greatest(F.lit(0.1), 1 - 2 * F.coalesce(odd, F.lit(0)) / F.greatest(F.length(text), F.lit(1)))


def sampling_key(doc_id: str = "doc_id", text: str = "text", seed: int = 7) -> Column:
    """An exponential draw at the rate of the document's weight.

    The draw is a hash of the document, so reruns and retried tasks agree.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.ln(uniform) / F.coalesce(quality_weight(F.col(text)), F.lit(0.1))


def bucket(key: Column) -> Column:
    return F.floor(F.ln(key) * FINENESS)


def source_targets(totals: DataFrame, share: float, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``.

    Sources in code point order (NULL last) take the weights in turn and
    share ``share`` times all words.  No target exceeds ``most`` times its
    source; what a capped source can't take goes to the others by weight.
    There is one row per source, so these windows are small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weighted = totals.select(
        "source", "source_size",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int")).alias("weight"),
        (most * F.col("source_size")).alias("cap"),
    )
    # Fill the sources in the order in which they reach their caps.  With the
    # caps of the earlier ones set aside, the rest is shared by weight; the
    # largest such rate is the one at which no source is above its cap.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rated = weighted.withColumn("rate", (share * F.sum("source_size").over(everything) - before) / rest)
    return rated.select("source", "source_size",
                        F.least("cap", F.col("weight") * F.max("rate").over(everything)).alias("target"))


def mixing_plan(sized: DataFrame, share: float, weights: tuple[float, ...], most: float) -> DataFrame:
    """Per source: its target, complete epochs, and where its sample ends.

    ``sized`` has ``source, size, key``.  The sample takes the keys below
    bucket ``last_bucket`` and, inside it, those up to ``last_key``.  It ends
    with the document that brings the words nearest to the target.
    """
    in_buckets = stored(sized.groupBy("source", bucket(F.col("key")).alias("bucket")).agg(F.sum("size").alias("size")), "mix-buckets")
    targets = source_targets(in_buckets.groupBy("source").agg(F.sum("size").alias("source_size")), share, weights, most)
    epochs = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    targets = stored(targets.withColumn("epochs", epochs)
                     .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])

    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    filled = in_buckets.select("source", "bucket", (so_far - F.col("size")).alias("before"), so_far.alias("after"))
    ends = stored(filled.join(targets, same(filled, targets)).where("before < rest and rest <= after")
                  .select(targets["source"], "bucket", "before", "rest"), "mix-ends")

    last = sized.withColumn("bucket", bucket(F.col("key")))
    last = last.join(ends, same(last, ends) & (last["bucket"] == ends["bucket"])).select(
        ends["source"], "key", "size", "before", "rest")
    last = last.groupBy("source", "key", "before", "rest").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    last = last.withColumn("middle", F.col("before") + upto - F.col("size") / 2).where("middle < rest")
    last = last.groupBy("source").agg(F.max("key").alias("last_key"))

    plan = targets.join(ends, same(targets, ends), "left").select(
        targets["source"], "source_size", "target", "epochs", F.col("bucket").alias("last_bucket"))
    return stored(plan.join(last, same(plan, last), "left").select(
        plan["source"], "source_size", "target", "epochs", "last_bucket", "last_key"), "mix-plan")


def copies(key: Column) -> Column:
    """How often the mix takes a document, given its key and its source's plan."""
    sampled = (bucket(key) < F.col("last_bucket")) | ((bucket(key) == F.col("last_bucket")) & (key <= F.col("last_key")))
    return F.col("epochs") + F.when(sampled, 1).otherwise(0)


def mix(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), most: float = 2.0) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken`` and ``copies``.

    ``size`` is the document's number of words and ``taken`` the words that
    the mix takes from it, repeats counted.  NULL and empty texts have size 0
    and NULL is a source of its own.  Rows equal in doc_id and text share a
    key and are taken together.
    """
    sized = stored(docs.select(
        "doc_id", "source", sampling_key().alias("key"),
        word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = mixing_plan(sized, share, weights, most)
    joined = sized.join(plan, sized["source"].eqNullSafe(plan["source"]))
    return joined.select("doc_id", "size", "source_size", "target", copies(F.col("key")).alias("copies")).withColumn(
        "taken", F.col("size") * F.col("copies"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"{WORD_CHARACTER}+")), F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), most: float = 2.0) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it.

    Columns are those of ``docs``.  Texts are not shuffled unless the plan,
    with one row per source, is too large to broadcast.
    """
    sized = stored(docs.select("source", sampling_key().alias("key"), word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = mixing_plan(sized, share, weights, most)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source").alias("from"), sampling_key().alias("key"))
    taken = rows.join(plan, rows["from"].eqNullSafe(plan["source"])).select("row", copies(F.col("key")).alias("copies"))
    repeated = taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("row.*")
