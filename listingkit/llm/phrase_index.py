"""Benchmark passages inside documents, by a positional inverted index.

The index lists where the words of the test items stand in the documents.  An
item occurs in a document where all its words keep their distances.  So the
positions of each word, less its place in the item, are intersected, from the
rarest words on: the two rarest of each window of an item leave few places
where it could be, and only there the whole text is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingkit.llm.common import TERM, spaced_terms, stored


def document() -> Column:
    """What identifies a row: rows equal in doc_id and text have equal results."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def passages(items: DataFrame) -> DataFrame:
    """``passage, words, items``: each different word sequence of the items, and the items that have it."""
    words = F.array_remove(spaced_terms(F.col("text")), "")
    found = items.select("item_id", words.alias("words")).where(F.size("words") > 0)
    return stored(found.groupBy("words").agg(F.collect_set("item_id").alias("items")).select(
        F.monotonically_increasing_id().alias("passage"), "words", "items"), "passages")


def postings(docs: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``word, term`` with a number for each word, and the index: ``term, doc, pos`` for each place where a document has it."""
    terms = stored(words.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term")), "terms")
    tokens = docs.select(document().alias("doc"), F.posexplode(spaced_terms(F.col("text"))).alias("pos", "word"))
    return terms, stored(tokens.join(terms, "word").select("term", "doc", "pos"), "postings")


def rarest_pairs(places: DataFrame, index: DataFrame, length: int) -> DataFrame:
    """The two rarest words of each window: ``passage, at, term, next_at, next_term``.

    ``places`` has ``passage, at, term, n``, a row for each word of a passage of
    ``n`` words.  Windows with a word that no document has are left out.
    """
    counted = places.join(index.groupBy("term").agg(F.count("*").alias("occurs")), "term", "left")
    last_start = F.greatest(F.col("n") - length, F.lit(0))
    starts = F.sequence(F.greatest(F.col("at") - length + 1, F.lit(0)), F.least(F.col("at"), last_start))
    windows = counted.withColumn("start", F.explode(starts)).groupBy("passage", "start").agg(
        F.sort_array(F.collect_list(F.struct("occurs", "at", "term"))).alias("by_rarity"))
    first, second = F.col("by_rarity")[0], F.coalesce(F.get("by_rarity", F.lit(1)), F.col("by_rarity")[0])
    return windows.where(first["occurs"].isNotNull()).select(
        "passage", first["at"].alias("at"), first["term"].alias("term"),
        second["at"].alias("next_at"), second["term"].alias("next_term")).distinct()


def candidate_places(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """``doc, passage, shift``: where both words of a pair stand as far apart as in the passage.

    ``shift`` is the position of the passage's first word.
    """
    rarest = index.join(pairs, "term").select(
        "doc", "passage", (F.col("pos") - F.col("at")).alias("shift"), F.col("next_term").alias("term"),
        (F.col("pos") - F.col("at") + F.col("next_at")).alias("pos"))
    others = index.join(pairs.select(F.col("next_term").alias("term")).distinct(), "term", "left_semi")
    return rarest.join(others, ["doc", "pos", "term"], "left_semi").select("doc", "passage", "shift").distinct()


def words_in_place(docs: DataFrame, candidates: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """Each word of a candidate that the text has where the passage has it.

    Returns ``doc, pos, passage`` with ``run``, the unbroken words around it,
    and ``near``, the words in place in the window that starts with it.
    """
    texts = docs.select(document().alias("doc"), "text").join(candidates.select("doc").distinct(), "doc", "left_semi")
    tokens = texts.select("doc", F.posexplode(spaced_terms(F.col("text"))).alias("pos", "word")).distinct()
    expected = candidates.join(places, "passage").withColumn("pos", F.col("shift") + F.col("at"))
    there = expected.join(tokens, ["doc", "pos", "word"])
    line = Window.partitionBy("doc", "passage", "shift").orderBy("at")
    islands = there.withColumn("island", F.col("at") - F.row_number().over(line)).withColumn(
        "near", F.count("*").over(line.rangeBetween(0, length - 1)))
    return islands.withColumn("run", F.count("*").over(Window.partitionBy("doc", "passage", "shift", "island")))


def benchmark_hits(docs: DataFrame, items: DataFrame, length: int = 10, near: int = 8) -> DataFrame:
    """Which words of each document come from test items, and from which.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``.  A
    window is ``length`` consecutive words of an item, or a whole shorter one.
    Returns ``doc_id, n_words, n_hit, items, near_items`` for each row:
    ``n_hit`` counts the words inside an occurrence of a window, ``items`` has
    the ids of items with such windows, in order as strings.  ``near_items``
    also has those with only ``near`` words of a window in their places, the
    window's two rarest or those of another window there among them.

    NULL and empty texts have no words and no hits; items without words match
    nothing, and an item without an id is hit but not listed.
    """
    sought = passages(items)
    words = sought.select("passage", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    terms, index = postings(docs, words)
    places = stored(words.join(terms, "word"), "passage-words")
    candidates = stored(candidate_places(index, stored(rarest_pairs(places, index, length), "rarest-pairs")), "candidates")

    whole = F.least(F.lit(length), F.col("n"))
    there = words_in_place(docs, candidates, places, length)
    exact = F.col("run") >= whole
    found = stored(there.select("doc", "pos", "passage", exact.alias("exact"), (exact | (F.col("near") >= F.least(F.lit(near), whole))).alias("near")
                                ).where("near or exact"), "passage-hits")
    hit = found.where("exact").select("doc", "pos").distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    in_docs = found.groupBy("doc", "passage").agg(F.max("exact").alias("exact"))
    listed = in_docs.join(sought.select("passage", F.explode("items").alias("item")), "passage")
    item = F.col("item").cast("string")
    by_doc = listed.groupBy("doc").agg(F.sort_array(F.collect_set(F.when(F.col("exact"), item))).alias("items"),
                                       F.sort_array(F.collect_set(item)).alias("near_items"))
    results = stored(by_doc.join(hit, "doc", "full"), "benchmark-hits")

    none = F.array().cast("array<string>")
    counted = docs.select("doc_id", document().alias("doc"), F.coalesce(F.regexp_count("text", F.lit(TERM)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(results, "doc", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
