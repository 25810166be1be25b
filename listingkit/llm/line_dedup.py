"""Removal of lines and passages that occur in more than one place of the corpus.

Each line is normalised and hashed, equal digests are grouped over the whole
corpus, and all but the earliest occurrence are removed, unless a line is short
and stands alone.  Then longer passages are removed likewise, wherever in a line they start and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingkit.llm.common import join_groups, stored
from listingkit.llm.passages import repeated_passages
from listingkit.session import ship_package

#: Repeated lines in a row go if they have so many characters together.  A
#: shorter one is a common phrase or a heading, found in texts that share nothing else.
LEAST_CHARACTERS = 120
BLANKS = frozenset(" \t\n\v\f\r")


def line_units(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and digest of each line with a word.

    Offsets count code points and leave out the line feed.  Digests ignore
    letter case and the amount of white space.
    """
    start = 0
    for line in text.split("\n"):
        words = line.casefold().split()
        if words:
            yield start, start + len(line), blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest()
        start += len(line) + 1


def lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line, start, end, digest`` of every line with a word, ``line`` being its number."""
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, numbers, starts, ends, digests = [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for number, (start, end, digest) in enumerate(line_units(text.as_py())):
                    doc_ids.append(doc_id)
                    numbers.append(number)
                    starts.append(start)
                    ends.append(end)
                    digests.append(digest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "line", "start", "end", "digest"])

    held = docs.where("doc_id is not null and text is not null")
    return held.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, "doc_id long, line int, start int, end int, digest binary")


def repeated_lines(docs: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``doc_id, start, end, kept_doc_id, kept_start`` of each line to remove.

    The earliest occurrence, by doc_id and then by offset, stays.  Of the
    others those go that make up ``least_characters`` with the repeated lines
    next to them.  Counting combines before the shuffle, and only digests
    found twice are joined back to their occurrences.
    """
    units = stored(lines(docs), "lines")
    first = units.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    found = join_groups(units, stored(first, "repeated-digests"), ["digest"])
    repeats = found.where(F.struct("doc_id", "start") != F.col("kept"))
    in_a_row = F.col("line") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("line"))
    together = F.sum(F.col("end") - F.col("start")).over(Window.partitionBy("doc_id", "row"))
    return repeats.withColumn("row", in_a_row).withColumn("together", together).where(F.col("together") >= least_characters).select(
        "doc_id", "start", "end", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start"))


def without_repeats(docs: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Add ``clean_text`` and ``removed`` to ``doc_id, text``, row by row.

    ``removed`` lists the spans taken out of the original text (``start, end,
    kept_doc_id, kept_start``, in text order, never overlapping).  A removed
    line goes with the line feed after it, a passage within a line with the
    blank after it.  NULL texts stay NULL, and a row without a doc_id stays
    whole, since its lines have no rank.  Rows repeated under one doc_id are
    treated as one document.
    """
    span = F.array_sort(F.collect_set(F.struct("start", "end", "kept_doc_id", "kept_start"))).alias("removed")
    lines_out = stored(repeated_lines(docs, least_characters).groupBy("doc_id").agg(span), "removed-lines")
    passages_out = repeated_passages(docs, lines_out).groupBy("doc_id").agg(span.alias("passages"))
    spans = stored(lines_out.join(passages_out, "doc_id", "full").select("doc_id", F.array_sort(F.concat(
        *[F.coalesce(c, F.array().cast(lines_out.schema["removed"].dataType)) for c in ("removed", "passages")])).alias("removed")), "removed-spans")
    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = [disjoint(spans.as_py()) for spans in batch["removed"]]
            clean = [cut(text.as_py(), spans) for text, spans in zip(batch["text"], removed)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(clean, pa.string()), pa.array(removed, batch["removed"].type)], ["doc_id", "clean_text", "removed"])

    removed = "array<struct<start:int,end:int,kept_doc_id:long,kept_start:int>>"
    return joined.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("removed", F.array().cast(removed)).alias("removed")
                         ).mapInArrow(work, f"doc_id long, clean_text string, removed {removed}")


def disjoint(spans: list[dict]) -> list[dict]:
    """Sorted spans that cover the same text without overlapping: each ends where the next one starts."""
    out: list[dict] = []
    for span in spans:
        if out and span["end"] <= out[-1]["end"]:
            continue
        if out and span["start"] < out[-1]["end"]:
            out[-1]["end"] = span["start"]
            if out[-1]["start"] == span["start"]:
                out.pop()
        out.append(span)
    return out


def cut(text: str | None, spans: list[dict]) -> str | None:
    """``text`` without the spans and the blanks that end them.

    The line feed after a span stays if an earlier part of its line does.
    """
    if not spans:
        return text
    kept, at, line_start = [], 0, True
    for span in spans:
        if part := text[at:span["start"]]:
            kept.append(part)
            line_start = part[-1] == "\n"
        at = span["end"]
        if text[at:at + 1] in (BLANKS if line_start else BLANKS - {"\n"}):
            at += 1
    return "".join(kept) + text[at:]
