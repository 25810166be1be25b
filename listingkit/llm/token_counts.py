"""Token counts of whole texts for byte-level BPE tokenizers.

A text's tokens never cross its pre-tokens (words with their leading space,
numbers, runs of punctuation), so the pieces of a pre-token are counted once,
however many texts hold it, and joined to the pre-token frequencies of the
documents.  The ids of a text are never built.

Pre-tokens that are entries of the vocabulary are counted on the spot: their
pieces are a table of fixed size.  The others are sent to the task that
counts them.  To keep that shuffle small, documents travel in blocks: a
pre-token's row lists the places in the block that hold it.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.session import ship_package

#: The published split pattern of byte-level BPE.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A block ends at this many characters or documents.
BLOCK_CHARACTERS = 12_000_000
BLOCK_DOCUMENTS = 1 << 16
#: Places whose pieces are added up before they are sent on.
PLACES = 3_000_000
#: Longer texts are split into parts at a space after a word.
PART = 1_000_000

BLOCKS = "block string, token string, places binary, pieces binary, documents binary"


def settled(text: str) -> bool:
    """True if all characters were in Unicode 3.2 already."""
    try:
        text.encode("latin-1")
        return True
    except UnicodeEncodeError:
        return all(unicodedata.ucd_3_2_0.category(c) != "Cn" for c in set(text))


class Pieces:
    """Counts the pieces of pre-tokens with the tokenizer's own library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, decoders

        self.tokenizer = Tokenizer.from_file(path)
        self.special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        decode = decoders.ByteLevel().decode
        # Entries that are no whole characters decode to the replacement mark.
        entries = sorted({decode([entry]) for entry in self.tokenizer.get_vocab()} - {""} - set(self.special))
        self.entries = pa.array([entry for entry in entries if "�" not in entry])
        self.entry_pieces = self.count(self.entries.to_pylist())

    def pre_tokens(self, text: str) -> list[str]:
        """Split like the tokenizer.

        Libraries disagree on whether characters new to Unicode are letters,
        so texts that hold such characters are split by the tokenizer itself.
        """
        if settled(text):
            return PRE_TOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, tokens: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(tokens, add_special_tokens=False)
        return np.fromiter((len(pieces) for pieces in found), np.int64, len(tokens))


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def parts(text: str) -> Iterator[str]:
    """``text`` in parts that no pre-token crosses."""
    while len(text) > PART:
        cut = regex.search(r"(?<=\S) ", text, pos=PART)
        if not cut:
            break
        yield text[:cut.start()]
        text = text[cut.start():]
    yield text


class Block:
    """Pre-tokens of consecutive documents, gathered as Arrow strings."""

    def __init__(self):
        self.tokens, self.sizes, self.places = [], [], []
        self.doc_ids, self.n_bytes, self.special, self.characters = [], [], [], 0

    def add(self, doc_id: int | None, text: str, counter: Pieces) -> None:
        special = counter.split_special.findall(text)
        for between in counter.split_special.split(text) if special else (text,):
            for part in parts(between):
                found = counter.pre_tokens(part)
                self.tokens.append(pa.array(found, pa.large_string()))
                self.places.append(len(self.doc_ids))
                self.sizes.append(len(found))
        self.doc_ids.append(doc_id)
        self.n_bytes.append(len(text.encode("utf-8", "surrogatepass")))
        self.special.append(len(special))
        self.characters += len(text)

    def rows(self, name: str, counter: Pieces) -> pa.RecordBatch:
        """One row for the documents and one for each pre-token still to be counted."""
        coded = pa.chunked_array(self.tokens, pa.large_string()).combine_chunks().dictionary_encode()
        code, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
        place = np.repeat(np.array(self.places, np.int64), self.sizes)
        entry = pc.index_in(distinct, counter.entries.cast(pa.large_string())).fill_null(-1).to_numpy(zero_copy_only=False)
        known = np.where(entry >= 0, counter.entry_pieces[entry], 0)
        n_tokens = np.array(self.special) + np.bincount(place, known[code], len(self.doc_ids)).astype(np.int64)

        open_ = entry[code] < 0
        code, place = code[open_], place[open_]
        order = np.argsort(code, kind="stable")
        code, place = code[order], place[order].astype(np.uint16)
        starts = np.flatnonzero(np.diff(code, prepend=-1))
        offsets = np.append(starts, len(code)).astype(np.int32) * 2
        places = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(place)])
        n = len(starts)
        documents = np.array([[i is not None for i in self.doc_ids], [i or 0 for i in self.doc_ids], self.n_bytes, n_tokens], np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array([name] * (n + 1)), pa.concat_arrays([pa.nulls(1, pa.string()), distinct.take(pa.array(code[starts])).cast(pa.string())]),
            pa.concat_arrays([pa.nulls(1, pa.binary()), places]), pa.nulls(n + 1, pa.binary()),
            pa.array([documents.tobytes()] + [None] * n, pa.binary())], ["block", "token", "places", "pieces", "documents"])


def blocks(docs: DataFrame, path: str) -> DataFrame:
    """Pre-token frequencies by block of documents (see ``Block.rows``)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        counter, task, block, n = pieces(path), TaskContext.get().partitionId(), Block(), 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                block.add(doc_id.as_py(), text.as_py() or "", counter)
                if block.characters >= BLOCK_CHARACTERS or len(block.doc_ids) == BLOCK_DOCUMENTS:
                    yield block.rows(f"{task}-{n}", counter)
                    block, n = Block(), n + 1
        if block.doc_ids:
            yield block.rows(f"{task}-{n}", counter)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, BLOCKS)


def count_pieces(rows: DataFrame, path: str) -> DataFrame:
    """Turn places of pre-tokens into pieces per place.

    Rows arrive sorted by pre-token.  Each one is counted when it first
    comes, and its pieces are added up per block and place.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, last, last_pieces = pieces(path), None, 0
        held, size = [], 0
        for batch in batches:
            documents = batch.filter(pc.is_null(batch["token"]))
            if len(documents):
                yield documents
            batch = batch.filter(pc.is_valid(batch["token"]))
            if not len(batch):
                continue
            coded = batch["token"].dictionary_encode()
            tokens = coded.dictionary.to_pylist()
            fresh = counter.count(tokens[tokens[0] == last:])
            found = np.concatenate([[last_pieces], fresh]) if tokens[0] == last else fresh
            last, last_pieces = tokens[-1], found[-1]
            held.append((batch["block"], batch["places"], found[coded.indices.to_numpy()]))
            size += pc.sum(pc.binary_length(batch["places"])).as_py() // 2
            if size >= PLACES:
                yield per_place(held)
                held, size = [], 0
        if held:
            yield per_place(held)

    return rows.mapInArrow(work, BLOCKS)


def per_place(held: list[tuple[pa.Array, pa.Array, np.ndarray]]) -> pa.RecordBatch:
    """One row per block: its places, and the pieces found at each."""
    coded = pa.chunked_array([block for block, _, _ in held]).combine_chunks().dictionary_encode()
    sizes = np.concatenate([pc.binary_length(places).to_numpy() for _, places, _ in held]) // 2
    place = np.frombuffer(b"".join(p for _, places, _ in held for p in places.to_pylist()), np.uint16)
    key, at = np.unique(np.repeat(coded.indices.to_numpy().astype(np.int64), sizes) << 16 | place, return_inverse=True)
    total = np.bincount(at, np.repeat(np.concatenate([n for _, _, n in held]), sizes)).astype(np.int64)
    starts = np.flatnonzero(np.diff(key >> 16, prepend=-1))
    parts = list(zip(starts, np.append(starts[1:], len(key))))
    binary = lambda values: pa.array([values[a:b].tobytes() for a, b in parts], pa.binary())
    return pa.RecordBatch.from_arrays([
        coded.dictionary.take(pa.array(key[starts] >> 16)), pa.nulls(len(parts), pa.string()),
        binary((key & 0xFFFF).astype(np.uint16)), binary(total), pa.nulls(len(parts), pa.binary())],
        ["block", "token", "places", "pieces", "documents"])


def _documents(block: pd.DataFrame) -> pd.DataFrame:
    """Add up a block; its rows hold no more entries than its texts have pre-tokens."""
    whole = block["places"].isna()
    has_id, doc_ids, n_bytes, n_tokens = np.frombuffer(block.loc[whole, "documents"].iloc[0], np.int64).reshape(4, -1)
    total = n_tokens.copy()
    for places, found in zip(block.loc[~whole, "places"], block.loc[~whole, "pieces"]):
        total[np.frombuffer(places, np.uint16)] += np.frombuffer(found, np.int64)
    return pd.DataFrame({"doc_id": pd.Series(doc_ids, dtype="Int64").where(has_id == 1), "n_bytes": n_bytes, "n_tokens": total})


def token_counts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``docs``.

    ``path`` names a byte-level BPE file of the ``tokenizers`` library that
    every executor can open.  Counts equal the library's without begin, end
    or padding tokens; special strings inside a text count as one token, as
    they do there.  A NULL text counts as empty: 0 bytes and 0 tokens.
    """
    ship_package(docs.sparkSession)
    spread = blocks(docs, path).repartition(F.coalesce("token", "block")).sortWithinPartitions("token")
    return count_pieces(spread, path).groupBy("block").applyInPandas(_documents, "doc_id long, n_bytes long, n_tokens long")
