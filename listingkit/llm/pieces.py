"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch of texts are concatenated and indexed by a
suffix array.  A binary search finds, for each piece of the vocabulary, the
range of suffixes that begin with it, which gives every place where the piece
occurs.  Sorted by position, these edges form the lattice of all
segmentations, and relaxing it gives the tokens.

The vocabularies handled are of the BPE kind: there, the best segmentation is
not the path with the highest sum of scores but the one that joins the
best-scored neighbours first, so the lattice is relaxed in that order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.session import ship_package

SPACE = "▁"
#: Characters of text that are encoded together.
BATCH_CHARACTERS = 3_000_000
#: Pairs of neighbours that all words join side by side before long ones are finished.
ROUNDS = 64
#: Sorts after every character, and is in no piece.
_END = 0x110000


class PieceModel:
    """The vocabulary of a BPE model file with byte fallback.

    Only models that leave the text as it is (identity normalisation, spaces
    kept, one space put in front) are accepted, since then decoding restores
    every text.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or not rules.add_dummy_prefix
                or rules.remove_extra_whitespaces or any(p.type in (4, 5) for p in model.pieces)):
            raise ValueError("the model is not a plain BPE model that keeps texts as they are")
        normal = [(p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type == 1]
        self.pieces = sorted(normal)
        self.ids = np.array([i for _, i, _ in self.pieces], np.int32)
        self.longest = max(len(piece) for piece, _, _ in self.pieces)
        #: Joins go by score; pieces of equal score by position alone.
        self.rank = np.unique(-np.array([score for _, _, score in self.pieces]), return_inverse=True)[1].astype(np.int32)
        self.byte_ids = np.array([i for i, p in enumerate(model.pieces) if p.type == 6], np.int32)
        #: What each id stands for.
        self.bytes = [bytes([int(p.piece[3:-1], 16)]) if p.type == 6 else
                      p.piece.replace(SPACE, " ").encode() if p.type == 1 else b"" for p in model.pieces]
        # No piece joins these neighbours, so texts may be cut between them.
        after_space = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _, _ in self.pieces)
        if after_space:
            raise ValueError("the model has pieces that go on after the end of a word")
        alone = "\n" if not any("\n" in piece for piece, _, _ in self.pieces) else ""
        self.words = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|{alone}" if alone else ""))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids."""
        return b"".join([self.bytes[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` characters that follow them.

    As many characters as fit are packed into one number; after sorting, each
    further round doubles the length that the ranks tell apart.
    """
    used = np.zeros(_END, bool)
    used[codes] = True
    rank = np.cumsum(used)[codes]
    bits = int(rank.max()).bit_length()
    length = min(depth, 63 // bits)
    padded = np.append(rank, np.zeros(length, np.int64))
    packed = np.zeros(len(codes), np.int64)
    for i in range(length):
        packed = packed << bits | padded[i:i + len(codes)]
    while True:
        order = np.argsort(packed)
        if length >= depth:
            return order
        rank = np.empty(len(codes), np.int64)
        rank[order] = np.cumsum(np.diff(packed[order], prepend=-1) != 0)
        packed = rank * (len(codes) + 1) + np.append(rank[length:], np.zeros(min(length, len(codes)), np.int64))
        length *= 2


def edges(codes: np.ndarray, model: PieceModel) -> np.ndarray:
    """A table: the number of the piece at each position, by length, or -1.

    All pieces are searched at once, one character after the other: each
    character narrows the range of suffixes that begin with the piece.
    """
    order = suffix_array(codes, model.longest)
    padded = np.append(codes, np.full(model.longest, _END, codes.dtype))
    low, high = np.zeros(len(model.pieces), np.int64), np.full(len(model.pieces), len(order), np.int64)
    sizes = np.array([len(piece) for piece, _, _ in model.pieces])
    letters = np.full((len(model.pieces), model.longest), -1, np.int64)
    for i, (piece, _, _) in enumerate(model.pieces):
        letters[i, :len(piece)] = [ord(c) for c in piece]
    for depth in range(model.longest):
        live = np.flatnonzero((sizes > depth) & (low < high))
        for bound, above in ((low, False), (high, True)):
            a, b = low[live].copy() if not above else first, high[live].copy()
            while (open_ := a < b).any():
                middle = (a + b) // 2
                seen = padded[order[np.minimum(middle, len(order) - 1)] + depth]
                right = open_ & ((seen <= letters[live, depth]) if above else (seen < letters[live, depth]))
                a, b = np.where(right, middle + 1, a), np.where(open_ & ~right, middle, b)
            if above:
                low[live], high[live] = first, a
            else:
                first = a.copy()
    table = np.full((len(codes), model.longest + 1), -1, np.int32)
    counts = np.maximum(high - low, 0)
    piece = np.repeat(np.arange(len(counts)), counts)
    at = order[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
    table[at, sizes[piece]] = piece
    return table


def join_in_order(start: np.ndarray, size: np.ndarray, table: np.ndarray, word: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Join the neighbours that are left, the best-scored pair first, by a queue of pairs."""
    count = len(start)
    at, sizes, words, rank = start.tolist(), size.tolist(), word[start].tolist(), model.rank.tolist()
    left, right = list(range(-1, count - 1)), list(range(1, count + 1))
    queue, order = [], [-1] * count

    def look(i: int) -> None:
        j, order[i] = right[i], -1
        if j < count and words[i] == words[j] and sizes[i] + sizes[j] <= model.longest:
            piece = table.item(at[i], sizes[i] + sizes[j])
            if piece >= 0:
                order[i] = rank[piece] * count + i
                heappush(queue, order[i])

    for i in range(count):
        look(i)
    while queue:
        best = heappop(queue)
        i = best % count
        if order[i] != best:
            continue  # one of the two has been joined to another since
        j = right[i]
        sizes[i], sizes[j], order[j], right[i] = sizes[i] + sizes[j], 0, -1, right[j]
        if right[i] < count:
            left[right[i]] = i
        look(i)
        if left[i] >= 0:
            look(left[i])
    size = np.array(sizes, np.int64)
    return start[size > 0], size[size > 0]


def relax(table: np.ndarray, word: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every token, from single characters upwards.

    In each round every word joins its best-scored pair of neighbours, the
    leftmost of equals, until no neighbours form a piece.  Long words, which
    are few, are finished one pair after the other.
    """
    start, size = np.arange(len(word)), np.ones(len(word), np.int64)
    done_start, done_size = [], []
    none = np.iinfo(np.int64).max
    for _ in range(ROUNDS):
        if not len(start):
            break
        both = size[:-1] + size[1:]
        fits = (word[start[:-1]] == word[start[1:]]) & (both <= model.longest)
        piece = np.where(fits, table[start[:-1], np.where(fits, both, 0)], -1)
        order = np.append(np.where(piece >= 0, model.rank[piece].astype(np.int64) * len(word) + start[:-1], none), none)
        first = np.flatnonzero(np.diff(word[start], prepend=-1))
        best = np.minimum.reduceat(order, first)
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(start))))
        going = (best < none)[group]
        done_start.append(start[~going])
        done_size.append(size[~going])
        joined = np.flatnonzero(going & (order == best[group]))
        size[joined] += size[joined + 1]
        going[joined + 1] = False
        start, size = start[going], size[going]
    start, size = join_in_order(start, size, table, word, model)
    start, size = np.concatenate([*done_start, start]), np.concatenate([*done_size, size])
    order = np.argsort(start)
    return start[order], size[order]


def encode_words(words: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and where each word's ids begin and end."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    table = edges(codes, model)
    start, size = relax(table, word, model)
    piece = table[start, size]
    # A character outside the vocabulary becomes the ids of its bytes.
    n_bytes = np.where(piece >= 0, 1, 1 + (codes[start] > 0x7F) + (codes[start] > 0x7FF) + (codes[start] > 0xFFFF))
    ends = np.cumsum(n_bytes)
    ids = np.empty(ends[-1] if len(ends) else 0, np.int32)
    ids[(ends - n_bytes)[piece >= 0]] = model.ids[piece[piece >= 0]]
    for i in np.flatnonzero(piece < 0):
        ids[ends[i] - n_bytes[i]:ends[i]] = model.byte_ids[list(chr(codes[start[i]]).encode("utf-8", "surrogatepass"))]
    upto = np.bincount(word[start], n_bytes, len(words)).astype(np.int64).cumsum()
    return ids, np.append(0, upto)


def encode_texts(texts: list[str], model: PieceModel) -> list[np.ndarray]:
    """The ids of each text; an empty text has none."""
    found = [model.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
    if not any(found):
        return [np.empty(0, np.int32) for _ in texts]
    coded = pa.chunked_array([pa.array(words, pa.large_string()) for words in found]).combine_chunks().dictionary_encode()
    ids, bounds = encode_words(coded.dictionary.to_pylist(), model)
    code = coded.indices.to_numpy(zero_copy_only=False)
    counts = np.diff(bounds)[code]
    upto = np.append(0, counts.cumsum())
    flat = ids[np.repeat(bounds[code] - upto[:-1], counts) + np.arange(upto[-1])]
    cuts = upto[np.append(0, np.cumsum([len(words) for words in found]))]
    return [flat[a:b] for a, b in pairwise(cuts)]


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, n_pieces, restored`` for each row of ``docs``.

    ``path`` names a model file that every executor can open.  The ids are
    those of the ``sentencepiece`` library without begin and end marks;
    ``restored`` tells whether decoding them gives the text back.  NULL and
    empty texts have no ids.
    """
    ship_package(docs.sparkSession)

    def rows(doc_ids: list, texts: list[str]) -> pa.RecordBatch:
        model = piece_model(path)
        ids = encode_texts(texts, model)
        restored = [model.decode(found) == text for found, text in zip(ids, texts)]
        lengths = np.array([len(found) for found in ids])
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, lengths.cumsum()), pa.int32()), pa.array(np.concatenate(ids)))
        return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), lists, pa.array(lengths, pa.int64()), pa.array(restored)],
                                          ["doc_id", "ids", "n_pieces", "restored"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts, characters = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                characters += len(texts[-1])
                if characters >= BATCH_CHARACTERS:
                    yield rows(doc_ids, texts)
                    doc_ids, texts, characters = [], [], 0
            if texts:
                yield rows(doc_ids, texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, "doc_id long, ids array<int>, n_pieces long, restored boolean")
