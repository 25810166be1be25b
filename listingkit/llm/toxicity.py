"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: unlabelled text is a mixture of
toxic and harmless documents, so its loss as "harmless" is corrected by the
share that the toxic ones must have in it (the class prior).  The corrected
part can't be negative in truth; when it becomes so, the model has begun to
learn single texts by heart, and the training step undoes that instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.session import ship_package

#: The classifier is fitted on at most this many texts of each kind, chosen by
#: a hash of their ids.  Everything else covers all rows.
MOST_TOXIC = 3000
MOST_UNLABELLED = 9000
#: A word becomes a feature if it is in at least this many sampled texts, and
#: if its share of toxic and of unlabelled texts differs by this many standard
#: errors.  The second test keeps out rare words that tell texts apart by chance.
LEAST_TEXTS = 5
LEAST_ERRORS = 4.5
EPOCHS = 300
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def text_words(text: str | None) -> set[bytes]:
    """The distinct lower-case words of a whole text, cut at ASCII punctuation."""
    return set((text or "").lower().encode("utf-8", "surrogatepass").translate(_SPACED).split())


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per word that occurs in a text, and a bias."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic; texts without words get that of the bias."""
        total = self.bias + sum(self.weights[w] for w in self.weights.keys() & text_words(text))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def telling_words(toxic: list[str | None], unlabelled: list[str | None], least_texts: int) -> list[bytes]:
    """The words whose share of texts differs between the two samples, sorted."""
    counts = [Counter(), Counter()]
    for count, texts in zip(counts, (toxic, unlabelled)):
        for text in texts:
            count.update(text_words(text))
    a, b = len(toxic), len(unlabelled)
    out = []
    for word in sorted(counts[0].keys() | counts[1].keys()):
        x, y = counts[0][word], counts[1][word]
        both = (x + y) / (a + b)
        error = np.sqrt(max(both * (1 - both), 1e-12) * (1 / a + 1 / b))
        if x + y >= least_texts and abs(x / a - y / b) >= LEAST_ERRORS * error:
            out.append(word)
    return out


def fit(toxic: list[str | None], unlabelled: list[str | None], prior: float,
        least_texts: int = LEAST_TEXTS, epochs: int = EPOCHS, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Train a logistic classifier with the non-negative unlabelled risk.

    ``prior`` is the share of toxic texts among the unlabelled ones.  Without
    toxic or without unlabelled texts, the model scores every text ``prior``.
    """
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    even = ToxicityModel({}, float(np.log(prior / (1 - prior))))
    if not toxic or not unlabelled:
        return even
    place = {word: i for i, word in enumerate(telling_words(toxic, unlabelled, least_texts))}
    columns, sizes = [], []
    for text in (*toxic, *unlabelled):
        known = np.fromiter((place[w] for w in text_words(text) if w in place), np.int32)
        columns.append(known)
        sizes.append(len(known))
    column, row = np.concatenate(columns).astype(np.int64), np.repeat(np.arange(len(sizes)), sizes)
    is_toxic = np.arange(len(sizes)) < len(toxic)
    n = np.where(is_toxic, len(toxic), len(unlabelled))

    weight = np.zeros(len(place) + 1)
    weight[-1] = even.bias
    mean, square = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, epochs + 1):
        margin = np.bincount(row, weight[column], len(sizes)) + weight[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_harmless = np.logaddexp(0, margin)
        harmless_risk = (np.where(is_toxic, -prior, 1) * as_harmless / n).sum()
        # Slopes of the losses with respect to the margins.
        as_toxic = np.where(is_toxic, prior * (chance - 1), 0) / n
        corrected = np.where(is_toxic, -prior, 1) * chance / n
        slope = as_toxic + corrected if harmless_risk >= 0 else -corrected
        gradient = np.append(np.bincount(column, slope[row], len(place)), slope.sum())
        gradient[:-1] += decay * weight[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({w: float(weight[i]) for w, i in place.items() if abs(weight[i]) > 1e-3}, float(weight[-1]))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on samples of the texts labelled toxic and of all texts.

    ``labels`` has ``doc_id, toxic``; only toxic = 1 confirms anything, and
    the share of such rows is the class prior.  The samples are bounded
    (``MOST_TOXIC``, ``MOST_UNLABELLED``) and the same on every run.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    prior = known.agg(F.avg(F.when(F.col("toxic") == 1, 1.0).otherwise(0.0))).first()[0]
    if prior is None:
        return fit([], [], 0.5)
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").select("doc_id").distinct().orderBy(order).limit(MOST_TOXIC)
    toxic = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").limit(2 * MOST_TOXIC)
    ids = docs.select("doc_id").orderBy(order).limit(MOST_UNLABELLED)
    unlabelled = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").limit(2 * MOST_UNLABELLED)
    texts = lambda sample: [row.text for row in sample.sort("doc_id").toLocalIterator()]
    return fit(texts(toxic), texts(unlabelled), float(prior))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for each row, from its whole text alone."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(text.as_py()) for text in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, "doc_id long, score double")
