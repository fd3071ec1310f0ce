"""Text quality: a logistic regression on hashed word n-grams.

A text becomes a stream of words and runs of marks, small letters throughout. A word
that repeats one just before it, and a word in capitals, is also noted as such, which
no n-gram of the words themselves would show. Single tokens and pairs are hashed into
slots; a text's vector holds the square root of each slot's share, so its length is
one whatever the text's.

The weights are learned by follow-the-regularised-leader updates, one labelled text at
a time: each slot has its own learning rate, and slots of little use stay at zero. A
text's score is the dot product of its few slots with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.llm.documents import blocks_of, column_hash_share, read_text_table
from logpolicy.llm.shingles import BASE, BYTES, mix

#: Labelled documents that the model is fitted on, about; their whole texts are read.
SAMPLE_DOCS = 10_000
SLOT_BITS = 18
#: Learning rate, its smoothing, and the penalties on the size and the square of a weight.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.05
EPOCHS = 5
#: A text scoring at least this is taken to be good.
GOOD = 0.3

_BLOCK_BYTES = 2_000_000
_BLANK, _MARK, _DIGIT, _LETTER = range(4)
_KIND = np.array([_BLANK if b <= 32 or b == 127 else _DIGIT if 48 <= b <= 57 else _LETTER if b >= 128 or chr(b).isalpha() else _MARK
                  for b in range(256)], np.uint8)
_SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_REPEATED, _CAPITALS = (np.uint64(x) for x in (0x52455045, 0x43415053))


def _tokens(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, kind and hash of every run of letters, digits or marks. ``data`` is not empty."""
    kind = _KIND[data]
    starts = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1])
    sizes = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    powers = np.full(int(sizes.max()), BASE, np.uint64)
    powers[0] = 1
    terms = BYTES[_SMALL[data]] * np.multiply.accumulate(powers)[place]
    hashes = mix(np.add.reduceat(terms, starts) + sizes.astype(np.uint64))
    real = kind[starts] != _BLANK
    return starts[real], kind[starts][real], hashes[real]


def text_vectors(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its slots, in order, and their values; none for a text without tokens."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    starts, kind, hashes = _tokens(data)
    begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
    text = np.searchsorted(begins, starts, "right") - 1

    def near(back: int) -> np.ndarray:
        return np.concatenate([np.zeros(min(back, len(text)), bool), (hashes[back:] == hashes[:-back]) & (text[back:] == text[:-back])])

    repeated = (kind == _LETTER) & (near(1) | near(2))
    small = np.concatenate([[0], np.cumsum((data >= 97) & (data <= 122))])
    large = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    ends = np.append(starts[1:], len(data))
    capitals = (kind == _LETTER) & (small[ends] == small[starts]) & (large[ends] - large[starts] > 1)
    pairs = np.flatnonzero(text[1:] == text[:-1])
    owner = np.concatenate([text, text[pairs], text[repeated], text[capitals]])
    found = np.concatenate([hashes, mix(hashes[pairs] * BASE + hashes[pairs + 1]), np.full(repeated.sum(), mix(_REPEATED[None])[0]),
                            np.full(capitals.sum(), mix(_CAPITALS[None])[0])])
    both, counts = np.unique(owner << SLOT_BITS | (found >> np.uint64(64 - SLOT_BITS)).astype(np.int64), return_counts=True)
    bounds = np.searchsorted(both, np.arange(len(texts) + 1) << SLOT_BITS)
    slots = both & (1 << SLOT_BITS) - 1
    return [(slots[a:b], np.sqrt(counts[a:b] / max(1, counts[a:b].sum()))) for a, b in zip(bounds[:-1], bounds[1:])]


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Learner:
    """Weights kept as sums of gradients; the last one belongs to a slot that every text has."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        slots, values = np.append(slots, 1 << SLOT_BITS), np.append(values, 1.0)
        weights = self.weights(slots)
        gradient = (_sigmoid(weights @ values) - label) * values
        before = self.n[slots]
        self.n[slots] = before + gradient**2
        self.z[slots] += gradient - (np.sqrt(self.n[slots]) - np.sqrt(before)) / ALPHA * weights


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return np.array([_sigmoid(self.weights[slots] @ values + self.weights[-1]) for slots, values in text_vectors(texts)])


def _blocks(texts: pd.Series) -> Iterator[tuple[slice, list[bytes]]]:
    data = [(t or "").encode() for t in texts]
    for rows in blocks_of([len(t) for t in data], _BLOCK_BYTES):
        yield rows, data[rows]


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Fit the model on about ``sample_docs`` labelled documents, chosen by the hash of their id.

    Labels are 0 or 1; null ones are left out, and of several for one document the smallest counts. One task makes
    the updates, in an order that the ids fix. Without labels every text scores 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"))
    parts = max(1, -(-known.count() // sample_docs))
    chosen = known.where(F.pmod(F.xxhash64(F.lit("quality"), "id"), F.lit(parts)) == 0)
    # The sample's size has a fixed bound, so it may be sent to all tasks; only its documents are read further.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, data in _blocks(batch["text"]):
                found = text_vectors(data)
                yield pd.DataFrame({"id": batch["id"][rows], "label": batch["label"][rows],
                                    "slots": [s.astype("<i4").tobytes() for s, _ in found], "vals": [v.astype("<f4").tobytes() for _, v in found]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(np.frombuffer(s, "<i4"), np.frombuffer(v, "<f4"), y) for b in batches for s, v, y in zip(b["slots"], b["vals"], b["label"])]
        learner = Learner()
        for epoch in range(EPOCHS):
            for i in np.random.default_rng(epoch).permutation(len(rows)):
                learner.learn(*rows[i])
        weights = learner.weights()
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"slot": used, "weight": weights[used]})

    kind = dict(docs.dtypes)[id_col]
    sample = texts.mapInPandas(vectors, f"id {kind}, label int, slots binary, vals binary").repartition(1).sortWithinPartitions("id", "slots", "vals")
    found = sample.mapInPandas(learn, "slot int, weight double").toPandas()  # at most one row for each slot
    weights = np.zeros((1 << SLOT_BITS) + 1)
    weights[found["slot"].to_numpy(np.int64)] = found["weight"].to_numpy()
    return QualityModel(weights)


def quality_score(text: Column, model: QualityModel) -> Column:
    """How likely a text is good, from 0 to 1. Null and empty texts get the score of a text without words."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *[model.scores(data) for _, data in _blocks(batch)]]))

    return score(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a fixed fifth of them is held out of the fit to measure accuracy."""
    docs = read_text_table(spark, root, "documents").withColumn("held_out", F.coalesce(column_hash_share(F.col("doc_id"), 5) == 0, F.lit(False)))
    labels = read_text_table(spark, root, "labels").where(column_hash_share(F.col("doc_id"), 5) != 0)
    scored = docs.select("doc_id", "held_out", quality_score(F.col("text"), fit_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
