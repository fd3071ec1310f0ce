"""Resampling documents towards a target collection.

Every run of one or two words is hashed into a bucket. A bucket's gain is the log
ratio of its shares in the target and in the corpus, and a document's weight is the
mean gain of its word runs. Adding Gumbel noise to the weights and keeping the
highest sums draws documents without replacement, each with odds that grow with its
weight.

Texts are read with Arrow's string kernels: a dictionary gives each distinct word a
number, neighbouring numbers form pairs, and only distinct words and pairs are hashed.
The corpus is read twice, for the bucket counts and for the weights. Ranks come from
the counts of each whole-number score, so no task sorts all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpolicy.llm.documents import blocks_of, read_text_table, written

BUCKETS = 10_000
#: Longest run of words that is a feature.
WIDTH = 2
#: Documents of fewer words are weighed but never drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_BYTES = 4_000_000


def word_runs(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Where each text's words begin (with the end of the last), and for each length of run its start words and buckets."""
    parts = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), _BETWEEN_WORDS)
    pieces = pc.list_flatten(parts)
    filled = pc.greater(pc.binary_length(pieces), 0)
    coded = pieces.filter(filled).dictionary_encode()
    bounds = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[parts.offsets.to_numpy()]
    words = [w.encode() for w in coded.dictionary.to_pylist()]
    numbers = coded.indices.to_numpy().astype(np.int64)
    end_of = np.repeat(bounds[1:], np.diff(bounds))

    starts, codes, hashes = np.arange(len(numbers)), numbers, [zlib.crc32(w) for w in words]
    runs = [(starts, np.array(hashes, np.int64)[codes] % BUCKETS if words else codes)]
    for length in range(2, WIDTH + 1):
        fits = starts + length <= end_of[starts]
        starts = starts[fits]
        joined = pa.array(codes[fits] * len(words) + numbers[starts + length - 1]).dictionary_encode()
        before, last = np.divmod(joined.dictionary.to_numpy(), max(len(words), 1))
        hashes = [zlib.crc32(words[w], zlib.crc32(b" ", hashes[b])) for b, w in zip(before.tolist(), last.tolist())]
        codes = joined.indices.to_numpy().astype(np.int64)
        runs.append((starts, np.array(hashes, np.int64)[codes] % BUCKETS if hashes else codes))
    return bounds, runs


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_pylist()
        for rows in blocks_of(sizes, _BLOCK_BYTES):
            yield batch.slice(rows.start, rows.stop - rows.start)


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for block in _blocks(batches):
            for _, buckets in word_runs(block.column("text"))[1]:
                counts += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": seen.astype(np.int32), "n": counts[seen]})

    found = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    above = (target + 1.0) * (corpus.sum() + float(BUCKETS))
    below = (corpus + 1.0) * (target.sum() + float(BUCKETS))
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``n_words``, ``n_features`` and ``weight``, the mean gain of its word runs rounded down."""
    def mean_gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            bounds, runs = word_runs(block.column("text"))
            gain, features = np.zeros(bounds[-1] + 1, np.int64), np.zeros(bounds[-1] + 1, np.int64)
            for starts, buckets in runs:
                gain[starts + 1] += gains[buckets]
                features[starts + 1] += 1
            total, n = (np.diff(np.cumsum(x)[bounds]) for x in (gain, features))
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(np.diff(bounds)), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                             ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(mean_gain, f"id {dict(docs.dtypes)[id_col]}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def draw(weighed: DataFrame, id_col: str = "doc_id", percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Add ``score``, the weight with noise from the id's hash, and ``rank`` among the drawn documents, null for the others."""
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("weight") + gumbel).withColumn("place", F.when(F.col("n_words") >= least_words, F.col("score")))
    # Gains and noise are logarithms, so there are some ten thousand distinct scores at any number of documents.
    counts = scored.where("place is not null").groupBy("place").agg(F.count("*").alias("n"))
    higher = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = F.expr(f"sum(n) over () * {int(percent)} div 100")
    placed = scored.join(F.broadcast(counts.select("place", higher.alias("higher"), last.alias("last"))), "place", "left")
    in_reach = F.coalesce(F.col("higher") < F.col("last"), F.lit(False))
    among_equals = F.row_number().over(Window.partitionBy("place").orderBy(id_col, "n_features", "n_words"))
    rank = F.col("higher") + among_equals
    drawn = placed.where(in_reach).withColumn("rank", F.when(rank <= F.col("last"), rank))
    return drawn.unionByName(placed.where(~in_reach).withColumn("rank", F.lit(None).cast("long"))).drop("place", "higher", "last")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weigh all documents and draw those most like the target: ``n_words, n_features, weight, score, rank`` by id.

    Null and empty texts have no features and weight 0, and are not drawn; with an empty target or corpus every
    gain is that of zero counts. Repeated rows count as often as they occur, and each has a rank of its own. A null id
    is hashed as an empty text.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    return draw(written(weigh(docs, gains, id_col, text_col), "weights"), id_col)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn by how much their words resemble the benchmark's."""
    found = resample(read_text_table(spark, root, "documents"), read_text_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
