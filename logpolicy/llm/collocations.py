"""Phrases whose words occur together more often than apart, for each language.

The texts are read twice. The first pass only makes fingerprints: with the prefix
sums of a polynomial over a block's bytes, the hash of every word and word pair is one
subtraction and one product. A shuffle adds up how often each fingerprint occurs, and
those that reach the least count fill a bitmap. In the second pass only words, and
longer phrases all of whose pairs are marked there, are looked at again: each distinct
one is compared with its first occurrence in the block word by word, so fingerprints
that collide part again, and is then written out and counted as text. A longer phrase
cannot be frequent unless its pairs are, so nothing frequent is lost, and the counts
are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpolicy.llm.documents import blocks_of, read_text_table, release_memory, written
from logpolicy.llm.shingles import BASE, BYTES, mix

#: Words of the longest phrase, and the occurrences that a phrase needs.
LONGEST, LEAST_COUNT = 4, 30
#: A phrase is dropped if a longer one around it has this share of its occurrences, in percent.
MOSTLY_LONGER = 80
#: Phrases reported for each language.
REPORTED = 2000
UNKNOWN = "und"

_BLOCK_CHARS = 2_000_000
#: Bits of the largest bitmap; with more frequent fingerprints it sorts out fewer phrases, and the counts stay exact.
_MOST_BITS = 28
_BLANK, _BREAK = 32, 10
_FOLD = bytes(_BLANK if b == 9 else _BREAK if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


@dataclass
class Phrases:
    """The words of some texts in one language, and the phrases that start at each."""

    texts: list[bytes]
    lang: str

    def __post_init__(self) -> None:
        data = np.frombuffer(b"\n".join(self.texts).translate(_FOLD) + b"\n", np.uint8)
        inside = (data != _BLANK) & (data != _BREAK)
        edges = np.diff(inside.astype(np.int8), prepend=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.piece = np.cumsum(data == _BREAK, dtype=np.int32)[starts]
        # One blank after every word, so that a phrase is one stretch of bytes.
        self.sizes = ends - starts
        self.ends = np.cumsum(self.sizes + 1) - 1
        self.starts = self.ends - self.sizes
        self.bytes = np.full(int(self.ends[-1]) + 1 if len(starts) else 0, _BLANK, np.uint8)
        self.letters = data[inside]
        self.bytes[np.arange(len(self.letters)) + np.repeat(np.arange(len(starts)), self.sizes)] = self.letters

    def starts_of(self, words: int) -> np.ndarray:
        """The words that begin a phrase of so many words inside one piece."""
        first = np.arange(max(0, len(self.piece) - words + 1))
        return first[self.piece[first] == self.piece[first + words - 1]]

    @cached_property
    def _prefix(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sums of the polynomial before and after each word, and the factor that moves a word to the front."""
        n = len(self.bytes)
        terms = BYTES[self.bytes]
        terms *= _powers(int(BASE), n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, out=terms)])
        return sums[self.starts], sums[self.ends], _powers(pow(int(BASE), -1, 2**64), n)[self.starts]

    def fingerprints(self, first: np.ndarray, words: int) -> np.ndarray:
        """Hashes of language and text of the phrases that begin at ``first``."""
        before, after, shift = self._prefix
        salt = int.from_bytes(self.lang.encode()[:64], "little") % (2**64 - 59)
        return mix((after[first + words - 1] - before[first]) * shift[first] + mix(np.array([salt], np.uint64)))

    @cached_property
    def numbers(self) -> np.ndarray:
        """Equal numbers for equal words."""
        offsets = np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(self.sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(self.letters))])
        return words.dictionary_encode().indices.to_numpy()

    def counted(self, first: np.ndarray, words: int) -> tuple[list[str], list[int]]:
        """The distinct phrases that begin at ``first``, with their occurrences there."""
        texts, counts = [], []
        while len(first):
            _, where, group = np.unique(self.fingerprints(first, words), return_index=True, return_inverse=True)
            pointer = first[where]
            same = np.all([self.numbers[first + i] == self.numbers[pointer + i][group] for i in range(words)], axis=0)
            counts += np.bincount(group[same], minlength=len(where)).tolist()
            texts += [self.bytes[a:b].tobytes().decode() for a, b in zip(self.starts[pointer].tolist(), self.ends[pointer + words - 1].tolist())]
            first = first[~same]
        return texts, counts


def _phrases(batches: Iterator[pd.DataFrame]) -> Iterator[Phrases]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for rows in blocks_of([len(t) for t in texts], _BLOCK_CHARS):
                yield Phrases([t.encode() for t in texts.iloc[rows]], lang)
        release_memory()


def frequent_bitmap(texts: DataFrame, least: int = LEAST_COUNT, most_bits: int = _MOST_BITS) -> np.ndarray:
    """A bitmap of the fingerprints of words and word pairs that occur at least ``least`` times in a language."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for phrases in _phrases(batches):
            for words in (1, 2):
                prints, n = np.unique(phrases.fingerprints(phrases.starts_of(words), words), return_counts=True)
                yield pd.DataFrame({"print": prints.view(np.int64), "n": n})

    frequent = written(texts.mapInPandas(count, "print long, n long").groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                       .select("print"), "frequent_prints")
    bits = min(most_bits, max(10, (16 * frequent.count()).bit_length()))
    place = F.shiftrightunsigned("print", 64 - bits)
    rows = frequent.select(place.alias("place")).selectExpr("shiftright(place, 6) AS word", "shiftleft(1L, cast(place & 63 AS int)) AS bit")
    words = rows.groupBy("word").agg(F.expr("bit_or(bit)").alias("bits")).toPandas()  # at most 2^(most_bits - 6) rows
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def _marked(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    place = prints >> np.uint64(64 - (len(bitmap).bit_length() + 5))
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_phrases(texts: DataFrame, least: int = LEAST_COUNT, most_bits: int = _MOST_BITS) -> DataFrame:
    """``lang, words, phrase, f``: phrases of up to ``LONGEST`` words that occur at least ``least`` times in a language.

    ``texts`` has ``lang`` and ``text``, neither null. One more row for each language, of 0 words, counts all words.
    """
    bitmap = frequent_bitmap(texts, least, most_bits)

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for phrases in _phrases(batches):
            yield pd.DataFrame({"lang": phrases.lang, "words": 0, "phrase": "", "f": [len(phrases.piece)]})
            pairs = np.zeros(len(phrases.piece) + LONGEST, bool)
            for words in range(1, LONGEST + 1):
                first = phrases.starts_of(words)
                if words <= 2:
                    marked = _marked(bitmap, phrases.fingerprints(first, words))
                    if words == 2:
                        pairs[first] = marked
                else:
                    marked = np.all([pairs[first + i] for i in range(words - 1)], axis=0)
                text, n = phrases.counted(first[marked], words)
                if text:
                    yield pd.DataFrame({"lang": phrases.lang, "words": words, "phrase": text, "f": n})

    return (texts.mapInPandas(read_back, "lang string, words int, phrase string, f long").groupBy("lang", "words", "phrase")
            .agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("words") == 0)))


def _parts(first: str, count: str) -> F.Column:
    return F.array_join(F.slice("split", F.expr(first), F.expr(count)), " ")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, reported: int = REPORTED,
                 most_bits: int = _MOST_BITS) -> DataFrame:
    """The ``reported`` strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, and ``n`` all words of the language;
    the score is two million times ``a / (l + r)``, rounded down. Phrases never run across punctuation or line ends.
    A phrase that mostly occurs inside one longer phrase is left out. Null texts are empty, a null language is
    ``und``, repeated rows count as often as they occur, and an empty table has no phrases.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = written(frequent_phrases(texts, least, most_bits), "frequent_phrases")
    counts = found.where("words > 0").select("lang", "phrase", "f")
    split = found.where("words > 1").withColumn("split", F.split("phrase", " ")).withColumnRenamed("f", "a")

    cuts = (split.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", "a", "k", _parts("1", "k").alias("left"), _parts("k + 1", "words - k").alias("right")))
    score = F.expr("int(2000000BD * a div (l + r))")
    scored = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inner = (split.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
             .groupBy("lang", _parts("at", "size").alias("phrase")).agg(F.max("a").alias("around")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(f"around is null or 100BD * around < {MOSTLY_LONGER}BD * a")

    # First the best of each share of a language's phrases, then the best of those.
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    ranked = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "share"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= reported)
    totals = found.where("words = 0").select("lang", F.col("f").alias("n"))
    return (ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                                               F.col("cut.score").cast("long").alias("score")))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language's documents."""
    return collocations(read_text_table(spark, root, "documents"))
