"""Language identification with one n-gram filter for all languages.

The filter is a table of slots; each slot holds one bit per language. An n-gram
that is typical of a language sets the language's bit in two slots. Looking an
n-gram up is one AND of two slots, which gives all languages that know it. A text
is scored by the share of its n-grams that each language knows, less the share
that chance alone would give (the filter's false positives).

The filter has a fixed size, so every task can hold it at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.llm.documents import column_hash_share, read_text_table, release_memory

#: Labelled documents of each language that the filter is fitted on, about; their whole texts are read.
SAMPLE_DOCS = 600
SLOT_BITS = 20
GRAM = 4
UNKNOWN = "und"
_FACTORS = (0x1E35A7BD, 0x5F356495)
#: An n-gram is typical of a language if its share there is at least this part of its largest share in any.
TYPICAL = 0.3

#: Bytes as the n-grams see them: small letters, bytes of non-ASCII letters, and spaces for all else.
_FOLD = np.array([b | 32 if 65 <= b <= 90 or 97 <= b <= 122 else b if b >= 128 else 32 for b in range(256)], np.uint8)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of all texts as numbers, and where each text's begin; texts are padded with spaces."""
    joined = _FOLD[np.frombuffer(b"".join(b" " + t + b"   " for t in texts), np.uint8)]
    lengths = np.fromiter((len(t) + GRAM for t in texts), np.int64, len(texts))
    b = np.concatenate([joined, np.full(GRAM - 1, 32, np.uint8)]).astype(np.uint32)
    n = len(joined)
    return b[:n] | b[1:n + 1] << 8 | b[2:n + 2] << 16 | b[3:n + 3] << 24, np.concatenate([[0], np.cumsum(lengths)[:-1]])


def _slots(grams: np.ndarray, factor: int) -> np.ndarray:
    return (grams * np.uint32(factor)) >> np.uint32(32 - SLOT_BITS)


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]
    slots: np.ndarray

    def false_positives(self) -> np.ndarray:
        full = np.array([np.count_nonzero(self.slots >> np.uint64(k) & np.uint64(1)) for k in range(len(self.languages))])
        return (full / len(self.slots)) ** len(_FACTORS)

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """For each text and language, the corrected share of n-grams that the language knows."""
        grams, starts = _grams(texts)
        kind = np.uint8 if len(self.languages) <= 8 else np.uint64
        slots = self.slots.astype(kind)
        known = slots[_slots(grams, _FACTORS[0])] & slots[_slots(grams, _FACTORS[1])]
        # N-grams of spaces alone say nothing.
        real = grams != np.uint32(0x20202020)
        known[~real] = 0
        total = np.maximum(np.add.reduceat(real, starts, dtype=np.int64), 1)
        seen = np.stack([np.add.reduceat(known >> kind(k) & kind(1), starts, dtype=np.int64) for k in range(len(self.languages))], 1)
        chance = self.false_positives()
        return np.clip((seen / total[:, None] - chance) / np.maximum(1 - chance, 1e-9), 0, 1)


def fit_filter(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
               sample_docs: int = SAMPLE_DOCS) -> LanguageFilter:
    """Fit the filter on about ``sample_docs`` labelled documents of each language, chosen by the hash of their key.

    At most 64 languages; rows without label or text are left out.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}  # one row for each language
    languages = sorted(counts)
    if len(languages) > 64:
        raise ValueError(f"{len(languages)} languages; the filter has room for 64")
    if not languages:
        return LanguageFilter([], np.zeros(1 << SLOT_BITS, np.uint64))
    chosen = F.lit(False)
    for lang in languages:
        parts = max(1, round(counts[lang] / sample_docs))
        chosen = chosen | ((F.col(lang_col) == lang) & (F.pmod(F.xxhash64(F.lit("sample"), F.col(key_col)), F.lit(parts)) == 0))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = np.unique(_grams([t.encode() for t in texts])[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    sample = rows.where(chosen).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    grams = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    sizes = {r.lang: r.n for r in grams.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    size, bit = (F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, value(i, lang))])[F.col("lang")]
                 for value in (lambda i, lang: float(sizes.get(lang, 1)), lambda i, lang: int(np.int64(np.uint64(1 << i)))))
    by_gram = grams.select("gram", "n", (F.col("n") / size).alias("share"), bit.alias("bit")).groupBy("gram").agg(
        F.max("share").alias("most"), F.collect_list(F.struct("n", "share", "bit")).alias("langs"))
    typical = by_gram.select("gram", F.aggregate(
        F.filter("langs", lambda x: (x.n >= 3) & (x.share >= TYPICAL * F.col("most"))), F.lit(0).cast("long"),
        lambda s, x: s.bitwiseOR(x.bit)).alias("mask")).where("mask != 0")
    places = F.array(*[F.shiftright((F.col("gram") * F.lit(f)).bitwiseAND(0xFFFFFFFF), 32 - SLOT_BITS) for f in _FACTORS])
    set_slots = (typical.select(F.explode(places).alias("slot"), "mask").groupBy("slot").agg(F.expr("bit_or(mask)").alias("mask"))
                 .toPandas())  # at most 2^SLOT_BITS rows
    slots = np.zeros(1 << SLOT_BITS, np.uint64)
    slots[set_slots["slot"].to_numpy()] = set_slots["mask"].to_numpy().astype(np.uint64)
    return LanguageFilter(languages, slots)


def language_of(text: Column, model: LanguageFilter) -> Column:
    """A struct of ``lang_pred`` and ``score``, the corrected share of n-grams that the language knows.

    Texts that are null or hold no letter, and all texts if the model knows no language, are ``und`` with score 0.
    Ties go to the first language by name.
    """
    languages = np.array([*model.languages, UNKNOWN])

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, score = np.full(len(batch), len(languages) - 1), np.zeros(len(batch))
            lettered = np.array([isinstance(t, str) and any(map(str.isalpha, t)) for t in batch], bool)
            where, texts = np.flatnonzero(lettered), batch[lettered].tolist()
            for i in range(0, len(texts) if model.languages else 0, 500):
                shares = model.shares([t.encode() for t in texts[i:i + 500]])
                best[where[i:i + 500]], score[where[i:i + 500]] = shares.argmax(1), shares.max(1)
            yield pd.DataFrame({"lang_pred": languages[best], "score": score})
            release_memory()

    return predict(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a fixed quarter of them is held out of the fit to measure accuracy."""
    docs = read_text_table(spark, root, "documents").withColumn("held_out", F.coalesce(column_hash_share(F.col("doc_id"), 4) == 2, F.lit(False)))
    found = language_of(F.col("text"), fit_filter(docs.where(~F.col("held_out"))))
    return docs.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score")
