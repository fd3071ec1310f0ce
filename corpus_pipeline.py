"""From raw documents to packed training sequences.

The stages drop texts without a known language, keep one document of each
near-duplicate group, drop documents that repeat benchmark items, blank out
secrets, and pack what is left. Each stage's result is written as Parquet and
read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.llm.contamination import find_contamination
from logpolicy.llm.documents import read_text_table, written
from logpolicy.llm.languages import UNKNOWN, fit_filter, language_of
from logpolicy.llm.near_duplicates import near_duplicates
from logpolicy.llm.packing import pack
from logpolicy.llm.secret_scan import redact, scan_secrets

#: A text counts as written in a known language if this share of its n-grams is typical of one.
LEAST_SCORE = 0.2


def _new_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts that resemble none of the languages of the labelled documents.

    Without any labelled document there is nothing to compare with, and all texts with letters stay.
    """
    model = fit_filter(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = _new_name(docs, "found")
    return (docs.withColumn(found, language_of(F.col("text"), model))
            .where((F.col(f"{found}.lang_pred") != UNKNOWN) & (F.col(f"{found}.score") >= LEAST_SCORE)).drop(found))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once.

    Documents without an id all stay, and so do null and blank texts. Of rows that repeat an id, any one stays.
    """
    extra = near_duplicates(docs.select("doc_id", "text")).where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(extra.hint("merge"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a word window of a benchmark item. Null and empty texts hold none and stay."""
    key = _new_name(docs, "key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    hit = find_contamination(keyed, read_text_table(spark, sf_dir, "benchmark"), id_col=key).where("contaminated").select(key).distinct()
    return keyed.join(hit.hint("merge"), key, "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark, and bring the text's length up to date. Null and empty texts stay as they are."""
    spans = _new_name(docs, "secrets")
    clean = scan_secrets(docs, into=spans).withColumn("text", redact(F.col("text"), F.col(spans)))
    return (clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences with the word-level tokenizer in the folder that TOKENIZER_DIR names.

    Null and empty texts take one token, the end mark.
    """
    return pack(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known_languages", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; gives the pieces of the packed sequences."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
