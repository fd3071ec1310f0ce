"""Every stage of the corpus pipeline on null, empty, repeated and long texts, and with clashing column names."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

KEY = "9f14a7029c8514dfe98aba92898d323168e199da"  # made up for the test
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "s", "lt", "")]
SCHEMA = "doc_id long, text string, lang string, n_chars long, secrets string, found string, key string"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


BASE = prose(1, 120)
TEXTS = [(1, BASE), (2, BASE.upper()), (3, BASE + " extra"), (4, prose(2, 80)), (5, None), (6, ""), (7, "  \n "), (8, "Word"), (9, "word"),
         (10, prose(3, 9000)), (10, prose(3, 9000)), (None, BASE), (12, f'{prose(5, 60)} api_key = "{KEY}" {prose(6, 9)}')]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", len(t or ""), "a", "b", "c") for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    window = " ".join(BASE.split()[:12])
    spark.createDataFrame([("a", window), ("b", None), ("c", "")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_texts_without_a_known_language_go(spark, docs, folder):
    texts_with_letters = Counter(i for i, t in TEXTS if t and t.strip())
    kept = pipeline.keep_known_languages(spark, docs, folder)
    assert kept.columns == docs.columns
    assert not {5, 6, 7} & set(ids(kept)) and {1, 4, 10, 12, None} <= set(ids(kept))
    assert ids(pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), folder)) == texts_with_letters


def test_one_document_of_each_group_stays(spark, docs, folder):
    kept = pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == Counter([None, 1, 4, 5, 6, 7, 8, 10, 12])


def test_documents_with_benchmark_items_go(spark, docs, folder):
    kept = pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == Counter([4, 5, 6, 7, 8, 9, 10, 10, 12])


def test_secrets_are_blanked_and_other_texts_stay(spark, docs, folder):
    clean = pipeline.blank_secrets(spark, docs, folder)
    rows = clean.collect()
    assert clean.columns == docs.columns and all(r.secrets == "a" for r in rows)
    assert Counter((r.doc_id, r.text) for r in rows if r.doc_id != 12) == Counter((i, t) for i, t in TEXTS if i != 12)
    text, = (r for r in rows if r.doc_id == 12)
    assert KEY not in text.text and text.text.startswith(prose(5, 60)) and text.n_chars == len(text.text)


def test_every_token_is_packed_once(spark, docs, folder):
    pieces = pipeline.pack_sequences(spark, docs, folder).collect()
    assert set(r.doc_id for r in pieces) == {i for i, _ in TEXTS}
    for doc in (1, 4, 5, 6, 10):
        own = [r for r in pieces if r.doc_id == doc]
        copies = sum(i == doc for i, _ in TEXTS)
        assert sum(r.length for r in own) == copies * own[0].doc_tokens
    assert {r.doc_tokens for r in pieces if r.doc_id in (5, 6)} == {1}


def test_stages_take_empty_tables(spark, docs, folder):
    none = spark.createDataFrame([], docs.schema)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
