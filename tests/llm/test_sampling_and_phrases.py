"""Resampling, quality scores and phrases against brute-force versions on small made-up rows, odd ones included."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from logpolicy.llm import collocations, importance_resampling, quality
from tests.llm.test_text_operators import TEXTS, lower, prose

TARGET = prose(40, 300)


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with null, empty, repeated and long texts, repeated and missing ids, and columns that operators name themselves."""
    more = [(i, prose(i, i % 45) + (" " + TARGET[i:i + 300]) * (i % 3 == 0), "en") for i in range(100, 180)]
    rows = [(i, t, None if t == "Word" else "en") for i, t in TEXTS] + more
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, score string, rank int").repartition(3)


def word_buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return len(words), [zlib.crc32(w.encode()) % 10_000 for w in words + [" ".join(p) for p in zip(words, words[1:])]]


def test_documents_are_drawn_by_their_likeness_to_the_target(spark, docs):
    target = spark.createDataFrame([(TARGET,), (None,), ("",)], "text string")
    rows = [(r.doc_id, *word_buckets(r.text)) for r in docs.collect()]
    corpus, wanted = Counter(b for *_, found in rows for b in found), Counter(word_buckets(TARGET)[1])
    above, below = corpus.total() + 10_000, wanted.total() + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * above / ((n + 1) * below))) for b, n in corpus.items()}
    expected = []
    for i, words, found in rows:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected.append([i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for rank, row in enumerate(able[:25 * len(able) // 100], 1):
        row[5] = rank
    got = importance_resampling.resample(docs, target)
    assert sorted(map(repr, map(list, got.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()))) == sorted(map(repr, expected))
    assert importance_resampling.resample(docs.limit(0), target).count() == 0
    assert importance_resampling.resample(docs, target.limit(0)).count() == len(rows)


def test_a_slice_of_texts_gives_its_own_words():
    texts = pa.array(["Über uns", None, "zwei Wörter", "", "ein Maß"])
    bounds, runs = importance_resampling.word_runs(texts.slice(2))
    assert bounds.tolist() == [0, 2, 2, 4]
    assert sorted(b for _, found in runs for b in found.tolist()) == sorted(word_buckets("zwei Wörter")[1] + word_buckets("ein Maß")[1])


def brute_phrases(rows, least, reported):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + n] for p, a in able.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * f[p[i:i + n]]}
        found = []
        for p in able.keys() - inner:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, le, r, totals[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(found)[:reported], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def sentences(spark):
    few = ["Ça  va\tbien", "new york city", "a a a a a", "is new york", "the end", "über"]
    rows = [("en" if i % 3 else None, ", ".join(few[(i * k) % 6] for k in range(1, 1 + i % 5)) + "\nthe\rend. " + prose(i % 7, 6), 1) for i in range(60)]
    return spark.createDataFrame([*rows, ("en", None, 1), ("de", "", 1), ("", "x", 1)], "lang string, text string, n int").repartition(4)


@pytest.mark.parametrize("reported", [2000, 3])
def test_phrases_have_exact_counts(sentences, reported):
    got = collocations.collocations(sentences, least=4, reported=reported)
    assert sorted(map(tuple, got.collect())) == brute_phrases([(r.lang, r.text) for r in sentences.collect()], 4, reported) != []
    assert collocations.collocations(sentences.limit(0)).count() == 0


def test_colliding_fingerprints_part_again(sentences, monkeypatch):
    phrases = collocations.Phrases([b"one two one two", b"two one, one"], "en")
    monkeypatch.setattr(phrases, "fingerprints", lambda first, words: first * 0)
    assert sorted(zip(*phrases.counted(phrases.starts_of(2), 2))) == [("one two", 2), ("two one", 2)]
    # A bitmap with far too few bits only lets more phrases through.
    full = collocations.frequent_phrases(sentences.na.fill("").select("lang", "text"), 4, most_bits=10)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, collocations.frequent_phrases(sentences.na.fill("").select("lang", "text"), 4).collect()))


def test_quality_is_learned_from_labels(spark, docs):
    # Made-up junk: words in a row, capitals, stray marks.
    junk = [lambda w: " ".join(w[0] for _ in w), lambda w: " ".join(x.upper() + "!!" for x in w), lambda w: " ".join(x + "###" for x in w)]
    rows = [(i, junk[i % 3](prose(i, 60).split()) if i % 4 == 0 else prose(i, 60), i) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = texts.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 4 > 0) AS quality")
    odd = spark.createDataFrame([(1, None), (None, 0), (2, 1), (9999, 0)], labels.schema)
    model = quality.fit_quality(texts, labels.union(odd))
    scores = {r[0]: r[1] for r in texts.where("doc_id >= 300").select("doc_id", quality.quality_score(texts.text, model)).collect()}
    right = [(s >= quality.GOOD) == (i % 4 > 0) for i, s in scores.items()]
    assert len(right) == 100 and sum(right) >= 97
    odd_scores = [r[0] for r in docs.select(quality.quality_score(docs.text, model)).collect()]
    assert len(odd_scores) == docs.count() and all(0 <= s <= 1 for s in odd_scores)
    empty = quality.fit_quality(texts, labels.limit(0))
    assert {r[0] for r in texts.limit(5).select(quality.quality_score(texts.text, empty)).collect()} == {0.5}
