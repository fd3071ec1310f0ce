"""Each text operator against a brute-force version on small made-up rows, odd ones included.

All words, credentials and benchmark items here are invented for the tests.
"""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logpolicy.llm import contamination, languages, near_duplicates, packing, paragraphs, repeats, secret_scan, text_model, top_k
from logpolicy.llm.components import components
from logpolicy.llm.html_text import extract_main_text

KEY = "9f14a7029c8514dfe98aba92898d323168e199da"
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "s", "lt", "")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


BASE = prose(1, 120)
TEXTS = [
    (1, BASE), (2, BASE.upper()), (3, BASE.replace(" ", "\t", 5) + " extra"), (4, prose(2, 80) + " " + BASE[100:400]), (5, None), (6, ""), (7, "  \n "),
    (8, "Word"), (9, "word"), (10, prose(3, 3000)), (10, prose(3, 3000)), (11, "naïve çà été " * 30), (None, BASE), (12, prose(5, 60) + f' api_key = "{KEY}" ' + prose(6, 9)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with null, empty, blank, repeated and long texts, and a column that operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x") for i, t in TEXTS], "doc_id long, text string, lang string, row string").repartition(3)


@pytest.fixture(scope="module")
def none(spark, docs):
    return spark.createDataFrame([], docs.schema)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_secrets_have_exact_spans_and_can_be_blanked(docs, none):
    text = dict(TEXTS)[12]
    found = secret_scan.scan_secrets(docs)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in found.collect()}
    at, begin = text.index(KEY), text.index("api_key")
    assert spans[12] == [("assign", begin, at + len(KEY)), ("hex", at, at + len(KEY))]
    assert not any(v for k, v in spans.items() if k != 12)
    clean = found.where("doc_id = 12").select(secret_scan.redact(F.col("text"), F.col("secrets"))).first()[0]
    assert clean == text[:begin] + "[secret]" + text[at + len(KEY):]
    assert secret_scan.scan_secrets(none).count() == 0


def test_randomness_separates_keys_from_words(spark):
    tokens = spark.createDataFrame([(KEY,), ("aB3xK9+qLmZ7pW2vR8tYcE5nUd1fGh6J",), ("informationinformationinformation",)], "t string")
    scores = [r[0] for r in tokens.select(secret_scan.randomness(F.col("t"))).collect()]
    assert scores[0] > 0.01 and scores[1] > 0.01 and scores[2] < 0.001


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title><script>a="<p>no</p>"</script></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">Accept</div>'
            "<article><h1>A &amp; B</h1><p>One<b> two</b>\n three<p>Four.</p><div class=comments><p>A reader wrote this long remark.</p></div></article>"
            "<footer>Imprint</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<article><p>open")], "page_id long, html string")
    assert dict(extract_main_text(pages).collect()) == {1: "A & B\nOne two three\nFour.", 2: "", 3: "", 4: "open"}


def test_pieces_hold_every_token_once(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), packing.pack(docs, path, sequence=512, with_ids=True).toPandas()
    for i, text in TEXTS:
        if i and i != 10:
            own = rows[rows["doc_id"] == i].sort_values("start")
            ids = np.frombuffer(b"".join(own["ids"]), "<u4")
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in rows.itertuples())
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s["length"].sum() <= 512 and (s["offset"] == s["length"].cumsum() - s["length"]).all()
    assert packing.pack(none, path).count() == 0


def check_repeats(docs, texts):
    """Compare removal with a dictionary of all strings of 50 bytes; gives the results by id."""
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    seen = {}
    for i, text in texts:
        if i:
            data = (text or "").encode()
            starts = [k for k in range(len(data) - 49) if seen.setdefault(data[k:k + 50], i) < i]
            gone = {p for k in starts for p in range(k, k + 50)}
            assert got[i] == (len(data), len(gone), bytes(b for p, b in enumerate(data) if p not in gone)), i
    return got


def test_repeats_between_edited_copies(spark):
    random_ = random.Random(8)
    texts = []
    for i in range(1, 120):
        letters = list("".join(prose(random_.randrange(5), 60)[random_.randrange(40):] for _ in range(random_.randrange(4))) + "ab" * random_.randrange(60))
        for at in random_.sample(range(len(letters)), min(3, len(letters))):
            letters[at] = random_.choice("\0aé")
        texts.append((i, "".join(letters)))
    assert sum(r[1] for r in check_repeats(spark.createDataFrame(texts, "doc_id long, text string").repartition(5), texts).values()) > 5000


def test_removed_bytes_are_those_of_earlier_strings(docs, none):
    got = check_repeats(docs, TEXTS)
    assert got[None][1] == 0
    assert repeats.remove_repeats(none).count() == 0


def test_near_duplicates_share_the_smallest_id(docs, none):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: c for i, (_, c) in found.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11, 12: 12, None: None}
    assert found[1][0] == len({tuple(BASE.split()[k:k + 5]) for k in range(116)}) and found[5][0] == found[7][0] == 0 and found[8][0] == 1
    assert near_duplicates.near_duplicates(none).count() == 0


def test_near_duplicate_keys_are_never_broadcast(spark, capsys):
    signed = spark.createDataFrame([(i, bytes(128)) for i in range(3)], "id long, signature binary")
    members = near_duplicates.key_members(signed)
    assert members.count() == 3 * 64
    members.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(900, 901), (901, 901)], "a long, b long"))
    assert dict(components(links).collect()) == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900}


def test_languages_of_held_out_texts(spark, none):
    kinds = {"aa": "kalimo tapuri senolako", "bb": "strömung grüßte wärmsten", "cc": "qixx zhuvv wexq"}
    rows = [(i, " ".join(random.Random(i).choices(kinds[k].split(), k=40)), k) for i in range(90) for k in [list(kinds)[i % 3]]]
    model = languages.fit_filter(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    test = spark.createDataFrame([*rows[60:], (100, None, "und"), (101, "12 ?!", "und"), (102, "", "und")], "doc_id long, text string, lang string")
    found = test.select("lang", languages.language_of(F.col("text"), model).alias("f")).select("lang", "f.*").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    assert languages.fit_filter(none).languages == []


def test_word_counts_and_byte_model(docs, none):
    split = docs.withColumn("held_out", F.col("doc_id") == 4).fillna({"held_out": False})
    scored = text_model.score_texts(split).collect()
    words = {n: [*re.findall("[^ \t-\r]+", lower(t)), "\n"] for n, (_, t) in enumerate(TEXTS)}
    counts = {}
    for n, (i, _) in enumerate(TEXTS):
        for w in words[n] if i != 4 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    expected = {i: sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words[n]) for n, (i, _) in enumerate(TEXTS)}
    for r in scored:
        assert r.train_tokens == total and abs(r.base_score - expected[r.doc_id]) < 1e-6 and r.score < 0
    assert text_model.score_texts(none.withColumn("held_out", F.lit(False))).count() == 0


NONE_SHARED = [(np.zeros(0, np.uint64), np.zeros(0))] * text_model.ORDER


def byte_scorer(train):
    """The log10 probability of a piece and the blank after it, from plain dictionaries of what follows each context."""
    follows = {}
    padded = lambda piece: b"\0" * 6 + b" " + piece + b" "
    for piece, times in Counter(train).items():
        data = padded(piece)
        for at in range(7, len(data)):
            for k in range(8):
                own = follows.setdefault(data[at - k:at], {})
                own[data[at]] = own.get(data[at], 0) + times

    def score(piece):
        data, logs = padded(piece), 0
        for at in range(7, len(data)):
            out = set()
            for k in range(7, -1, -1):
                seen = follows.get(data[at - k:at], {})
                new = {b: n for b, n in seen.items() if b not in out}
                if data[at] in new:
                    logs += np.log10((new[data[at]] - 0.5) / sum(new.values()))
                    break
                logs += np.log10(len(new) / 2 / sum(new.values())) if new else 0
                out |= set(seen)
            else:
                logs -= np.log10(256 - len(out))
        return logs

    return score


def test_byte_model_is_a_distribution():
    keys, counts = np.unique(text_model._transitions([b"aba", b"abc", b"b"])[0], return_counts=True)
    # From the start of a word, the chances of all first bytes add up to one.
    first = np.sort(text_model._transitions([bytes([b]) for b in range(256)])[0][::2])
    wanted = np.union1d(keys, first)
    n = np.zeros(len(wanted), int)
    n[np.searchsorted(wanted, keys)] = counts
    logs = text_model.log_chances(wanted, n, NONE_SHARED)
    assert abs(sum(10 ** logs[np.searchsorted(wanted, first)]) - 1) < 1e-9


def test_byte_model_keeps_rare_transitions_in_every_range(spark, monkeypatch):
    monkeypatch.setattr(text_model, "BLOCK_BYTES", 9000)
    # Rare words beside 600,000 bytes of common ones, made up for the test.
    texts = [prose(i, 300) for i in range(40)] + ["zyxwvuq", "bon dan " * 75_000, "zyxwvup", " ".join(sorted(prose(1, 300).split()))]
    docs = spark.createDataFrame([(i, t, i % 7 == 0 or i in (42, 43)) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean").repartition(3)
    whole = lambda i: b" ".join([*texts[i].encode().split(), b"\n"])
    score = byte_scorer([whole(i) for i in range(len(texts)) if i % 7 and i not in (42, 43)])
    found = {r.doc_id: r.score for r in text_model.score_texts(docs).collect()}
    assert found == {i: pytest.approx(score(whole(i)), rel=1e-6) for i in found}
    # The same words in another order are less likely.
    assert found[43] < found[1] - 10


@pytest.mark.parametrize("max_set", [1000, 0])
def test_contamination_by_either_path(spark, docs, none, max_set):
    items = spark.createDataFrame([(1, BASE[:150].upper()), (2, "WORD!"), (3, None), (4, "")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_contamination(docs, items, max_set=max_set).collect()}
    windows = {1: [BASE[:150].lower().split()[k:k + 10] for k in range(len(BASE[:150].split()) - 9)], 2: [["word"]]}
    for i, text in TEXTS:
        words = re.findall("[0-9a-z\x80-\U0010ffff]+", lower(text))
        hit = {(j, p) for j, ws in windows.items() for w in ws for k in range(len(words)) if words[k:k + len(w)] == w for p in range(k, k + len(w))}
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(words), len({p for _, p in hit}), sorted({str(j) for j, _ in hit}))
    assert contamination.find_contamination(none, items).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=6).tolist()) for i in range(300)] + [(300 + i, [1.0] * 6) for i in range(9)] + [(400, None), (401, [None] * 6), (402, [float("nan")] * 6)]
    found = top_k.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), 4, lambda i: i % 50 == 0)
    whole = np.floor(256 * np.array([v for _, v in vectors[:309]]))
    expected = [(q, n + 1, int(i), int(whole[q] @ whole[i])) for q in range(0, 309, 50)
                for n, i in enumerate([i for i in np.argsort(-(whole @ whole[q]), kind="stable") if i != q][:4])]
    assert sorted(map(tuple, found.collect())) == expected


def test_articles_inside_odd_wrappers(spark):
    first, second, remark = prose(40, 60), prose(41, 70), prose(42, 65)
    body, short = f"<h1>A headline</h1><p>{first}</p><p>{second}</p>", "<p>Sign up now</p>"
    whole = f"A headline\n{first}\n{second}"
    pages = [
        (f'<article class="post social-science">{body}</article>', whole),
        (f'<div class="has-sidebar"><article>{body}</article><div class="sidebar">{short}</div></div>', whole),
        (f'<form action="/page"><nav><a href="/">Home</a></nav><main>{body}</main>{short}</form>', whole),
        (f'<form><p>{first}</p><p>{second}</p><input><label>Your name</label></form>', f"{first}\n{second}"),
        (f'<article>{body}</article><div class="feedback"><p>{remark}</p><p>{remark}</p></div>', whole),
        (f'<article>{body}</article><div class="related-posts"><article><p>{remark}</p></article></div>', whole),
        (f"<article>{body}</article><!-- left open <p>{remark}", whole),
        ("<p>x</p>" + "<div " * 20000, None), ("<a '" * 20000, None), ("<div>" * 20000 + "</table>" * 20000, ""), ("", ""), (None, "")]
    found = extract_main_text(spark.createDataFrame([(i, p) for i, (p, _) in enumerate(pages)], "page_id int, html string"))
    texts = dict(map(tuple, found.select("page_id", "text").collect()))
    assert {i: t for i, t in texts.items() if pages[i][1] is not None} == {i: t for i, (_, t) in enumerate(pages) if t is not None}
    assert extract_main_text(spark.createDataFrame([], "page_id int, html string")).count() == 0


def test_repeated_paragraphs_match_all_pairs(spark, docs, none):
    passage, rng = prose(20, 70), random.Random(4)
    rows = [(i, t) for i, t in TEXTS if i != 10]
    for i in range(20, 60):
        words = passage.split()
        for _ in range(i % 7):
            words[rng.randrange(70)] = "changed"
        rows.append((i, "\n".join([prose(i, 40), " ".join(words), "Short heading", "", prose(i + 100, 12)])))
    rows.append((60, f"{passage}\n{passage}"))
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, place int").repartition(3)

    def shingles(line):
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(line))
        return {tuple(w[k:k + 5]) for k in range(len(w) - 4)}

    places = [(i, p, s) for i, t in rows if i and t for p, line in enumerate(t.split("\n")) if (s := shingles(line))]
    first = {(i, p): (i, p) for i, p, _ in places}
    changed = True
    pairs = [((i, p), (j, q)) for i, p, a in places for j, q, b in places if (i, p) < (j, q) and 100 * len(a & b) >= 75 * len(a | b)]
    while changed:
        changed = False
        for a, b in pairs:
            if first[a] != first[b]:
                first[a] = first[b] = min(first[a], first[b])
                changed = True
    found = {(r[0], r[1]): (r[2], r[3]) for r in paragraphs.repeated_paragraphs(table).collect()}
    assert found == {k: v for k, v in first.items() if k != v} and (60, 1) in found
    assert paragraphs.repeated_paragraphs(none).count() == 0


def test_repeated_passages_are_found_wherever_lines_break(spark, docs, none):
    rng, passages = random.Random(8), [prose(300 + i, n) for i, n in enumerate((50, 51, 64, 120, 29, 20))]
    rows = [(i, t, "x") for i, t in TEXTS if i != 10]
    for i in range(20, 80):
        inner = re.sub(" ", lambda _: rng.choice("  \n"), passages[i % 6].upper() if i % 4 else passages[i % 6])
        rows.append((i, f"{prose(i + 400, 1 + i % 40)} {inner} {prose(i + 500, i % 30)}", "x"))
    rows += [(90, prose(900, 200), "x"), (90, prose(900, 200), "x"), (91, f"{prose(901, 60)} {prose(901, 60)}", "x")]
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, least string").repartition(4)).collect()

    words = {i: re.findall(r"[^\x20\x09-\x0D]+", lower(t)) for i, t, _ in rows if i and t}
    for r in found:
        assert r.first_doc_id < r.doc_id and r.n_words >= paragraphs.PART
        assert words[r.doc_id][r.word:r.word + paragraphs.PART] == words[r.first_doc_id][r.first_word:r.first_word + paragraphs.PART]
    runs = {}
    for i in sorted(words):
        for k in range(len(words[i]) - paragraphs.PASSAGE + 1):
            runs.setdefault(tuple(words[i][k:k + paragraphs.PASSAGE]), []).append((i, k))
    repeated = {(i, k) for places in runs.values() for i, k in places if i != places[0][0]}
    assert len({i for i, _ in repeated}) > 30
    for i, k in repeated:
        assert any(r.doc_id == i and r.word < k + paragraphs.PASSAGE and k < r.word + r.n_words for r in found)
    assert {r.doc_id for r in found} == {i for i, _ in repeated}
    assert paragraphs.repeated_passages(none).count() == 0


def test_bands_let_similar_paragraphs_collide():
    rows = paragraphs.tune_bands(0.75)
    assert 1 - (1 - 0.75 ** rows) ** paragraphs.BANDS >= paragraphs.RECALL > 1 - (1 - 0.75 ** (rows + 1)) ** paragraphs.BANDS


def test_byte_model_holds_a_part_of_a_block_at_a_time():
    texts = [prose(i, 300).encode() for i in range(1500)]
    keys, sizes = text_model._transitions(texts)
    every, counts = np.unique(keys, return_counts=True)
    del keys
    tracemalloc.start()
    try:
        found = [(k, n) for k, n in text_model._distinct(texts, np.ones(len(texts), int))]
        assert tracemalloc.get_traced_memory()[1] < 14 * sizes.sum()
    finally:
        tracemalloc.stop()
    assert (np.concatenate([k for k, _ in found]) == every).all() and (np.concatenate([n for _, n in found]) == counts).all()
    values = np.arange(len(every), dtype=np.float32)
    assert (text_model.look_up(every[::-1], text_model.value_tables(every, values)) == values[::-1]).all()
