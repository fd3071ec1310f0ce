"""Scoring texts by prediction by partial matching over bytes.

Each byte is predicted from the longest known context of up to ``ORDER`` bytes; a byte
that was never seen there costs an escape to the next shorter one, where the bytes that
the longer context could have offered are left out. Contexts run on across blanks
through the whole document, so the order of words counts.

Counts come from all training documents, and every transition counts, however rare. The
table of transitions is ordered by context, nearest byte first, and cut into ranges, so
that a range holds nearly all it needs at every length. Blocks send their distinct
transitions to the ranges and get the chances back. Only the few contexts that a cut
runs through are summed beforehand and sent to all.

A block's text is handled a few megabytes at a time, so a task needs little memory
whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.llm.documents import blocks_of, column_hash_share, read_text_table, release_memory, written
from logpolicy.llm.shingles import BYTES, FOLD, mix, word_hashes

ORDER = 7
#: The nearest bytes of a context by their number, as the highest digits of a transition; and the same with the byte that follows.
CONTEXT = [np.uint64((1 << 64) - (1 << 64 - 8 * k)) for k in range(ORDER + 1)]
TRANSITION = [c | np.uint64(0xFF) for c in CONTEXT]
#: Bytes of text whose distinct words are handled together.
BLOCK_BYTES = 32_000_000
#: Bytes of a block whose transitions are held at once where their order does not matter.
CHUNK_BYTES = 2_000_000
#: Stands for the end of a document; no word holds it.
END = b"\n"
#: Transitions of each block that help to place the cuts.
SAMPLE = 256


def _transitions(pieces: list[bytes], nearest: tuple[int, int] = (0, 256)) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each piece and the blank after it, below the ``ORDER`` bytes before it, nearest highest; and the number of each piece's.

    A blank before the piece is its first context; bytes before that blank are zero. Only transitions whose ``nearest`` byte
    lies in that range are given.
    """
    sizes = np.array([len(p) + 1 for p in pieces], np.int64)
    if not len(sizes):
        return np.zeros(0, np.uint64), sizes
    data = b"".join(b"\0" * (ORDER - 1) + b" " + p + b" " for p in pieces)
    # Eight bytes from each place on, as one number whose highest digit is the last byte.
    eight = np.ndarray(len(data) - ORDER, "<u8", data, strides=(1,))
    inside = np.ones(len(eight), bool)
    inside[((np.cumsum(sizes + ORDER) - ORDER)[:-1, None] + np.arange(ORDER)).ravel()] = False
    if nearest != (0, 256):
        inside &= np.frombuffer(data, np.uint8)[ORDER - 1:-1] - np.uint8(nearest[0]) < nearest[1] - nearest[0]
    keys = eight[inside]
    last = keys >> np.uint64(56)
    keys <<= np.uint64(8)
    keys |= last
    return keys, sizes


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = _runs(keys)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def log_chances(wanted: np.ndarray, counts: np.ndarray, shared: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The log10 probability of the last byte of each transition in ``wanted``, which is in order and has no repeats.

    ``counts`` says how often training has each. For every length, ``shared`` holds the transitions and whole counts
    of contexts that also have transitions elsewhere.
    """
    logs, left = np.zeros(len(wanted)), np.arange(len(wanted))
    out_count, out_kinds = np.zeros(len(wanted)), np.zeros(len(wanted))
    keys, n = wanted[counts > 0], counts[counts > 0].astype(float)
    for length in range(ORDER, -1, -1):
        here, here_n = keys, n
        if length:
            keys, n = _sums(here & TRANSITION[length - 1], here_n)
            whole, whole_n = shared[length - 1]
            own = ~np.isin(keys & CONTEXT[length - 1], whole & CONTEXT[length - 1])
            keys, n = _sums(np.concatenate([keys[own], whole]), np.concatenate([n[own], whole_n]))
        if not len(here) or not len(left):
            continue
        first = _runs(here & CONTEXT[length])
        context, seen = _find(here[first] & CONTEXT[length], wanted[left] & CONTEXT[length])
        place, hit = _find(here, wanted[left] & TRANSITION[length])
        total = np.where(seen, np.add.reduceat(here_n, first)[context] - out_count[left], 0)
        all_kinds = np.diff(np.append(first, len(here)))
        kinds = np.where(seen, all_kinds[context] - out_kinds[left], 0)
        # Half an occurrence of each known byte goes to the escape.
        logs[left[hit]] += np.log10((here_n[place[hit]] - 0.5) / total[hit])
        escape = seen & ~hit & (kinds > 0)
        logs[left[escape]] += np.log10(kinds[escape] / 2 / total[escape])
        if length:
            shorter = np.add.reduceat(n[np.searchsorted(keys, here & TRANSITION[length - 1])], first)
            out_count[left[seen]] = shorter[context[seen]]
        out_kinds[left[seen]] = all_kinds[context[seen]]
        left = left[~hit]
    logs[left] -= np.log10(np.maximum(256 - out_kinds[left], 1))
    return logs


def shared_contexts(keys: np.ndarray, counts: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the transitions and counts of the contexts that a cut runs through. ``keys`` are in order."""
    for length in range(ORDER):
        contexts = np.unique(cuts[cuts & CONTEXT[length] != cuts] & CONTEXT[length])
        spans = zip(np.searchsorted(keys, contexts), np.searchsorted(keys, contexts | ~CONTEXT[length], "right"))
        n = np.array([np.bincount(keys[i:j].astype(np.uint8), counts[i:j], 256) for i, j in spans], np.int64).ravel()
        some = np.flatnonzero(n)
        yield length, contexts[some >> 8] | (some & 0xFF).astype(np.uint64), n[some]


def word_blocks(docs: DataFrame, id_col: str, text_col: str, held_out_col: str) -> DataFrame:
    """Blocks of documents with their distinct words: ids, word numbers, words, and how often training uses each."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [(t or "").encode().translate(FOLD) for t in batch["text"]]
            parts = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
            for part in np.unique(parts):
                where = np.flatnonzero(parts == part)
                split = pc.split_pattern(pa.array([(texts[i] + b" " + END).decode() for i in where], pa.large_string()), " ")
                flat = split.flatten()
                real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(len(where)), np.diff(split.offsets.to_numpy()))[real]
                coded = flat.filter(pa.array(real)).dictionary_encode()
                codes = coded.indices.to_numpy().astype(np.uint32)
                learns = ~batch["held_out"].to_numpy()[where]
                rows = batch.iloc[where]
                yield pd.DataFrame({
                    "block": [block], "ids": [rows["id"].tolist()], "held_out": [rows["held_out"].tolist()],
                    "sizes": [np.bincount(owner, minlength=len(where))], "codes": [_packed(codes)], "words": [" ".join(coded.dictionary.to_pylist())],
                    "trained": [np.bincount(codes[learns[owner]], minlength=len(coded.dictionary)).astype(np.int64).tobytes()]})
                block += 1
            release_memory()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(held_out_col).alias("held_out"))
    return rows.mapInPandas(encode, "block long, ids array<long>, held_out array<boolean>, sizes array<long>, codes binary, words string, trained binary")


def _texts(block: tuple) -> tuple[list[bytes], np.ndarray]:
    """The block's documents, with one blank between words, and how often training has each."""
    words = pa.array(block.words.split(" "), pa.large_string()).take(pa.array(_unpacked(block.codes, np.uint32)))
    texts = pc.binary_join(pa.ListArray.from_arrays(np.cumsum([0, *block.sizes]).astype(np.int32), words), pa.scalar(" ", pa.large_string()))
    return texts.cast(pa.large_binary()).to_pylist(), 1 - np.array(block.held_out, np.int64)


def _distinct(texts: list[bytes], trained: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct transitions of all texts in order, and how often training has each.

    They come in a few ranges of the nearest byte, one after the other, so that only one is sorted at a time.
    """
    learned, others = [t for t, n in zip(texts, trained) if n], [t for t, n in zip(texts, trained) if not n]
    some = np.sort(np.frombuffer(b"".join(texts[::16]), np.uint8))
    edges = sorted({0, 256, *(int(some[len(some) * n // 8]) for n in range(1, 8))})
    for nearest in zip(edges, edges[1:]):
        keys, rest = (np.sort(_transitions(t, nearest)[0]) for t in (learned, others))
        first = _runs(keys)
        keys, counts, rest = keys[first], np.diff(np.append(first, len(keys))), rest[_runs(rest)]
        rest = rest[~_find(keys, rest)[1]]
        place = np.searchsorted(keys, rest)
        yield np.insert(keys, place, rest), np.insert(counts, place, 0)


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size``, a power of two, for each key; another one at each level."""
    return (keys * BYTES[level % 256] >> np.uint64(65 - size.bit_length())).astype(np.int64)


def value_tables(keys: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """The values of distinct keys, filed by hash; where keys meet, the place holds no number and the next table has them."""
    tables = []
    while len(keys):
        table = np.full(1 << max(len(keys).bit_length(), 10), np.nan, np.float32)
        slots, order, last = _slots(keys, len(tables), len(table)), np.arange(len(keys), dtype=np.int32), np.zeros(len(table), np.int32)
        last[slots] = order
        table[slots] = values
        table[slots[last[slots] != order]] = np.nan
        tables.append(table)
        left = np.isnan(table[slots])
        keys, values = keys[left], values[left]
    return tables


def look_up(wanted: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """The value of each wanted key; the tables must hold them all."""
    out, left = np.full(len(wanted), np.nan, np.float32), np.arange(len(wanted))
    for level, table in enumerate(tables):
        found = table[_slots(wanted, level, len(table))]
        out[left] = found
        missing = np.isnan(found)
        left, wanted = left[missing], wanted[missing]
    return out


def _packed(values: np.ndarray) -> bytes:
    """Values byte by byte, all first bytes first: in order, they differ in few of them."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read(), np.uint8)
    return np.frombuffer(planes.reshape(np.dtype(kind).itemsize, -1).T.tobytes(), kind)


def _cuts(blocks: DataFrame, parts: int) -> np.ndarray:
    """Transitions that cut the table into about ``parts`` ranges of like size; contexts of full length stay whole.

    Near each even place, the cut is where the nearest bytes differ most, so that it runs through few and short contexts.
    """
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                keys = np.unique(_transitions(_texts(b)[0][::8])[0])
                yield pd.DataFrame({"key": keys[np.argsort(mix(keys + np.uint64(b.block)))[:SAMPLE]].astype(np.int64)})

    keys = np.sort(blocks.mapInPandas(sample, "key long").toPandas()["key"].to_numpy(np.int64).astype(np.uint64))  # SAMPLE rows for each block
    around, cuts = max(len(keys) // (4 * parts), 1), []
    for at in range(len(keys) // parts, len(keys), max(len(keys) // parts, 1)):
        some = keys[max(at - around, 0):at + around + 1]
        if len(some) > 1:
            n = np.argmax(some[1:] ^ some[:-1])
            cuts.append(next((some[n + 1] & c for c in CONTEXT if some[n + 1] & c > some[n]), some[n + 1] & CONTEXT[ORDER]))
    return np.unique(np.array(cuts, np.uint64))


def byte_chances(blocks: DataFrame) -> DataFrame:
    """Log10 probabilities of each block's distinct transitions, as ``(block, part, keys, logs)``."""
    cuts = _cuts(blocks, 2 * blocks.count() or 1)

    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                texts, trained = _texts(b)
                learned, sums = [t for t, n in zip(texts, trained) if n], []
                for part in blocks_of([len(t) for t in learned], CHUNK_BYTES):
                    keys = np.sort(_transitions(learned[part])[0])
                    first = _runs(keys)
                    shares = shared_contexts(keys[first], np.diff(np.append(first, len(keys))), cuts)
                    sums += [pd.DataFrame({"length": length, "key": k.astype(np.int64), "n": n}) for length, k, n in shares]
                if sums:
                    yield pd.concat(sums).groupby(["length", "key"], as_index=False)["n"].sum()
                release_memory()

    found = blocks.mapInPandas(share, "length int, key long, n long").groupBy("length", "key").agg(F.sum("n").alias("n")).toPandas() if len(cuts) else None
    levels = [(np.zeros(0, np.uint64), np.zeros(0)) for _ in range(ORDER)]
    for length, rows in found.groupby("length") if found is not None else ():
        levels[length] = rows["key"].to_numpy(np.int64).astype(np.uint64), rows["n"].to_numpy(float)
    shared = blocks.sparkSession.sparkContext.broadcast(levels)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                for keys, counts in _distinct(*_texts(b)):
                    ends = [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]
                    spans = [(p, i, j) for p, (i, j) in enumerate(zip(ends, ends[1:])) if i < j]
                    yield pd.DataFrame({"block": b.block, "part": [p for p, *_ in spans], "keys": [_packed(keys[i:j]) for _, i, j in spans],
                                        "trained": [_packed(counts[i:j]) for _, i, j in spans]})
                release_memory()

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        part = int(group["part"].iloc[0])
        keys = np.sort(np.concatenate([_unpacked(k, np.uint64) for k in group["keys"]]))
        keys = keys[_runs(keys)]
        counts, places = np.zeros(len(keys), np.int64), []
        for k, trained in zip(group["keys"], group["trained"]):
            places.append(np.searchsorted(keys, _unpacked(k, np.uint64)).astype(np.int32))
            counts[places[-1]] += _unpacked(trained, np.int64)
        near = cuts[max(part - 1, 0):part + 1]
        own = [np.isin(k & CONTEXT[length], near & CONTEXT[length]) for length, (k, _) in enumerate(shared.value)]
        logs = log_chances(keys, counts, [(k[o], n[o]) for o, (k, n) in zip(own, shared.value)]).astype(np.float32)
        out = pd.DataFrame({"block": group["block"], "part": part, "keys": group["keys"], "logs": [_packed(logs[p]) for p in places]})
        release_memory()
        return out

    return (blocks.mapInPandas(send, "block long, part long, keys binary, trained binary")
            .groupBy("part").applyInPandas(answer, "block long, part long, keys binary, logs binary"))


def training_counts(blocks: DataFrame) -> DataFrame:
    """How often all training documents use each word of each block, as ``(block, part, counts, distinct, total)``.

    Every block sends its distinct words once, whatever their number of documents, and gets the counts back in order.
    """
    parts = -(-blocks.count() // 4) or 1

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                keys, trained = word_hashes([b.words.encode()], fold=False)[0], np.frombuffer(b.trained, np.int64)
                part = keys % np.uint64(parts)
                for p in np.unique(part):
                    yield pd.DataFrame({"block": [b.block], "part": [int(p)], "keys": [keys[part == p].tobytes()], "trained": [trained[part == p].tobytes()]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        keys, place = np.unique(np.frombuffer(b"".join(group["keys"]), np.uint64), return_inverse=True)
        counts = np.bincount(place, np.frombuffer(b"".join(group["trained"]), np.int64), len(keys)).astype(np.int64)
        back = np.split(counts[place], np.cumsum([len(k) // 8 for k in group["keys"]])[:-1])
        first = np.arange(len(group)) == 0
        return pd.DataFrame({"block": group["block"], "part": group["part"], "counts": [c.tobytes() for c in back],
                             "distinct": np.where(first, np.count_nonzero(counts), 0), "total": np.where(first, counts.sum(), 0)})

    sent = blocks.select("block", "words", "trained").mapInPandas(send, "block long, part long, keys binary, trained binary")
    return sent.groupBy("part").applyInPandas(add, "block long, part long, counts binary, distinct long, total long")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out_col: str = "held_out") -> DataFrame:
    """Score every document by the byte model and by plain word counts, both learned from the documents not held out.

    Columns: the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known``, ``train_tokens``, ``base_score`` (word
    counts with one added to each) and ``score``; scores are log10 probabilities. Null and empty texts hold the end only.
    With nothing to learn from, every byte costs the same.
    """
    blocks = written(word_blocks(docs, id_col, text_col, held_out_col), "word_blocks")
    counts = written(training_counts(blocks), "word_counts")
    sums = counts.agg(F.sum("distinct"), F.sum("total")).first()
    distinct, total = sums[0] or 0, sums[1] or 0
    parts = -(-blocks.count() // 4) or 1

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        b = next(block.itertuples())
        words, seen = word_hashes([b.words.encode()], fold=False)[0] % np.uint64(parts), np.zeros(len(b.words.split(" ")), np.int64)
        for a in answers[answers["counts"].notna()].itertuples():
            seen[words == a.part] = np.frombuffer(a.counts, np.int64)
        chances = answers[answers["logs"].notna()]
        tables = value_tables(*(np.concatenate([_unpacked(x, kind) for x in chances[name]]) for name, kind in (("keys", np.uint64), ("logs", np.float32))))
        texts, logs = _texts(b)[0], []
        for some in blocks_of([len(t) for t in texts], CHUNK_BYTES):
            keys, sizes = _transitions(texts[some])
            logs.append(np.add.reduceat(look_up(keys, tables).astype(float), np.cumsum(sizes) - sizes))
        codes, doc = _unpacked(b.codes, np.uint32), np.repeat(np.arange(len(b.ids)), b.sizes)
        add = lambda values: np.bincount(doc, values[codes], len(b.ids))
        out = pd.DataFrame({"id": pd.array(b.ids, "Int64"), "held_out": b.held_out, "n_tokens": b.sizes, "n_known": add((seen > 0).astype(float)).astype(np.int64),
                            "train_tokens": total, "base_score": add(np.log10((seen + 1) / (total + distinct + 1))), "score": np.concatenate(logs)})
        del tables
        release_memory()
        return out

    schema = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    answers = counts.select("block", "part", "counts").unionByName(byte_chances(blocks), allowMissingColumns=True)
    # Each block meets its answers in a sorted shuffle, so that Spark holds those of one block at a time.
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, schema).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of every document; a fixed seventh of them is held out of the counts to compare models."""
    docs = read_text_table(spark, root, "documents")
    return score_texts(docs.withColumn("held_out", F.coalesce(column_hash_share(F.col("doc_id"), 7) == 2, F.lit(False))))
