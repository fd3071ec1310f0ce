"""Removing text that repeats earlier documents, down to strings of ``LENGTH`` bytes.

Every string of that length has an anchor: the position in it whose short hash is
smallest. Equal strings have equal anchors, so a string can only repeat if its anchor
does. First, all anchors are compared, by 4 bytes each. The stretches around anchors
that several documents share are then dealt out by anchor, and each part builds an
enhanced suffix array of its different stretches. A stack scan of the common prefixes
visits the intervals of the prefix tree, and those whose occurrences differ in the byte
before them are the maximal repeats. Each repeat is credited to the document with the
smallest id and removed from all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.llm.documents import read_text_table, written
from logpolicy.llm.shingles import BASE, BYTES, mix

LENGTH = 50
ANCHOR = 24
#: Documents whose anchors, on average, one task compares, and whose answers come back together.
PART_DOCS = 16_000
BLOCK_DOCS = 4_000
_CHUNK = 4_000_000
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
#: Values of documents on their way to another part: ids, the number of values of each, and the values.
_MESSAGE = "part long, ids binary, counts binary, data binary"


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums whose differences, scaled back by the second array, hash any stretch of ``data``."""
    up, down = (np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(data), b)])) for b in (BASE, _INVERSE))
    return np.concatenate([[np.uint64(0)], np.cumsum(BYTES[data] * up[:-1], dtype=np.uint64)]), down


def _places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's position and hash for each ``LENGTH``-byte string of ``data``."""
    n = len(data) - LENGTH + 1
    sums, down = _sums(data)
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(data) - ANCHOR + 1])
    # The position in the low bits makes the leftmost of equal hashes the smallest.
    least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    reach, span = LENGTH - ANCHOR + 1, 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < reach:
        least = np.minimum(least[:n], least[reach - span:reach - span + n])
    place = (least & _LOW).astype(np.int64)
    return place, hashes[place]


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: the first string's start, the run's length, the anchor's hash.

    ``data`` holds texts that end at ``ends``; no string crosses an end.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    crossing = np.zeros(len(data) + 1, np.int32)
    np.add.at(crossing, np.maximum(ends - LENGTH + 1, np.concatenate([[0], ends[:-1]])), 1)
    np.add.at(crossing, ends, -1)
    inside = np.cumsum(crossing[:-1]) == 0
    for at in range(0, len(data) - LENGTH + 1, _CHUNK):
        place, key = _places(data[at:at + _CHUNK + LENGTH - 1])
        start = np.flatnonzero(inside[at:at + len(place)])
        place = place[start]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        found.append((start[first] + at, np.diff(first, append=len(place)), key[start[first]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _text_groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows whose texts have about ``_CHUNK`` bytes together, those texts as one array, and their ends in it."""
    for batch in batches:
        texts = [(t or "").encode() for t in batch["text"]]
        ends = np.cumsum([len(t) for t in texts])
        cuts = np.flatnonzero(np.diff(ends // _CHUNK, prepend=-1)).tolist()
        for i, j in zip(cuts, [*cuts[1:], len(texts)]):
            yield batch.iloc[i:j], np.frombuffer(b"".join(texts[i:j]), np.uint8), ends[i:j] - (ends[i] - len(texts[i]))


def _messages(part: np.ndarray, ids: np.ndarray, data: np.ndarray) -> pd.DataFrame:
    """One row for each part, with its values in the order of their ids."""
    order = np.lexsort((ids, part))
    part, ids, data = part[order], ids[order], data[order]
    new = np.flatnonzero((np.diff(part, prepend=-1) != 0) | np.concatenate([[True], ids[1:] != ids[:-1]])[:len(ids)])
    counts = np.diff(new, append=len(ids)).astype(np.uint32)
    first = np.flatnonzero(np.diff(part[new], prepend=-1)).tolist()
    ends = [*new[first[1:]], len(ids)]
    return pd.DataFrame([(part[new[i]], ids[new[i:j]].tobytes(), counts[i:j].tobytes(), data[new[i]:end].tobytes())
                         for i, j, end in zip(first, [*first[1:], len(new)], ends)], columns=["part", "ids", "counts", "data"])


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _opened(group: pd.DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(_joined(group["ids"], np.int64), _joined(group["counts"], np.uint32)), _joined(group["data"], kind)


def _block(ids: np.ndarray, blocks: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(blocks)).astype(np.int64)


def _by_document(messages: DataFrame, kind: type) -> DataFrame:
    """``(id, data)``: all values sent back to each document."""
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        ids, data = _opened(group, kind)
        order = np.argsort(ids, kind="stable")
        some, at = np.unique(ids[order], return_index=True)
        return pd.DataFrame({"id": some, "data": [x.tobytes() for x in np.split(data[order], at[1:])]})

    return messages.groupBy("part").applyInPandas(merge, "id long, data binary")


def _shared_anchors(docs: DataFrame, parts: int, blocks: int) -> DataFrame:
    """``(id, data)``: the anchors of each document that another document has too."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, data, ends in _text_groups(batches):
            start, _, key = anchors(data, ends)
            ids = rows["id"].to_numpy(np.int64)[np.searchsorted(ends, start, "right")]
            yield _messages((key % np.uint64(parts)).astype(np.int64), ids, (key >> _HALF).astype(np.uint32))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, keys = _opened(group, np.uint32)
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        first = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
        sizes = np.diff(first, append=len(keys))
        shared = np.repeat(ids[first] != ids[first + sizes - 1], sizes)
        # One mention of an anchor is enough for each document.
        shared[1:] &= (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
        return _messages(_block(ids[shared], blocks), ids[shared], keys[shared])

    return _by_document(docs.mapInPandas(send, _MESSAGE).groupBy("part").applyInPandas(compare, _MESSAGE), np.uint32)


def suffix_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes from ``starts`` to ``ends``, and the common prefix of each with the one before it."""
    room = ends - starts
    width = -(-int(room.max()) // 8) * 8
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    text = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    text[np.arange(width) >= room[:, None]] = 0
    order = np.lexsort((room, *text.view(">u8").astype(np.uint64).T[::-1]))
    text, room = text[order], room[order]
    differs = text[1:] != text[:-1]
    same = np.where(differs.any(1), differs.argmax(1), width)
    return order, np.concatenate([[0], np.minimum(same, np.minimum(room[1:], room[:-1]))])


def maximal_repeats(common: np.ndarray, before: np.ndarray, least: int = LENGTH) -> np.ndarray:
    """The maximal repeats of an enhanced suffix array, as rows of first place, last place and length.

    ``common`` has the common prefix of each suffix with its predecessor, ``before`` the byte to its left, -1 if that
    is none to compare. An interval whose occurrences all follow the same byte is part of a longer repeat and left out.
    """
    found, stack = [], []
    deep = common >= least
    ends = np.flatnonzero(deep | np.concatenate([[False], deep[:-1]]))
    for i, shared, left in zip([*ends.tolist(), len(common)], [*common[ends].tolist(), 0], [*before[ends - 1].tolist(), int(before[-1])]):
        first = i - 1
        while stack and stack[-1][0] > shared:
            depth, first, other = stack.pop()
            left = left if left == other else -1
            if left == -1:
                found.append((first, i - 1, depth))
        if shared >= least:
            if stack and stack[-1][0] == shared:
                stack[-1][2] = left if left == stack[-1][2] else -1
            else:
                stack.append([shared, first, left])
    return np.array(found, np.int64).reshape(-1, 3)


def _late_strings(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """Marks the places in ``data`` where strings begin that a stretch of a document with a smaller id holds too."""
    owner = np.repeat(np.arange(len(begins)), sizes)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = begins[owner] + step
    order, common = suffix_array(data, starts, (begins + sizes + LENGTH - 1)[owner])
    before = np.where(step > 0, data[starts - 1].astype(np.int64), -1)[order]
    first, last, depth = maximal_repeats(common, before).T
    change = np.zeros(len(data) + 1, np.int64)
    count = last - first + 1
    if len(first):
        place = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        ids = lowest[owner[order[place]]]
        late = ids > np.repeat(np.minimum.reduceat(ids, np.cumsum(count) - count), count)
        at = starts[order[place[late]]]
        np.add.at(change, at, 1)
        np.add.at(change, at + np.repeat(depth, count)[late] - LENGTH + 1, -1)
    return np.cumsum(change[:-1]) > 0


def repeated_runs(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs ``(id, start, size)`` of strings that also begin in a document with a smaller id.

    Each stretch has ``sizes`` strings from ``starts`` on, all with the anchor ``keys``; ``data`` holds the stretches' bytes in turn.
    """
    lengths = sizes + LENGTH - 1
    begins = np.cumsum(lengths) - lengths
    sums, down = _sums(data)
    text = mix((sums[begins + lengths] - sums[begins]) * down[begins] + sizes.astype(np.uint64))
    order = np.lexsort((ids, text, keys))
    ids, starts, sizes, keys, begins, text = (x[order] for x in (ids, starts, sizes, keys, begins, text))
    # Equal stretches are one leaf, held by the smallest id. Only anchors with different stretches need a tree.
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])]))
    leaf = np.repeat(np.arange(len(first)), np.diff(first, append=len(ids)))
    lowest = ids[first]
    _, place, count = np.unique(keys[first], return_inverse=True, return_counts=True)
    mixed = count[place] > 1
    whole = ids > lowest[leaf]
    out = [(ids[whole], starts[whole], sizes[whole])]
    if mixed.any():
        late = _late_strings(data, begins[first[mixed]], sizes[first[mixed]], lowest[mixed])
        part = np.flatnonzero(mixed[leaf] & ~whole)
        step = np.arange(sizes[part].sum()) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        gone = late[np.repeat(begins[first[leaf[part]]], sizes[part]) + step]
        out.append((np.repeat(ids[part], sizes[part])[gone], (np.repeat(starts[part], sizes[part]) + step)[gone], np.ones(gone.sum(), np.int64)))
    ids, starts, sizes = (np.concatenate(x) for x in zip(*out))
    order = np.lexsort((starts, ids))
    ids, starts, sizes = ids[order], starts[order], sizes[order]
    new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + sizes[:-1])])[:len(ids)])
    return ids[new], starts[new], np.add.reduceat(sizes, new) if len(new) else sizes


def _repeated_strings(docs: DataFrame, shared: DataFrame, parts: int, blocks: int) -> DataFrame:
    """``(id, data)``: where strings begin that a document with a smaller id holds too, as first places and their numbers."""
    numbers = {"ids": np.int64, "starts": np.uint32, "sizes": np.uint8, "keys": np.uint32}

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, data, ends in _text_groups(batches):
            start, size, key = anchors(data, ends)
            row = np.searchsorted(ends, start, "right")
            known = np.concatenate([np.frombuffer(x, np.uint32) for x in rows["data"]]).astype(np.uint64)
            known |= np.repeat(np.arange(len(rows), dtype=np.uint64) << _HALF, [len(x) // 4 for x in rows["data"]])
            pick = np.flatnonzero(np.isin(key >> _HALF | row.astype(np.uint64) << _HALF, known))
            part = (key[pick] // np.uint64(parts) % np.uint64(16 * parts)).astype(np.int64)
            pick = pick[np.argsort(part, kind="stable")]
            part, start, size, key, row = np.sort(part), start[pick], size[pick], key[pick], row[pick]
            length = size + LENGTH - 1
            end = np.cumsum(length)
            text = data[np.repeat(start - (end - length), length) + np.arange(length.sum())]
            values = {"ids": rows["id"].to_numpy()[row], "starts": start - np.concatenate([[0], ends])[row], "sizes": size, "keys": key >> _HALF}
            values = {k: v.astype(numbers[k]) for k, v in values.items()}
            cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
            yield pd.DataFrame([(part[i], *[v[i:j].tobytes() for v in values.values()], text[end[i] - length[i]:end[j - 1]].tobytes())
                                for i, j in zip(cuts, [*cuts[1:], len(part)])], columns=["part", *values, "bytes"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, starts, sizes, keys = (_joined(group[c], kind).astype(np.int64) for c, kind in numbers.items())
        ids, starts, sizes = repeated_runs(ids, starts, sizes, keys, _joined(group["bytes"], np.uint8))
        return _messages(_block(ids, blocks), ids, starts.astype(np.uint64) << _HALF | sizes.astype(np.uint64))

    sent = docs.join(shared, "id").mapInPandas(send, "part long, ids binary, starts binary, sizes binary, keys binary, bytes binary")
    return _by_document(sent.groupBy("part").applyInPandas(compare, _MESSAGE), np.uint64)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for each document; ``kept`` is what remains of its UTF-8 bytes.

    Removed is each byte of a ``LENGTH``-byte string that also starts in a document with a smaller id. Null text is
    empty. Repeats within a document stay, also between rows that repeat an id; documents without an id stay whole.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with_id = rows.where("id is not null")
    count = rows.count()
    parts, blocks = (-(-count // n) or 1 for n in (PART_DOCS, BLOCK_DOCS))
    shared = written(_shared_anchors(with_id, parts, blocks), "shared_anchors")
    repeated = written(_repeated_strings(with_id, shared, parts, blocks), "repeated_strings")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, runs in zip(((t or "").encode() for t in batch["text"]), batch["data"]):
                change = np.zeros(len(text) + 1, np.int64)
                if runs is not None:
                    runs = np.frombuffer(runs, np.uint64)
                    first = (runs >> _HALF).astype(np.int64)
                    end = first + (runs & _LOW).astype(np.int64) + LENGTH - 1
                    # Rows that repeat an id with a shorter text share its positions.
                    fits = end <= len(text)
                    np.add.at(change, first[fits], 1)
                    np.add.at(change, end[fits], -1)
                gone = np.cumsum(change)[:-1] > 0
                out.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), np.frombuffer(text, np.uint8)[~gone].tobytes()))
            yield pd.concat([batch[["id"]].reset_index(drop=True), pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)

    return (rows.join(repeated, "id", "left").mapInPandas(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what remains."""
    found = remove_repeats(read_text_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
