"""Packing of tokenised documents into training sequences of equal length.

Every document is tokenised, closed with an end id and cut into pieces of at most
one sequence. The pieces of random groups of documents are packed independently,
longest first, each into the first sequence with room for it. The free room of all
open sequences is kept in a tournament tree, whose root holds the largest room, so
finding the first fit takes one walk down the tree.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logpolicy.llm.documents import read_text_table, release_memory, written
from logpolicy.llm.shingles import word_hashes

SEQUENCE = 4096
END_ID = 2
#: Pieces of a group, about. A group leaves at most about one sequence partly filled.
GROUP_PIECES = 4000

_MARK = "\x01"
_CACHED_WORDS = 1_000_000
_BLOCK_CHARS = 4_000_000


class WordTokenizer:
    """Tokenises texts by way of their distinct words.

    For tokenizers that never join text across spaces, which is what word-level
    splitting guarantees: a text's ids are then the ids of its words, in order.
    Words seen before are not tokenised again; they are known by a 64-bit hash, which
    keeps a million of them in some twenty MB.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._ids(_MARK)
        self._forget()

    def _ids(self, text: str) -> list[int]:
        # The fast form leaves out character offsets, which packing has no use for.
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.pool = np.zeros(0, np.uint16 if self.tokenizer.get_vocab_size() < 1 << 16 else np.uint32)
        self.starts = self.sizes = np.zeros(0, np.int32)

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        pools, sizes = [self.pool], []
        plain = len(self.mark) == 1
        for i in range(0, len(words), 1000):
            part = words[i:i + 1000]
            ids = None
            if plain and not any(_MARK in w for w in part):
                ids = np.array(self._ids(f" {_MARK} ".join([*part, ""])), self.pool.dtype)
                ends = np.flatnonzero(ids == self.mark[0])
                ids = ids if len(ends) == len(part) else None
            if ids is not None:
                sizes.append(np.diff(ends, prepend=-1) - 1)
                pools.append(np.delete(ids, ends))
            else:
                each = [self._ids(w) for w in part]
                sizes.append(np.array([len(x) for x in each], np.int64))
                pools.append(np.array([x for ids in each for x in ids], self.pool.dtype))
        found = np.concatenate(sizes)
        starts = len(self.pool) + np.cumsum(found) - found
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.pool = np.concatenate(pools)
        self.known = np.insert(self.known, at, hashes[order])
        self.starts = np.insert(self.starts, at, starts[order])
        self.sizes = np.insert(self.sizes, at, found[order])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        flat = split.flatten()
        filled = pc.greater(pc.binary_length(flat), 0)
        coded = flat.filter(filled).dictionary_encode()
        bounds = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[split.offsets.to_numpy()]
        if not len(coded):
            return [np.zeros(0, np.uint32) for _ in texts]
        distinct = coded.dictionary.to_pylist()
        hashes = word_hashes([" ".join(distinct).encode()], fold=False)[0]
        if len(self.known) > _CACHED_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.known))
        if len(new):
            self._learn([distinct[i] for i in new.tolist()], hashes[new])
        del distinct, split, flat
        place = np.searchsorted(self.known, hashes)[coded.indices.to_numpy()]
        sizes = self.sizes[place]
        ends = np.cumsum(sizes, dtype=np.int64)
        ids = self.pool[np.repeat(self.starts[place] - (ends - sizes), sizes) + np.arange(ends[-1])].astype(np.uint32)
        return np.split(ids, np.concatenate([[0], ends])[bounds[1:-1]])


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Pieces of every document: id, ``row``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, if asked, ``ids``.

    A null or empty text still has its end id. ``tokenizer_path`` must be readable by the executors.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            texts = ["" if t is None else t for t in batch["text"]]
            sizes = np.cumsum([len(t) for t in texts]) // _BLOCK_CHARS
            for part in np.unique(sizes):
                where = np.flatnonzero(sizes == part)
                out = []
                for i, ids in zip(where, tokenizer.encode([texts[i] for i in where])):
                    ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                    for start in range(0, len(ids), sequence):
                        piece = ids[start:start + sequence].tobytes()
                        out.append((i, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece if with_ids else None))
                pieces = pd.DataFrame(out, columns=["i", "start", "length", "ids_crc32", "doc_tokens", "ids"])
                rows = batch[["id", "row"]].iloc[pieces.pop("i")].reset_index(drop=True)
                yield pd.concat([rows, pieces if with_ids else pieces.drop(columns="ids")], axis=1)
            release_memory()

    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    kind = dict(docs.dtypes)[id_col]
    schema = f"id {kind}, row long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    return rows.mapInPandas(cut, schema).withColumnRenamed("id", id_col)


def first_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """First-fit decreasing: the bin and the offset of every item, none longer than ``room``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    tree = [room] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, room - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            largest = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == largest:
                break
            tree[node] = largest
    return bins, offsets


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = SEQUENCE,
         with_ids: bool = False) -> DataFrame:
    """Pack all documents: one row per piece, with its ``sequence_id`` and ``offset`` there.

    Pieces of a sequence follow each other without gaps from offset 0. Each id of each document lies in exactly
    one piece. ``with_ids`` adds the ids as little-endian 32-bit numbers, to write the sequences themselves.
    An empty table gives no pieces; repeated documents are packed as often as they occur.
    """
    pieces = written(token_pieces(docs, tokenizer_path, id_col, text_col, sequence, with_ids), "token_pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["row", "start"], ignore_index=True)
        bins, offsets = first_fit(group["length"].to_numpy(), sequence)
        return group.assign(sequence_id=group["pack_group"] * 2**32 + bins, offset=offsets).drop(columns=["pack_group", "row"])

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes if c != "row") + ", sequence_id long, offset long"
    return (pieces.withColumn("pack_group", F.pmod(F.xxhash64("row"), F.lit(groups)))
            .groupBy("pack_group").applyInPandas(place, schema))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents with the word-level tokenizer in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_text_table(spark, root, "documents"), path).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
