"""Near-duplicate documents: a Hamming join of MinHash signatures, confirmed on full shingle sets.

A signature has ``SYMBOLS`` minima of 16 bits. Two signatures that differ in at
most ``DISTANCE`` symbols differ, in at least one of ``CHUNKS`` chunks, in at most one
symbol. So each chunk is filed under the keys that leave out one of its symbols,
and every pair within the distance meets under a key. Sets with a similarity of
0.75 stay within the distance but for about two in 100,000.

Documents with equal sets are one from the start. The others that meet and lie within
the distance form clusters; links are then confirmed on the full sets inside each
cluster. Crowded keys and clusters are cut into blocks, and pairs of blocks are
compared by separate tasks, so none has to hold a whole group.

All joins are merge joins: Spark estimates a table before its rows are multiplied by
their keys, and would broadcast one that is far too large for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.llm.components import components
from logpolicy.llm.documents import read_text_table, release_memory, written
from logpolicy.llm.shingles import mix, shingle_sets

WIDTH = 5
#: Least similarity of linked documents, in percent.
SIMILAR = 75
SYMBOLS, CHUNKS, DISTANCE = 64, 16, 31
#: Signatures under one key, and sets of one cluster, that one task compares with each other or with as many more.
KEY_BLOCK, CLUSTER_BLOCK = 4000, 1000

_random = np.random.default_rng(7_640_891)
_FLIPS = _random.integers(0, 2**63, SYMBOLS, np.uint64)
_FACTORS = _random.integers(1, 2**63, SYMBOLS, np.uint64) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit minima for each non-empty set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    minima = [np.minimum.reduceat((joined ^ x) * f, starts) for x, f in zip(_FLIPS, _FACTORS)]
    return (mix(np.stack(minima, 1)) & np.uint64(0xFFFF)).astype(np.uint16)


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """For each row, the keys that leave out one symbol of one chunk."""
    size = SYMBOLS // CHUNKS
    parts = signature.reshape(len(signature), CHUNKS, size).astype(np.int64)
    keys = []
    for chunk in range(CHUNKS):
        for out in range(size):
            key = np.full(len(signature), chunk * size + out, np.int64)
            for i in range(size):
                if i != out:
                    key = key << 16 | parts[:, chunk, i]
            keys.append(key)
    return np.stack(keys, 1)


def pack_set(shingles: np.ndarray) -> bytes:
    return np.ascontiguousarray(shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def set_digest(s: np.ndarray) -> str | None:
    """Equal for equal sets; None for the empty one."""
    return f"{len(s)}-{int(mix(s).sum(dtype=np.uint64)):x}-{int(np.bitwise_xor.reduce(s)):x}" if len(s) else None


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return np.sort(wide.reshape(-1).view("<u8"))


def document_sets(docs: DataFrame) -> DataFrame:
    """For each ``(id, text)``: the id, the size ``n`` of the shingle set, its digest, and its signature."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch[i:i + 500]
                sets = shingle_sets([(t or "").encode() for t in part["text"]], WIDTH)
                full = [s for s in sets if len(s)]
                signed = iter(signatures(full) if full else [])
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(), "n": [len(s) for s in sets],
                    "digest": [set_digest(s) for s in sets],
                    "signature": [next(signed).tobytes() if len(s) else None for s in sets]})
            release_memory()

    return docs.mapInPandas(sign, "id long, n long, digest string, signature binary")


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, shingles)`` of the documents in ``ids``, 48 bits a shingle.

    A bitmap of the ids keeps most other texts from being shuffled. Its size has a fixed bound; where it fills up,
    more texts are shuffled, and the join still decides.
    """
    bits = min(26, max(10, (8 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << bits))
    words = (ids.select(F.shiftright(place, 6).alias("word"), place.alias("place"))
             .select("word", F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bit")).groupBy("word").agg(F.expr("bit_or(bit)").alias("bits"))
             .toArrow().to_pandas())  # at most 2^20 rows
    bitmap = np.zeros(1 << max(bits - 6, 0), np.uint64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint64)

    @F.pandas_udf("boolean")
    def marked(places: pd.Series) -> pd.Series:
        p = places.to_numpy(np.int64)
        return pd.Series((bitmap[p >> 6] >> (p & 63).astype(np.uint64) & np.uint64(1)) == 1)

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return pd.Series([pack_set(s) for i in range(0, len(texts), 500) for s in shingle_sets([(t or "").encode() for t in texts[i:i + 500]], WIDTH)])

    return docs.where("id is not null").where(marked(place)).join(ids.hint("merge"), "id", "left_semi").select("id", pack("text").alias("shingles"))


def in_blocks(members: DataFrame, group: str, sizes: DataFrame, block: int) -> DataFrame:
    """``members`` with ``first`` and ``second`` block: each pair of members of a group shares such a pair of blocks."""
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return (members.join(sizes.hint("merge"), group).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")}).drop("own", "other", "size"))


def _links(ids: np.ndarray, near) -> list[tuple[int, int]]:
    """Links that connect whatever ``near`` connects, without those between ids that are connected already.

    ``near(i, others, group)`` gives the positions close to i among ``others``, and may skip those in i's group.
    """
    links, group = [], np.arange(len(ids))
    for i in range(len(ids)):
        for j in near(i, np.flatnonzero(group[i + 1:] != group[i]) + i + 1, group):
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((int(ids[i]), int(ids[j])))
    return links


def _meet(rows: pd.DataFrame) -> list[tuple[int, int]]:
    signed = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(len(rows), SYMBOLS)
    return _links(rows["id"].to_numpy(), lambda i, others, _: others[(signed[others] != signed[i]).sum(1) <= DISTANCE])


def confirmed_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links ``(a, b)`` that connect all rows ``(id, shingles)`` whose full sets are similar enough."""
    sets = [_unpack(s) for s in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])

    def near(i: int, others: np.ndarray, group: np.ndarray) -> Iterator[int]:
        for j in others[100 * np.minimum(sizes[others], sizes[i]) >= SIMILAR * np.maximum(sizes[others], sizes[i])]:
            if group[i] != group[j]:
                small, large = sorted((sets[i], sets[j]), key=len)
                place = np.minimum(np.searchsorted(large, small), len(large) - 1)
                common = int((large[place] == small).sum())
                if 100 * common >= SIMILAR * (sizes[i] + sizes[j] - common):
                    yield int(j)

    return pd.DataFrame(_links(rows["id"].to_numpy(), near), columns=["a", "b"]).astype("int64")


def key_members(distinct: DataFrame) -> DataFrame:
    """The signatures that meet under each key, in pairs of blocks; ``distinct`` has ``(id, signature)``."""
    @F.pandas_udf("array<long>")
    def keys(signed: pd.Series) -> pd.Series:
        return pd.Series(list(chunk_keys(np.frombuffer(b"".join(signed), np.uint16).reshape(len(signed), SYMBOLS))))

    filed = distinct.select("id", F.explode(keys("signature")).alias("key"))
    crowded = filed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return in_blocks(filed, "key", crowded, KEY_BLOCK).join(distinct.select("id", "signature").hint("merge"), "id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every document.

    Documents are linked if their sets of five-word shingles are at least 75% alike; ``component_id`` is the smallest
    id that links reach. Texts without words are linked with nothing, and documents without an id neither:
    their component is null. Repeated ids are linked through any of their texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = written(document_sets(texts), "shingle_sets")
    with_id = sets.where("id is not null")
    # The smallest document of each distinct set stands for all documents with that set.
    distinct = written(with_id.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id"), F.min("signature").alias("signature")), "distinct_sets")

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, last = None, None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch])
            groups = rest.groupby(["key", "first", "second"], sort=False)
            last = tuple(rest.iloc[-1][["key", "first", "second"]])
            out = [link for name, rows in groups if name != last for link in _meet(rows)]
            rest = groups.get_group(last)
            yield pd.DataFrame(set(out), columns=["a", "b"]).astype("int64")
        if rest is not None:
            yield pd.DataFrame(_meet(rest), columns=["a", "b"]).astype("int64")

    order = ["key", "first", "second"]
    met = key_members(distinct).repartition(*order).sortWithinPartitions(*order).mapInPandas(meet, "a long, b long")
    clusters = written(components(met).toDF("id", "cluster"), "clusters")
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    whole = in_blocks(clusters, "cluster", sizes, CLUSTER_BLOCK).join(_sets_of(texts, clusters.select("id")).hint("merge"), "id")
    links = whole.groupBy("cluster", "first", "second").applyInPandas(confirmed_links, "a long, b long")
    # Equal ids with different texts, and equal texts with different ids, connect as well.
    same = with_id.select("id", "digest").join(distinct.select("digest", F.col("id").alias("b")).hint("merge"), "digest").select(F.col("id").alias("a"), "b").where("a != b")
    roots = components(links.union(same)).toDF("id", "root")
    return sets.join(roots.hint("merge"), "id", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one of its group to keep."""
    found = near_duplicates(read_text_table(spark, root, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
