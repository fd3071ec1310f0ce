"""Near-repeated paragraphs: MinHash banding, confirmed by exact Jaccard similarity, clustered by components.

A paragraph is a line of a document. Its shingle set gives ``bands * rows`` minima,
and the ``rows`` minima of a band form one key. Paragraphs that share a key collide.
``tune_bands`` picks the most selective keys that still let nearly all similar pairs
collide.

Paragraphs with equal sets are one from the start, so a line that stands in a third of
all documents is a single candidate. Colliding paragraphs form candidate groups, which
are compared on full sets in blocks.

A passage can also repeat inside longer paragraphs, or be broken into other lines. So
every text is marked at places that its words alone decide, close enough together that
each repeated run of ``PASSAGE`` words holds ``PART`` words from such a place on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpolicy.llm.components import components
from logpolicy.llm.documents import blocks_of, read_text_table, release_memory, written
from logpolicy.llm.near_duplicates import CLUSTER_BLOCK, SIMILAR, WIDTH, confirmed_links, in_blocks, pack_set, set_digest
from logpolicy.llm.shingles import BASE, mix, shingle_sets, word_hashes

BANDS = 12
#: Least share of pairs at the similarity threshold that must collide.
RECALL = 0.998
_BATCH = 2000
#: Every repeated run of ``PASSAGE`` words is found, by an equal part of ``PART`` words.
PASSAGE, PART = 50, 30
#: Bytes of text that are marked together.
_BLOCK_BYTES = 2_000_000


def tune_bands(similarity: float, bands: int = BANDS, recall: float = RECALL) -> int:
    """The most rows for each band with which pairs of that similarity still collide often enough."""
    rows = 1
    while 1 - (1 - similarity ** (rows + 1)) ** bands >= recall:
        rows += 1
    return rows


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """``bands`` keys for each non-empty set."""
    random = np.random.default_rng(4_177_201)
    flips, factors = random.integers(0, 2**63, (2, bands * rows), np.uint64)
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    keys = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band, np.uint64)
        for i in range(band * rows, (band + 1) * rows):
            key = mix(key + np.minimum.reduceat((joined ^ flips[i]) * (factors[i] | np.uint64(1)), starts))
        keys[:, band] = key
    return keys.view(np.int64)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("place", "text"))


def _signed(lines: DataFrame, kind: str, min_words: int, rows: int) -> DataFrame:
    """``(doc, place, digest, keys)`` of every paragraph of at least ``min_words`` words."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b[i:i + _BATCH] for b in batches for i in range(0, len(b), _BATCH)):
            sets = shingle_sets([t.encode() for t in batch["text"]], WIDTH)
            full = np.array([len(s) > 0 for s in sets])
            if full.any():
                some = [s for s in sets if len(s)]
                yield batch.loc[full, ["doc", "place"]].assign(digest=[set_digest(s) for s in some], keys=list(band_keys(some, BANDS, rows)))

    long = lines.where(F.size(F.split(F.trim("text"), r"[\x20\x09-\x0D]+")) >= min_words)
    return long.mapInPandas(sign, f"doc {kind}, place int, digest string, keys array<long>")


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = WIDTH) -> DataFrame:
    """One row per paragraph to remove: its document and place, and the document and place that it repeats.

    Paragraphs are similar if their sets of five-word shingles are at least 75% alike. Of each group of similar ones,
    the first by document and place stays. Paragraphs of fewer than ``min_words`` words, such as headings, stay too.
    Documents without an id or text have no rows, and neither has an empty table. Repeats within a document count,
    but rows that repeat an id share their places, so equal rows are not repeats of each other.
    """
    kind = dict(docs.dtypes)[id_col]
    lines = _lines(docs, id_col, text_col)
    signed = written(_signed(lines, kind, min_words, tune_bands(SIMILAR / 100)), "paragraphs")
    distinct = written(signed.groupBy("digest").agg(F.min(F.struct("doc", "place")).alias("first"), F.max(F.struct("doc", "place")).alias("last"), F.min("keys").alias("keys"))
                       .withColumn("id", F.monotonically_increasing_id()), "distinct_paragraphs")

    filed = distinct.select("id", F.explode("keys").alias("key"))
    crowded = filed.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("size")).where("size > 1").drop("size")
    met = filed.join(crowded, "key").where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()
    groups = written(components(met).toDF("id", "cluster"), "paragraph_groups")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b[i:i + _BATCH] for b in batches for i in range(0, len(b), _BATCH)):
            found = shingle_sets([t.encode() for t in batch["text"]], WIDTH)
            # Rows that repeat a document id may hold other texts in the same place.
            own = np.array([set_digest(s) for s in found], object) == batch["digest"].to_numpy()
            yield pd.DataFrame({"id": batch["id"][own], "shingles": [pack_set(s) for s, o in zip(found, own) if o]})

    wanted = distinct.join(groups, "id", "left_semi").select("id", "digest", "first.doc", "first.place")
    full = lines.join(wanted, ["doc", "place"]).select("id", "digest", "text").mapInPandas(sets, "id long, shingles binary").dropDuplicates(["id"])
    sizes = groups.groupBy("cluster").agg(F.count("*").alias("size"))
    links = (in_blocks(groups, "cluster", sizes, CLUSTER_BLOCK).join(full, "id")
             .groupBy("cluster", "first", "second").applyInPandas(confirmed_links, "a long, b long"))
    roots = written(components(links).toDF("id", "root"), "paragraph_roots")

    rooted = distinct.drop("keys").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    kept = rooted.groupBy("root").agg(F.min("first").alias("kept"), F.max("last").alias("last")).where("kept != last")
    late = rooted.join(kept.drop("last"), "root").select("digest", "kept")
    return (signed.select("digest", F.struct("doc", "place").alias("own")).join(late, "digest").where("own != kept").distinct()
            .select(F.col("own.doc").alias(id_col), F.col("own.place").alias("paragraph"),
                    F.col("kept.doc").alias(f"first_{id_col}"), F.col("kept.place").alias("first_paragraph")))


def passage_marks(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marked places among the word hashes of some texts, and for each a hash of the ``PART`` words from there on.

    Of any ``PASSAGE - PART + 1`` places in a row, the one whose next three words have the smallest hash is marked.
    """
    if len(words) < PART:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    padded = np.concatenate([words, np.zeros(2, np.uint64)])
    low = np.uint64((1 << 24) - 1)
    least = mix(padded[:-2] + mix(padded[1:-1] + mix(padded[2:]))) & ~low | np.arange(len(words), dtype=np.uint64)
    reach, wanted = 1, PASSAGE - PART + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    places = np.unique(least & low).astype(np.int64)
    ends = np.cumsum(counts)
    places = places[places + PART <= ends[np.searchsorted(ends, places, side="right")]]
    powers, back = (np.multiply.accumulate(np.full(len(words) + 1, b, np.uint64)) for b in (BASE, np.uint64(pow(int(BASE), -1, 1 << 64))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)])
    return places, mix((sums[places + PART] - sums[places]) * back[places])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per run of words to remove: its document, first word and length, and the document and word that it repeats.

    All runs of at least ``PASSAGE`` words that also stand in an earlier document are found, wherever lines break, and
    none of fewer than ``PART``. A run can be reported without up to ``PASSAGE - PART`` words at either end. Case does not
    count. A run that repeats several documents has a row for each. Documents without an id or text have no rows, and neither
    has an empty table. Rows that repeat an id are one document.
    """
    kind = dict(docs.dtypes)[id_col]

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode() for t in batch["text"]]
            for part in blocks_of([len(t) for t in texts], _BLOCK_BYTES):
                words, counts = word_hashes(texts[part])
                places, keys = passage_marks(words, counts)
                ends = np.cumsum(counts)
                owner = np.searchsorted(ends, places, side="right")
                yield pd.DataFrame({"doc": batch["doc"].to_numpy()[part][owner], "word": places - (ends - counts)[owner], "key": keys.view(np.int64)})
            release_memory()

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).dropna()
    marks = written(texts.mapInPandas(mark, f"doc {kind}, word int, key long"), "passage_marks")
    repeated = (marks.groupBy("key").agg(F.min("doc").alias("least"), F.max("doc").alias("most"), F.min_by("word", "doc").alias("first_word"))
                .where("least != most").drop("most"))
    late = marks.join(repeated, "key").where("doc != least")
    by_word = Window.partitionBy("doc").orderBy("word")
    opens = F.coalesce((F.col("word") > F.lag("word").over(by_word) + PART) | (F.col("least") != F.lag("least").over(by_word)), F.lit(True))
    runs = late.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(by_word.rangeBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("doc", "run").agg(F.min("word").alias("word"), (F.max("word") - F.min("word") + PART).alias("n_words"),
                                           F.min(F.struct("word", "least", "first_word")).alias("first"))
            .select(F.col("doc").alias(id_col), "word", "n_words", F.col("first.least").alias(f"first_{id_col}"), "first.first_word"))


def paragraph_report(spark: SparkSession, root: str) -> DataFrame:
    """Every place of each paragraph or passage of at least ``PASSAGE`` words that stands in several documents.

    ``place`` is a line for a paragraph and a word for a passage. The place that stays is ``kept``; the others name it.
    Shorter lines, such as headings and licence notes, are no copies of content and stay.
    """
    docs = read_text_table(spark, root, "documents").select("doc_id", "text")
    lines = repeated_paragraphs(docs, min_words=PASSAGE).where("doc_id != first_doc_id")
    late = written(lines.select("doc_id", F.lit("paragraph").alias("unit"), F.col("paragraph").alias("place"), "first_doc_id", F.col("first_paragraph").alias("first_place"))
                   .union(repeated_passages(docs).select("doc_id", F.lit("passage"), "word", "first_doc_id", "first_word")), "repeated_passages")
    first = late.select(F.col("first_doc_id").alias("doc_id"), "unit", F.col("first_place").alias("place"), "first_doc_id", "first_place").distinct()
    return late.withColumn("kept", F.lit(False)).union(first.withColumn("kept", F.lit(True)))
