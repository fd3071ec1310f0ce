"""Benchmark decontamination: find the word windows of test items inside training documents.

Test items are cut into windows of ``width`` consecutive normalised words. The
windows' hashes are a small set that every task holds; documents are scanned
against it row by row, so their text is never shuffled. Windows that pass the
hash set are then compared word for word with the items' windows.

A benchmark with more windows than ``max_set`` is no longer shipped to every
task: the documents' windows are joined with it by 128-bit keys instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logpolicy.llm.documents import ascii_lower, read_text_table

WIDTH = 10
#: ASCII characters other than letters and digits separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows up to this number are held by every task (8 bytes each, plus set overhead).
MAX_SET = 200_000


def words_of(text: Column) -> Column:
    """Words in their original case; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda w: w != "")


def _loose_hash(word: Column) -> Column:
    # Words equal after ASCII lower-casing are also equal after full lower-casing, which is
    # much faster, so the hash set lets every true window through.
    return F.xxhash64(F.lower(word))


def _exact(words: Column) -> Column:
    return ascii_lower(F.concat_ws(" ", words))


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """Distinct windows of all items: their text, loose hash, and hashes of the first and the final word; shorter items give one window."""
    words = items.select(F.col(id_col).alias("item_id"), words_of(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(1)))
    cut = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("w"))
    return cut.select("item_id", F.size("w").alias("length"), _exact(F.col("w")).alias("window"),
                      F.xxhash64(F.transform("w", _loose_hash)).alias("loose"), _loose_hash(F.get("w", F.lit(0))).alias("first"),
                      _loose_hash(F.element_at("w", -1)).alias("final")).distinct()


def _scan(length: int, windows: list[Row]) -> Column:
    """Windows of ``length`` words whose hash is one of the test windows' hashes.

    Looking up the first and the last word is cheap and spares most windows the hash of all words.
    """
    first, final, hashes = (", ".join({f"{r[c]}L" for r in windows}) for c in ("first", "final", "loose"))
    found = F.expr(f"""filter(if(size(loose_words) < {length}, array(), sequence(0, size(loose_words) - {length})),
        i -> loose_words[i] in ({first}) and loose_words[i + {length - 1}] in ({final})
             and xxhash64(slice(loose_words, i + 1, {length})) in ({hashes}))""")
    return F.transform(found, lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"),
                                                 _exact(F.slice("words", i + 1, length)).alias("window")))


def _hits_by_set(docs: DataFrame, windows: DataFrame) -> DataFrame:
    by_length: dict[int, list[Row]] = {}
    for r in windows.select("length", "loose", "first", "final").distinct().collect():  # at most MAX_SET rows, checked by the caller
        by_length.setdefault(r.length, []).append(r)
    scans = [_scan(n, rows) for n, rows in sorted(by_length.items())]
    hashed = docs.withColumn("loose_words", F.transform("words", _loose_hash))
    none = F.array().cast("array<struct<start:int,length:int,window:string>>")
    found = hashed.select("row", F.size("words").alias("n_words"), (F.concat(*scans) if scans else none).alias("found"))
    keyed = windows.select("window", F.col("length").alias("w_length"), F.col("item_id"))
    return (found.select("row", "n_words", F.explode_outer("found").alias("hit"))
            .select("row", "n_words", "hit.start", "hit.length", "hit.window")
            .join(F.broadcast(keyed.groupBy("window", "w_length").agg(F.collect_set("item_id").alias("items"))), "window", "left"))


def _hits_by_join(docs: DataFrame, windows: DataFrame) -> DataFrame:
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # at most WIDTH values
    key = lambda w: F.struct(F.xxhash64(w).alias("a"), F.xxhash64(F.lit("second"), w).alias("b"))

    def cut(n: int) -> Column:
        last = F.size("words") - n
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(n).alias("length"),
                                                      key(_exact(F.slice("words", i + 1, n))).alias("key")))

    cuts = docs.select("row", F.explode(F.concat(*[cut(n) for n in lengths])).alias("c")).select("row", "c.*")
    keyed = windows.select(key(F.col("window")).alias("key"), "item_id").groupBy("key").agg(F.collect_set("item_id").alias("items"))
    hits = cuts.join(keyed, "key").select("row", "start", "length", "items")
    return docs.select("row", F.size("words").alias("n_words")).join(hits, "row", "left")


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       width: int = WIDTH, max_set: int = MAX_SET) -> DataFrame:
    """One row per document: its words, the words inside test windows, and the items they come from.

    Columns: the id, ``n_words``, ``n_hit``, ``item_ids`` (array, sorted as text) and ``contaminated``.
    Null text has no words. Repeated documents give repeated rows. Items without
    words, and an empty benchmark, match nothing. Null item ids are left out of
    ``item_ids`` but their windows still count as hits.
    """
    windows = benchmark_windows(items, width=width).persist()
    few = windows.limit(max_set + 1).count() <= max_set
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("n")).alias("row"),
                       words_of(F.col(text_col)).alias("words"))
    hits = (_hits_by_set if few else _hits_by_join)(rows, windows)
    covered = F.when(F.col("items").isNotNull(), F.struct("start", "length"))
    per_row = hits.groupBy("row").agg(F.first("n_words").alias("n_words"), F.collect_set(covered).alias("spans"),
                                      F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    inside = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.start + s.length - 1))))
    return per_row.select(
        F.col("row.id").alias(id_col), F.col("n_words").cast("long"), F.size(inside).cast("long").alias("n_hit"),
        F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("item_ids"),
        (F.size("spans") > 0).alias("contaminated"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every training document repeats benchmark items, and which items.

    ``items_sha256`` is the digest of the comma-joined item ids, so two runs can be compared cheaply.
    """
    found = find_contamination(read_text_table(spark, root, "documents"), read_text_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"), "contaminated")
