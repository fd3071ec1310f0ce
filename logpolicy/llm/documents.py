"""Reading text tables and small column helpers that the text operators share."""

from __future__ import annotations

import ctypes
import string
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.session import checkpoint_root


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One text table of ``root``: ``documents``, ``pages``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def column_hash_share(key: Column, parts: int) -> Column:
    """``crc32`` of the key as text, modulo ``parts``: the stable split used for held-out rows."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def blocks_of(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Consecutive rows as slices whose sizes add up to at most ``limit``; a larger row stands alone."""
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > limit:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def release_memory() -> None:
    """Give memory that this Python worker no longer uses back to the system.

    Spark keeps workers for later tasks, and Arrow's and C's allocators keep what they freed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files instead of repeating the work, also after an executor is lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/logpolicy/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
