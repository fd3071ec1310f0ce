"""Learner features: per-namespace limits, feature crosses and hashing.

Namespaces are arrays of ``struct<name, value>``.  Limits, crosses and hashes
are array expressions evaluated per candidate row, and duplicate names or
colliding indices are merged inside the row, so none of these steps shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMESPACES = ("s", "a", "i")
DEFAULT_TERMS = ("si", "ai", "ss", "aa", "sai")
DEFAULT_BITS = 18


def limit_features(cands: DataFrame, n: int, namespaces: tuple[str, ...] = NAMESPACES) -> DataFrame:
    """Keep the first ``n`` features of each namespace, in declared order."""
    return cands.withColumns({ns: F.slice(F.col(ns), 1, n) for ns in namespaces})


def _qualified(ns: str) -> Column:
    return F.transform(F.col(ns), lambda f: F.struct(F.concat(F.lit(f"{ns}^"), f["name"]).alias("name"),
                                                     f["value"].alias("value")))


def _pair(x: Column, y: Column) -> Column:
    return F.struct(F.concat(x["name"], F.lit("*"), y["name"]).alias("name"), (x["value"] * y["value"]).alias("value"))


def _cross2(u: Column, v: Column) -> Column:
    return F.flatten(F.transform(u, lambda x: F.transform(v, lambda y: _pair(x, y))))


def _self_cross(u: Column) -> Column:
    """Every unordered pair of positions j <= k, squares included, in position order."""
    return F.flatten(F.transform(u, lambda x, j: F.transform(F.slice(u, j + 1, F.size(u)), lambda y: _pair(x, y))))


def _cross3(u: Column, v: Column, w: Column) -> Column:
    return F.flatten(F.flatten(F.transform(u, lambda x: F.transform(v, lambda y: F.transform(
        w, lambda z: F.struct(F.concat(x["name"], F.lit("*"), y["name"], F.lit("*"), z["name"]).alias("name"),
                              (x["value"] * y["value"] * z["value"]).alias("value")))))))


def merge_by(features: Column, key: str) -> Column:
    """One entry per distinct ``key`` with the summed value, in ``key`` order.

    Sorts once and folds left, merging each entry into the previous one when
    the keys are equal; the input array is referenced once, so an expensive
    input (a cross, a hash) is evaluated once per row.
    """
    item = "struct<{k}:{t},value:double>"
    srt = F.array_sort(features)

    def step(acc, f):
        last = F.element_at(acc, -1)
        same = (F.size(acc) > 0) & (last[key] == f[key])
        merged = F.struct(f[key].alias(key), (last["value"] + f["value"]).alias("value"))
        plain = F.struct(f[key].alias(key), f["value"].alias("value"))
        return F.when(same, F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(merged))).otherwise(
            F.concat(acc, F.array(plain)))

    kind = "string" if key == "name" else "int"
    return F.aggregate(srt, F.array().cast(f"array<{item.format(k=key, t=kind)}>"), step)


def crossed(terms: tuple[str, ...] = DEFAULT_TERMS) -> Column:
    """All plain features, qualified by namespace, followed by the requested crosses, names merged."""
    return merge_by(crossed_unmerged(terms), "name")


def crossed_unmerged(terms: tuple[str, ...] = DEFAULT_TERMS) -> Column:
    """All plain features, qualified by namespace, followed by the requested crosses."""
    return _crosses({ns: _qualified(ns) for ns in NAMESPACES}, terms)


def _crosses(q: dict[str, Column], terms: tuple[str, ...]) -> Column:
    parts = [q["s"], q["a"], q["i"]]
    for t in terms:
        if len(t) == 2 and t[0] == t[1]:
            parts.append(_self_cross(q[t[0]]))
        elif len(t) == 2:
            parts.append(_cross2(q[t[0]], q[t[1]]))
        elif len(t) == 3:
            parts.append(_cross3(q[t[0]], q[t[1]], q[t[2]]))
        else:
            raise ValueError(f"unsupported cross {t!r}")
    return F.concat(*parts)


def cross_features(cands: DataFrame, terms: tuple[str, ...] = DEFAULT_TERMS) -> DataFrame:
    """Add ``features``: the crossed feature array of each candidate."""
    return cands.withColumn("features", crossed(terms))


def hash_index(name: Column, bits: int = DEFAULT_BITS) -> Column:
    """First 8 hex digits of the MD5 of the name's UTF-8 bytes, modulo 2^bits."""
    return F.pmod(F.conv(F.substring(F.md5(name), 1, 8), 16, 10).cast("bigint"), F.lit(1 << bits)).cast("int")


def hashed(features: Column, bits: int = DEFAULT_BITS) -> Column:
    """Features mapped to indices; colliding values add (a zero sum is kept)."""
    idx = F.transform(features, lambda f: F.struct(hash_index(f["name"], bits).alias("index"), f["value"].alias("value")))
    return merge_by(idx, "index")


def hash_features(cands: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Replace ``features`` by the hashed ``(index, value)`` array."""
    return cands.withColumn("features", hashed(F.col("features"), bits))


def _crossed_once(cands: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """Each candidate's ids and ``features``, unmerged. Names are qualified in a step of their own, so once and not for every cross."""
    named = cands.select("decision_id", "action_index", *[_qualified(ns).alias(ns) for ns in NAMESPACES])
    return named.select("decision_id", "action_index", _crosses({ns: F.col(ns) for ns in NAMESPACES}, terms).alias("features"))


def _merged_rows(cands: DataFrame, key: str) -> DataFrame:
    """One row per candidate and ``key``. Only a candidate that has a key twice is sorted and summed."""
    features = F.col("features")
    unique = F.size(F.array_distinct(features[key])) == F.size(features)
    return cands.select("decision_id", "action_index", F.inline(F.when(unique, features).otherwise(merge_by(features, key))))


def feature_rows(cands: DataFrame, terms: tuple[str, ...] = DEFAULT_TERMS) -> DataFrame:
    """One row per candidate and crossed feature, repeated names summed.

    ``cands`` has one row per candidate, so names are merged inside it and nothing is shuffled.
    """
    return _merged_rows(_crossed_once(cands, terms), "name").withColumnRenamed("name", "feature")


def hashed_rows(cands: DataFrame, terms: tuple[str, ...] = DEFAULT_TERMS, bits: int = DEFAULT_BITS) -> DataFrame:
    """One row per candidate and hash slot reached, colliding values summed (zero sums kept)."""
    index = F.transform("features", lambda f: F.struct(hash_index(f["name"], bits).alias("index"), f["value"].alias("value")))
    return _merged_rows(_crossed_once(cands, terms).withColumn("features", index), "index")
