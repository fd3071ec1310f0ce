"""Secret scanning: known credential shapes, plus tokens that look random for their length.

Three shapes are always reported: assigned passwords and keys, cloud access key
ids, and long hexadecimal runs. Other long tokens go through a battery of
randomness tests. The alphabet of a token is inferred (hexadecimal, base32 or
base64), then three tests ask whether its characters could be drawn at random
from that alphabet: chi-squared uniformity, the number of runs, and the serial
correlation of neighbours. The smallest p-value, times three, is the token's score.

Ordinary words score low, and the lower the longer they are. So the score that a
token needs is set for each length class from the corpus itself: long tokens of
letters only serve as ordinary ones, and the threshold is the lowest at which the
expected share of ordinary tokens among the reported ones is at most ``max_false_share``.

Everything is a column expression; text is read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.llm.documents import read_text_table, written

#: Known shapes in report order: name, pattern, the group whose length counts, and its least length.
SHAPES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: A cheap search that every text with a match of the shape passes.
HINTS = {"assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"' :=]", "access": "AKIA[A-Z0-9]{14}", "hex": "[0-9a-f]{16}"}

TOKEN = r"[A-Za-z0-9+/_-]{20,}"
#: Alphabets by name: the characters in code order, and the number of equal bins for the uniformity test.
ALPHABETS = {
    "hex": ("0123456789abcdef", 4),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 8),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 8),
}
#: Lower ends of the length classes.
LENGTH_CLASSES = (20, 24, 32, 48, 96)
SCORE_STEPS = 50

_SPAN = "array<struct<start:int,end:int,text:string,key:int>>"


def _found(text: Column, pattern: str, hint: str, group: int) -> Column:
    """All leftmost non-overlapping matches with their code-point spans and the length of ``group``."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), group).alias("key"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done.at + F.length(part.gap)
        end = begin + F.coalesce(F.length(part.hit), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), part.hit.alias("text"), F.length(part.key).alias("key"))
        return F.struct(end.alias("at"), F.when(part.hit.isNull(), done.spans).otherwise(F.array_append(done.spans, span)).alias("spans"))

    return F.when(text.rlike(hint), F.aggregate(parts, start, step, lambda done: done.spans)).otherwise(F.array().cast(_SPAN))


def _known(text: Column, rank: int) -> Column:
    kind, pattern, group, least = SHAPES[rank]
    return F.transform(F.filter(_found(text, pattern, HINTS[kind], group), lambda s: s.key >= least), lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), F.lit(kind).alias("kind"), F.lit(rank).alias("rank")))


def _two_sided(z: Column) -> Column:
    """Two-sided tail of the normal distribution, by a logistic approximation good to about 0.0002."""
    a = F.abs(z)
    return 2 / (1 + F.exp(1.5976 * a + 0.070565986 * a * a * a))


def _upper_tail(z: Column) -> Column:
    return 1 / (1 + F.exp(1.5976 * z + 0.070565986 * z * z * z))


def randomness(token: Column) -> Column:
    """Score from 0 (ordered) to 1 (could be random) of a token of at least two characters."""
    plain = F.translate(token, "_-", "/+")
    name = (F.when(plain.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex").when(plain.rlike("^[A-Z2-7]+$"), "base32").otherwise("base64"))
    folded = F.when(name == "hex", F.lower(plain)).otherwise(plain)
    pick = lambda f: F.when(name == "hex", f("hex")).when(name == "base32", f("base32")).otherwise(f("base64"))
    codes = F.transform(F.split(folded, ""), lambda c: pick(lambda k: F.instr(F.lit(ALPHABETS[k][0]), c)) - 1)
    made = F.array(F.struct(codes.alias("codes"), pick(lambda k: F.lit(len(ALPHABETS[k][0]))).alias("size"),
                            pick(lambda k: F.lit(ALPHABETS[k][1])).alias("bins")))
    return F.transform(made, _battery)[0]


def _battery(t: Column) -> Column:
    n = F.size(t.codes).cast("double")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    # Uniformity: chi-squared over equal bins, turned into a normal score by the cube-root rule.
    per_bin = F.transform(F.sequence(F.lit(0), t.bins - 1),
                          lambda b: F.size(F.filter(t.codes, lambda c: F.floor(c * t.bins / t.size) == b)).cast("double"))
    chi = total(F.transform(per_bin, lambda k: (k - n / t.bins) * (k - n / t.bins))) / (n / t.bins)
    free = 2 / (9 * (t.bins - 1))
    uniform = _upper_tail((F.pow(chi / (t.bins - 1), F.lit(1 / 3)) - (1 - free)) / F.sqrt(free))
    # Runs above and below the middle of the alphabet: n - 1 neighbours differ with chance one half.
    pairs = F.arrays_zip(F.slice(t.codes, F.lit(1), F.size(t.codes) - 1).alias("a"), F.slice(t.codes, F.lit(2), F.size(t.codes) - 1).alias("b"))
    half = t.size / 2
    changes = F.size(F.filter(pairs, lambda p: (p.a < half) != (p.b < half))).cast("double")
    runs = _two_sided((changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2))
    # Serial correlation of neighbours around the alphabet's mean and variance.
    mean, variance = (t.size - 1) / 2, (t.size * t.size - 1) / 12
    serial = _two_sided(total(F.transform(pairs, lambda p: (p.a - mean) * (p.b - mean))) / (variance * F.sqrt(n - 1)))
    return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))


def _length_class(token: Column) -> Column:
    out = F.lit(LENGTH_CLASSES[0])
    for low in LENGTH_CLASSES[1:]:
        out = F.when(F.length(token) >= low, low).otherwise(out)
    return out


def score_thresholds(tokens: DataFrame, max_false_share: float) -> dict[int, float]:
    """The least score that counts as random, for each length class of ``(length_class, ordinary, score)``.

    Ordinary tokens of the class and of all shorter classes together estimate how often an ordinary
    token reaches a score; longer ones reach it less often, so the estimate errs on the safe side.
    """
    counts = (tokens.groupBy("length_class", "ordinary", F.floor(F.col("score") * SCORE_STEPS).cast("int").alias("step"))
              .count().collect())  # at most length classes x 2 x (SCORE_STEPS + 1) rows
    out = {}
    for low in LENGTH_CLASSES:
        above = lambda step: (sum(r["count"] for r in counts if r.ordinary and r.length_class <= low and r.step >= step),
                              sum(r["count"] for r in counts if not r.ordinary and r.length_class == low and r.step >= step))
        ordinary, others = above(0)
        for step in range(1, SCORE_STEPS + 1):
            false, kept = above(step)
            if kept and (false + 1) / (ordinary + 1) * others / kept <= max_false_share:
                out[low] = step / SCORE_STEPS
                break
    return out


def scan_secrets(docs: DataFrame, text_col: str = "text", max_false_share: float = 0.05, keep: list[str] | None = None,
                 into: str = "secrets") -> DataFrame:
    """The columns ``keep`` of every document (all by default) and, in ``into``, its spans by start.

    A span is ``(start, end, kind, rank)`` in code points, end exclusive; ``kind`` is ``assign``,
    ``access``, ``hex`` or ``random``, and ``rank`` its place in that list. Null and empty texts have no spans. A corpus without
    ordinary long words gives the randomness tests nothing to compare with, so they add no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = [_known(text, rank) for rank in range(len(SHAPES))]
    tokens = F.transform(_found(text, TOKEN, TOKEN, 0), lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), _length_class(s.text).alias("length_class"),
        (~s.text.rlike("[0-9]")).alias("ordinary"), randomness(s.text).alias("score")))
    columns = [F.col(c) for c in (docs.columns if keep is None else keep)]
    found = written(docs.select(F.struct(*columns).alias("document"), F.concat(*spans).alias("known"), tokens.alias("tokens")), "secret_scan")

    needed = score_thresholds(found.select(F.explode("tokens").alias("t")).select("t.*"), max_false_share)

    def enough(t: Column) -> Column:
        out = F.lit(False)
        for low, score in needed.items():
            out = out | ((t.length_class == low) & (t.score >= score))
        return out

    random = F.transform(F.filter("tokens", lambda t: ~t.ordinary & enough(t)), lambda t: F.struct(
        t.start.alias("start"), t.end.alias("end"), F.lit("random").alias("kind"), F.lit(len(SHAPES)).alias("rank")))
    apart = F.filter(random, lambda r: ~F.exists("known", lambda k: (k.start < r.end) & (r.start < k.end)))
    by_start = F.array_sort(F.transform(F.concat("known", apart), lambda s: F.struct(
        s.start.alias("start"), s["rank"].alias("rank"), s.end.alias("end"), s.kind.alias("kind"))))
    return found.select("document.*", by_start.alias(into))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; spans that touch or overlap become one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(s: Column, span: Column) -> Column:
        gap = span.start - s.at
        return F.struct(F.greatest(s.at, span.end).alias("at"),
                        F.when((gap <= 0) & (s.at > 0), s.done).otherwise(F.concat(s.done, F.substring(text, s.at + 1, F.greatest(gap, F.lit(0))), F.lit(mark))).alias("done"))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda s: F.concat(s.done, F.substring(text, s.at + 1, F.length(text)))))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the known shapes, a digest of their spans, and all spans as text."""
    found = scan_secrets(read_text_table(spark, root, "documents"), keep=["doc_id"])
    show = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    known = F.filter("secrets", lambda s: s.kind != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind, *_ in SHAPES],
                        F.sha2(show(known).cast("binary"), 256).alias("base_sha256"), show(F.col("secrets")).alias("spans"))
