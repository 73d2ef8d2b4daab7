"""Personal data in texts: certain patterns, and further candidates picked by boosted trees.

Everything is a column expression, so the work stays in Spark's own operators. Fixed
patterns give spans that always count. Wider generators propose more, such as a telephone
number without a country code. Gradient-boosted trees over the form and context of a
proposal learn from the whole corpus how often its like is confirmed by a fixed pattern.
An unconfirmed proposal may still be right, so that rate is judged against the rate among
certain spans. A threshold for each kind, calibrated on documents that the trees have not
seen, selects the ones to add.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.common import read_table

# In the order in which spans of the same start are listed.
KINDS = ("email", "ip", "card", "phone")

# A run of the first class starts where none of its characters stands before, or where the
# last match ended; so a long run is read once. The card pattern takes only whole runs.
FIXED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9-]++"
             r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([\x20-]?)[0-9]{6}\2[0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9])(?:\+?[0-9]{1,3}[\x20.-]?|\+)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
}
# A text without a match of the hint has no match of the kind's pattern, which costs more to look for.
FIXED_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
GENERATOR_HINTS = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]{4}", "phone": r"[0-9]{4}"}
LABEL_WORDS = r"(?i)(?:tel|phone|fax|mobile|call|mail|contact|card|visa|account|address|host|\bip)\W"
CONTEXT_CHARS = 24
FEATURES = 5
TREES = 24
PRECISION = 0.95
# Fixed patterns are taken to confirm at least this share of the true spans of a kind.
LEAST_CONFIRMED = 0.1
SPANS = "array<struct<start:long,end:long,found:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """True if the last digit is the right check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * (i % 2 + 1)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    """The check that a match of the kind's fixed pattern has to pass."""
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                        & (F.coalesce(F.try_to_number(F.right(part, F.lit(3)), F.lit("999")), F.lit(0)) <= 255))
    if kind == "card":
        return bound(_digits(found), passes_luhn)
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def located(text: Column, pattern: str, hint: str) -> Column:
    """Leftmost matches of ``pattern`` that don't overlap, with their places in code points."""
    none = F.array().cast(SPANS)
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["found"].alias("found"))
        # After the last match only a gap is left.
        more = F.when(piece["found"].isNotNull(), F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(done["spans"], more).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(text.rlike(hint), F.aggregate(pieces, start, step, lambda done: done["spans"])).otherwise(none)


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _features(text: Column, span: Column) -> Column:
    """Form and context of a proposal as the bits of a number.

    Nothing here tells whether the fixed pattern matches, such as a leading plus sign.
    """
    found, digits = span["found"], _digits(span["found"])
    before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS + 1, F.lit(1)).cast("int"),
                         F.least(span["start"], F.lit(CONTEXT_CHARS)).cast("int"))
    after = F.substring(text, (span["end"] + 1).cast("int"), F.lit(1))
    tests = (found.rlike(r"[0-9][\x20.-][0-9]"), before.rlike(r"(?:^|[\s(\[:=\"'])$"),
             after.rlike(r"^(?:$|[\s.,;:!?)\]\"'])"),
             digits.rlike(r"^(?:0|([0-9])\1*$)"), before.rlike(LABEL_WORDS))
    return sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))


def with_fixed_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``_fixed_<kind>``: the valid matches of each fixed pattern. A failed match is not tried again."""
    whole = F.coalesce(F.col(text), F.lit(""))

    def valid(kind: str) -> Column:
        return F.filter(located(whole, FIXED_PATTERNS[kind], FIXED_HINTS[kind]), lambda s: is_valid(kind, s["found"]))

    return docs.withColumns({f"_fixed_{kind}": valid(kind) for kind in KINDS})


def with_proposals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``_proposed_<kind>``: the generators' valid spans with their features, and whether a fixed span confirms them."""
    whole = F.coalesce(F.col(text), F.lit(""))

    def described(kind: str) -> Column:
        return bound(F.col(f"_fixed_{kind}"), lambda fixed: F.transform(
            F.filter(located(whole, GENERATORS[kind], GENERATOR_HINTS[kind]), lambda s: is_valid(kind, s["found"])),
            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"),
                               _features(whole, s).alias("features"),
                               _overlaps(s, fixed).alias("confirmed"))))

    return docs.withColumns({f"_proposed_{kind}": described(kind) for kind in KINDS})


Tree = tuple[int, int, tuple[float, float, float, float]]


def boosted_trees(bits: np.ndarray, rows: np.ndarray, confirmed: np.ndarray, trees: int = TREES,
                  rate: float = 0.4) -> list[Tree]:
    """Trees of two features each for the log odds of being confirmed, by Newton steps on grouped rows."""
    scores, out = np.zeros(len(bits)), []
    for _ in range(trees if rows.sum() else 0):
        p = 1 / (1 + np.exp(-scores))
        slope, bend = confirmed - rows * p, rows * p * (1 - p)
        best = None
        for a in range(FEATURES):
            for b in range(a, FEATURES):
                leaf = (bits >> a & 1) * 2 + (bits >> b & 1)
                g, h = np.bincount(leaf, slope, 4), np.bincount(leaf, bend, 4) + 1.0
                if best is None or (g * g / h).sum() > best[0] + 1e-9:
                    best = (g * g / h).sum(), a, b, rate * g / h, leaf
        out.append((best[1], best[2], tuple(float(x) for x in best[3])))
        scores += best[3][best[4]]
    return out


def tree_scores(bits: np.ndarray, trees: list[Tree]) -> np.ndarray:
    """Sum of the leaves that each combination of features reaches."""
    return sum((np.array(leaves)[(bits >> a & 1) * 2 + (bits >> b & 1)] for a, b, leaves in trees), np.zeros(len(bits)))


def train_selector(docs: DataFrame, text: str = "text") -> dict[str, list[int]]:
    """The combinations of features whose proposals are selected, by kind, from all proposals in ``docs``.

    Only counts for each combination of features reach the driver. Three quarters of the texts
    train the trees. An unconfirmed proposal counts as unlabelled, not as wrong: what is
    confirmed of the proposals that resemble certain spans is taken as the rate for true ones
    (after Elkan and Noto). The threshold is the lowest score from which on at least
    ``PRECISION`` of that rate is confirmed in the other texts; without one, nothing is selected.
    """
    fold = (F.pmod(F.xxhash64(text), F.lit(4)) == 0).alias("apart")
    proposed = with_proposals(with_fixed_spans(docs.select(text), text), text)
    counts = (proposed.select(fold, F.explode(F.concat(*[f"_proposed_{k}" for k in KINDS])).alias("p"))
              .groupBy("p.kind", "p.features", "apart")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("p.confirmed").cast("long")).alias("yes")).collect())
    selectors = {}
    for kind in KINDS:
        table = np.array([(r["features"], r["apart"], r["n"], r["yes"]) for r in counts if r["kind"] == kind],
                         np.int64).reshape(-1, 4)
        table = table[np.lexsort((table[:, 1], table[:, 0]))]
        seen, apart = table[table[:, 1] == 0], table[table[:, 1] == 1]
        trees = boosted_trees(seen[:, 0], seen[:, 2], seen[:, 3])
        scores = tree_scores(apart[:, 0], trees)
        order = np.argsort(-scores, kind="stable")
        rate = max(LEAST_CONFIRMED, float((seen[:, 3] ** 2 / seen[:, 2]).sum() / max(1, seen[:, 3].sum())))
        precise = np.cumsum(apart[order, 3]) >= PRECISION * rate * np.cumsum(apart[order, 2])
        ends = np.append(scores[order][1:] != scores[order][:-1], True)[:len(order)]
        good = np.flatnonzero(precise & ends) if len(order) else []
        least = scores[order][good[-1]] if len(good) else np.inf
        selectors[kind] = np.flatnonzero(tree_scores(np.arange(1 << FEATURES), trees) >= least).tolist()
    return selectors


def personal_spans(docs: DataFrame, selectors: dict[str, list[int]], text: str = "text") -> DataFrame:
    """Adds ``_fixed`` and ``_spans``: arrays of (start, place of the kind, kind, end), sorted.

    ``_spans`` has the fixed spans and the selected proposals that overlap none of them nor
    a selected proposal of an earlier kind. NULL and empty texts have no spans.
    """
    docs = with_proposals(with_fixed_spans(docs, text), text)

    def listed(spans: Column, place: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"),
                                                     F.lit(KINDS[place]).alias("kind"), s["end"].alias("end")))

    fixed = F.concat(*[listed(F.col(f"_fixed_{kind}"), i) for i, kind in enumerate(KINDS)])
    docs = docs.withColumn("_fixed", F.array_sort(fixed)).withColumn("_spans", F.col("_fixed"))

    def extended(place: int) -> Column:
        chosen = selectors[KINDS[place]]
        return bound(F.col("_spans"), lambda spans: F.concat(spans, listed(F.filter(
            f"_proposed_{KINDS[place]}", lambda p: p["features"].isin(chosen) & ~_overlaps(p, spans)), place)))

    for i, kind in enumerate(KINDS):
        if selectors[kind]:
            docs = docs.withColumn("_spans", extended(i))
    return (docs.withColumn("_spans", F.array_sort("_spans"))
            .drop(*[f"_{what}_{kind}" for what in ("fixed", "proposed") for kind in KINDS]))


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: str, spans: str = "_spans") -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans leave one mark each."""

    def step(done: Column, s: Column) -> Column:
        kept = F.substring(F.col(text), (done["at"] + 1).cast("int"),
                           F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.concat(done["out"], F.array(kept, F.concat(F.lit("["), s["kind"], F.lit("]")))).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
    whole = F.aggregate(spans, start, step, lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(F.col(text), (done["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(F.col(text))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_spans(docs, train_selector(docs))

    def number_of(kind: str) -> Column:
        return F.size(F.filter("_fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number_of, KINDS),
                        F.sha2(spans_text("_fixed"), 256).alias("base_sha256"), spans_text("_spans").alias("spans"))
