"""Secrets in text: known patterns, and random-looking strings found by statistical tests.

Everything here is built from Spark's own column functions.  A string of letters and
digits is taken for a key or password if it is too even and too mixed for language:

- chi-squared test of its characters against an even use of the alphabet of its
  inferred encoding (hexadecimal, base 32 or base 64),
- runs test on the changes between letters, capitals and digits,
- serial correlation of neighbouring characters, which sets apart counted-up
  sequences such as an alphabet.

The tests give each string a p-value under the assumption that it is ordinary text.
Longer strings carry more evidence, so strings of similar length are judged together:
within each band of lengths the Benjamini-Hochberg rule keeps the expected share of
false finds below ``false_share``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_STRING = "[0-9a-f]{24,}"
ENCODED = "[A-Za-z0-9+/_-]{20,}={0,2}"

KINDS = ("assign", "access", "hex", "random")
LENGTH_BANDS = (32, 48, 80)
SPANS = "array<struct<start:int,kind:int,stop:int,value:string>>"
BINS_PER_DECADE = 10
PART = 200

# Share of equal pairs among the letters of ordinary text, and of changes between
# lower case, upper case and digits in names made of words.
TEXT_COINCIDENCE = 0.066
TEXT_CHANGES = 0.2


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def pattern_spans(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, kind, stop, value), in code points.

    The text is split at the matches; the lengths of the pieces and the matches in
    between add up to the positions.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        stop = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), x["value"].alias("value")
        )
        return F.struct(
            stop.alias("at"),
            F.when(x["match"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"),
        )

    def follow(state: Column, part: Column) -> Column:
        """The next part's spans, moved by the length of all parts before it."""
        return F.struct(
            (state["at"] + part["at"]).alias("at"),
            F.concat(state["parts"], F.array(F.struct(state["at"].alias("by"), part["spans"].alias("spans")))).alias("parts"),
        )

    def moved(part: Column) -> Column:
        return F.transform(
            part["spans"],
            lambda s: F.struct(
                (s["start"] + part["by"]).alias("start"), s["kind"], (s["stop"] + part["by"]).alias("stop"), s["value"]
            ),
        )

    # Growing an array costs its length each time, so matches are added up in parts.
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    parts = let(
        found,
        lambda all_: F.transform(
            F.sequence(F.lit(1), F.size(all_), F.lit(PART)), lambda at: F.aggregate(F.slice(all_, at, F.lit(PART)), none, step)
        ),
    )
    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<by:int,spans:{SPANS}>>").alias("parts"))
    spans = F.flatten(F.transform(F.aggregate(parts, first, follow, lambda state: state["parts"]), moved))
    return F.when(text.rlike(pattern), spans.cast(SPANS)).otherwise(F.array().cast(SPANS))


def base_spans(text: Column) -> Column:
    """Matches of the known patterns, by start and then by kind.  A null text has none."""
    assigned = F.filter(pattern_spans(text, ASSIGNMENT, 0, 2), lambda s: F.length(s["value"]) >= 6)
    both = F.concat(assigned, pattern_spans(text, ACCESS_KEY, 1), pattern_spans(text, HEX_STRING, 2))
    return F.array_sort(both)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda so_far, x: so_far + x)


def evidence(value: Column) -> Column:
    """-log10 of the p-value that a string is ordinary text, from the three tests."""
    return let(F.rtrim(value, F.lit("=")), lambda body: let(F.split(body, ""), lambda c: _evidence(body, c)))


def _evidence(body: Column, characters: Column) -> Column:
    n = F.length(body).cast("double")
    size = F.when(body.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(body.rlike("^[A-Z2-7]+$"), 32).otherwise(64)
    counts = F.transform(F.array_distinct(characters), lambda c: n - F.length(F.replace(body, c, F.lit(""))))
    chi_squared = total(F.transform(counts, lambda k: k * k)) * size / n - n
    text_mean = (n - 1) * (TEXT_COINCIDENCE * size - 1) + size - 1
    text_deviation = 2 * size / n * F.sqrt(TEXT_COINCIDENCE * n * (n - 1) / 2 * (1 + 0.05 * n))
    evenness = (text_mean - chi_squared) / text_deviation

    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(body, "[a-z]", "a"), "[A-Z]", "B"), "[^aB]", "0")
    changes = F.length(F.regexp_replace(classes, "(.)\\1*", "$1")) - 1
    mixing = (changes - TEXT_CHANGES * (n - 1)) / F.sqrt((n - 1) * TEXT_CHANGES * (1 - TEXT_CHANGES))

    codes = F.transform(characters, lambda c: F.ascii(c).cast("double"))
    mean = total(codes) / n
    spread = total(F.transform(codes, lambda x: x * x)) - n * mean * mean
    products = total(F.zip_with(codes, F.slice(codes, 2, F.size(codes)), lambda x, y: F.coalesce(x * y, F.lit(0.0))))
    ends = F.ascii(F.substring(body, 1, 1)) + F.ascii(F.substring(body, -1, 1))
    neighbours = products - mean * (2 * n * mean - ends) + (n - 1) * mean * mean
    correlation = F.abs(neighbours) / F.greatest(spread, F.lit(1e-6)) * F.sqrt(n)

    z = (evenness + mixing) / math.sqrt(2) - F.greatest(correlation - 2, F.lit(0.0))
    return let(
        F.least(F.greatest(z, F.lit(-8.0)), F.lit(12.0)),
        lambda z: F.log1p(F.exp(1.5976 * z + 0.07056 * z * z * z)) / math.log(10),
    )


def length_band(value: Column) -> Column:
    return sum((F.length(value) >= least).cast("int") for least in LENGTH_BANDS)


def random_spans(text: Column) -> Column:
    """Every string that could be an encoded key, as a span."""
    return pattern_spans(text, ENCODED, 3)


def least_evidence(texts: DataFrame, column: str, false_share: float = 0.01) -> dict[int, float]:
    """For each length band the evidence from which strings count as random.

    All strings of all texts are counted by band and by evidence in steps of a tenth;
    only these counts (a few hundred at most) come to the driver.
    """
    counted = (
        texts.select(F.explode(random_spans(F.col(column))["value"]).alias("value"))
        .select(length_band(F.col("value")).alias("band"), F.floor(evidence(F.col("value")) * BINS_PER_DECADE).alias("bin"))
        .groupBy("band", "bin")
        .count()
        .collect()
    )
    bands: dict[int, dict[int, int]] = defaultdict(dict)
    for row in counted:
        bands[row["band"]][row["bin"]] = row["count"]
    limits = {}
    for band, bins in bands.items():
        total, rank = sum(bins.values()), 0
        for step in sorted(bins, reverse=True):
            rank += bins[step]
            if 10 ** (-step / BINS_PER_DECADE) <= false_share * rank / total:
                limits[band] = step / BINS_PER_DECADE
    return limits


def secret_spans(documents: DataFrame, column: str = "text", false_share: float = 0.01) -> Column:
    """Spans of all secrets in ``column``: (start, kind, stop, value), kinds as in ``KINDS``.

    Positions count code points and the stop is exclusive.  Null and empty texts have
    no spans.  Random strings inside the span of a known pattern are left out.  The
    limits for random strings come from all rows of ``documents``.
    """
    limits = least_evidence(documents, column, false_share)
    text = F.coalesce(F.col(column), F.lit(""))
    if not limits:
        return base_spans(text)
    least = F.create_map(*[F.lit(x) for item in limits.items() for x in item])
    is_random = lambda s: F.coalesce(evidence(s["value"]) >= least[length_band(s["value"])], F.lit(False))
    inside = lambda s, base: F.exists(base, lambda b: (b["start"] <= s["start"]) & (b["stop"] >= s["stop"]))
    return let(
        F.struct(base_spans(text).alias("base"), F.filter(random_spans(text), is_random).alias("random")),
        lambda x: F.array_sort(F.concat(x["base"], F.filter(x["random"], lambda s: ~inside(s, x["base"])))),
    )


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def without_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; ``n_chars`` follows the new text."""
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(state["at"], span["stop"]).alias("at"),
            F.concat(state["out"], gap, F.when(span["start"] >= state["at"], mark).otherwise("")).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(
        F.col("spans"), start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    )
    whole = documents.select("text", F.struct("*").alias("document"))
    marked = whole.withColumn("spans", secret_spans(whole)).withColumn("clean", F.when(F.size("spans") > 0, clean).otherwise(text))
    old = lambda column: F.col("document").getField(column)
    changed = {"text": F.col("clean")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.size("spans") > 0, F.length("clean").cast("long")).otherwise(old("n_chars"))
    return marked.select(*[changed.get(c, old(c)).alias(c) for c in documents.columns])
