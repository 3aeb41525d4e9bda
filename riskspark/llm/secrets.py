"""Secrets in text: known credential shapes, and strings too random to be written language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.staging import staged

# Pattern of each known shape, the group that is measured and its least length.
SHAPES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
FOUND_AS = "random"

# Symbols of each encoding, and what written strings (words, numbers, names) of
# these symbols look like: how far their symbol counts are from even (excess of
# chi-squared per character), how often neighbours differ in kind (lower case,
# upper case, digit, other), and the correlation of neighbouring codes.
ENCODINGS = {"hex": ("0123456789abcdef", 0.6, 0.15, 0.3),
             "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 2.5, 0.15, 0.3)}
# Share of false finds accepted among the random strings.
FALSE_SHARE = 0.001
# The share is controlled on -log10(p) cut into steps of 1 / LOG_STEPS up to MAX_LOG.
LOG_STEPS, MAX_LOG = 20, 60


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, match) of the leftmost non-overlapping matches, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern)
    none = F.array().cast("array<struct<start: int, end: int, match: string>>")
    # Start of each match: all gaps up to it and all matches before it.
    walked = F.aggregate(
        F.arrays_zip(found.alias("match"), gaps.alias("gap")), F.struct(F.lit(0).alias("at"), none.alias("out")),
        lambda acc, x: F.when(x["match"].isNull(), acc).otherwise(F.struct(
            (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
            F.concat(acc["out"], F.array(F.struct(
                (acc["at"] + F.length(x["gap"])).alias("start"),
                (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                x["match"].alias("match")))).alias("out"))))
    return F.when(text.rlike(pattern), walked["out"]).otherwise(none)


def _shaped(text: Column, rank: int, kind: str) -> Column:
    """Spans of one known shape; matches that are too short are dropped."""
    pattern, group, least = SHAPES[kind]
    long_enough = F.filter(_matches(text, pattern), lambda m: F.length(
        F.regexp_extract(m["match"], pattern, group)) >= least)
    return F.transform(long_enough, lambda m: _span(m, rank, kind))


def _span(found: Column, rank: int, kind: str) -> Column:
    return F.struct(found["start"].alias("start"), F.lit(rank).alias("rank"),
                    F.lit(kind).alias("kind"), found["end"].alias("end"))


def _below(z: Column) -> Column:
    """-log10 of the chance that a normal deviate exceeds z."""
    x = F.greatest(z, F.lit(-6.0))
    return F.log1p(F.exp(F.least(1.5976 * x + 0.070566 * x * x * x, F.lit(300.0)))) / F.log(F.lit(10.0))


def unlikeliness(text: Column) -> Column:
    """-log10(p) of the hypothesis that a string is written language, not random symbols.

    The encoding is inferred from the symbols.  Three tests compare the string
    with what is written in it: chi-squared of the symbol counts against even
    use, runs of one kind of symbol, and serial correlation of neighbouring
    codes.  Each expects more of a long string, and their deviates are summed.
    """
    def tested(symbols: str, excess: float, switches: float, correlation: float) -> Column:
        n = F.length(text).cast("double")
        k = float(len(symbols))
        squares = F.aggregate(F.split(F.lit(symbols), ""), F.lit(0.0), lambda total, symbol: total + F.pow(
            n - F.length(F.replace(text, symbol, F.lit(""))), F.lit(2.0)))
        spread = n * excess
        uneven = (k - 1 + spread - (squares * k / n - n)) / F.sqrt(2 * (k - 1 + 2 * spread))
        runs = F.regexp_count(text, F.lit(r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
        mixed = (runs - (n - 1) * switches) / F.sqrt((n - 1) * switches * (1 - switches))
        codes = F.transform(F.split(text, ""), lambda c: F.ascii(c).cast("double"))
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        mean = total(codes) / n
        centred = F.transform(codes, lambda c: c - mean)
        variance = total(F.transform(centred, lambda c: c * c))
        serial = total(F.zip_with(centred, F.slice(centred, F.lit(2), F.size(codes)),
                                  lambda a, b: F.coalesce(a * b, F.lit(0.0))))
        smooth = (correlation - F.when(variance > 0, serial / variance).otherwise(1.0)) * F.sqrt(n)
        return _below((uneven + mixed + smooth) / 3 ** 0.5)
    return F.when(text.rlike("^[0-9a-f]+$"), tested(*ENCODINGS["hex"])).otherwise(tested(*ENCODINGS["base64"]))


def _least_unlikely(found: DataFrame) -> float:
    """Where to cut so that false finds stay under ``FALSE_SHARE`` of all finds.

    The usual step-up rule over all candidates of the corpus, on a histogram.
    """
    steps = (found.select(F.explode("candidates.unlikely").alias("unlikely"))
             .groupBy(F.floor(F.least("unlikely", F.lit(float(MAX_LOG))) * LOG_STEPS).alias("step"))
             .count().collect())
    total, so_far, cut = sum(row["count"] for row in steps), 0, float("inf")
    for row in sorted(steps, key=lambda row: -row["step"]):
        so_far += row["count"]
        if total * 10 ** (-row["step"] / LOG_STEPS) <= FALSE_SHARE * so_far:
            cut = row["step"] / LOG_STEPS
    return cut


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key, spans``, the secrets in the text by start.

    A span is (start, rank, kind, end) in code points, end exclusive.  Known
    shapes always count.  Other strings of 20 or more encoded symbols count as
    ``random`` where they touch no known shape and written language is too
    unlikely a source for them; the cut holds false finds over the whole corpus
    to a fixed share, and a short string needs clearer evidence.

    A null or empty text has no spans, an empty table no rows, and repeated
    rows get equal results.  Other columns are not looked at.
    """
    source = F.coalesce(df[text], F.lit(""))
    shaped = [_shaped(source, rank, kind) for rank, kind in enumerate(SHAPES)]
    found = df.select(df[key].alias("key"), F.concat(*shaped).alias("shaped"),
                      _matches(source, CANDIDATE).alias("strings"))
    apart = F.filter("strings", lambda s: ~F.exists(
        "shaped", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    found = staged(found.select("key", "shaped", F.transform(apart, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), unlikeliness(s["match"]).alias("unlikely")))
        .alias("candidates")), "secrets")
    cut = _least_unlikely(found)
    random = F.transform(F.filter("candidates", lambda s: s["unlikely"] >= cut), lambda s: _span(s, len(SHAPES), FOUND_AS))
    return found.select(F.col("key").alias(key), F.array_sort(F.concat("shaped", random)).alias("spans"))
