"""Find secrets: named patterns, and strings whose characters are too evenly spread to be words.

A candidate is a long run of key characters with both letters and digits. A window slides over it; as one character
enters and one leaves, only their two counts change the window's Shannon entropy. A candidate counts as a secret if its
most random window passes the limit of its character class. Identifiers of well-known harmless forms are let off.

Everything is a column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pattern and least length of each kind; the length is that of the pattern's last group.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits per character that the most random window must reach.
LIMITS = {"^[0-9a-fA-F_-]+$": 3.2, "^[a-z0-9_-]+$|^[A-Z0-9_-]+$": 3.6, "": 3.8}
_WORD = "([A-Z]+(?![a-z])|[A-Za-z][a-z]*|[0-9]+|)"
#: UUIDs, paths and slugs made of words and numbers, numbers with separators. The possessive repeats keep the depth of the
#: match independent of the text's length.
HARMLESS = rf"^[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}$|^{_WORD}([/_=+-]++{_WORD})*+$"
ENTROPY = "entropy"

_SPANS = "array<struct<start:int,rank:int,end:int>>"


def matches(text: Column, pattern: str, group: int, least: int, rank: int) -> Column:
    """Spans of a pattern's successive matches whose ``group`` has at least ``least`` characters.

    The text between the matches and the matches themselves, laid end to end, give the positions.
    """
    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["between"])
        end = begin + F.length(part["found"])
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        long_enough = F.length(F.regexp_extract(part["found"], pattern, group)) >= least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("between"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def window_entropy(candidate: Column) -> Column:
    """Bits per character of the most random window of ``WINDOW`` characters."""
    def weight(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count)).otherwise(0.0)

    def step(state: Column, char: Column) -> Column:
        def count(letters: Column, wanted: Column) -> Column:
            return F.size(F.filter(letters, lambda c: c == wanted))

        full = F.size(state["window"]) == WINDOW
        leaving = count(state["window"], F.get(state["window"], F.lit(0)))
        total = state["total"] + F.when(full, weight(leaving - 1) - weight(leaving)).otherwise(0.0)
        kept = F.when(full, F.slice(state["window"], 2, WINDOW - 1)).otherwise(state["window"])
        entering = count(kept, char)
        total = total + weight(entering + 1) - weight(entering)
        ready = F.size(kept) == WINDOW - 1
        return F.struct(F.concat(kept, F.array(char)).alias("window"), total.alias("total"),
                        F.when(ready, F.greatest(state["most"], math.log2(WINDOW) - total / WINDOW))
                        .otherwise(state["most"]).alias("most"))

    start = F.struct(F.array().cast("array<string>").alias("window"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))
    return F.aggregate(F.split(candidate, ""), start, step, lambda s: s["most"])


def too_random(candidate: Column) -> Column:
    """Whether a candidate passes the limit of its character class and has no harmless form."""
    limit = F.coalesce(*[F.when(candidate.rlike(chars), F.lit(bits)) for chars, bits in LIMITS.items()])
    return (candidate.rlike("[0-9]") & candidate.rlike("[A-Za-z]") & ~candidate.rlike(HARMLESS)
            & (window_entropy(candidate) >= limit))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Adds to every row of ``docs`` the column ``secrets``: spans (start, rank, end) in code points, in order.

    ``rank`` is the kind's place in ``KINDS``, and one more for the strings found by their entropy; of these, those that
    touch a named match are left out. A null or empty text has none. Needs a column ``text``; others stay as they are,
    but a column ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    named = F.concat(*[matches(text, pattern, pattern.count("(") - pattern.count("(?"), least, rank)
                       for rank, (pattern, least) in enumerate(KINDS.values())])
    candidates = F.filter(matches(text, CANDIDATE, 0, WINDOW, len(KINDS)), lambda span: too_random(
        F.substring(text, span["start"] + 1, span["end"] - span["start"])))
    found = docs.withColumn("secrets", F.struct(named.alias("named"), candidates.alias("random")))
    apart = F.filter("secrets.random", lambda r: ~F.exists(
        "secrets.named", lambda n: (n["start"] < r["end"]) & (r["start"] < n["end"])))
    return found.withColumn("secrets", F.array_sort(F.concat("secrets.named", apart)))


def span_list(spans: Column) -> Column:
    """``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, [*KINDS, ENTROPY]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every span of ``secrets`` in ``text`` by ``mask`` (overlapping ones by one) and drop the column."""
    def step(state: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] >= state["at"], F.concat(state["text"], between, F.lit(mask))).otherwise(state["text"]).alias("text"))

    masked = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda s: F.concat(
        s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).drop("secrets")
