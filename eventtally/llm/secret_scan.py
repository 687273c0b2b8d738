"""Find secrets in texts: by known forms, and by how random a string looks.

Three patterns catch assignments to telling names, access keys and long hex
strings. For everything else two Markov models of characters are compared: one
of random strings, one of ordinary identifiers. Both are fitted on labelled
strings; a long string whose characters follow each other more as in the random
ones, by log-likelihood ratio, is reported too. Only built-in expressions run.
"""

from __future__ import annotations

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.expressions import let, running

#: Kinds of spans in the order that breaks ties, with the pattern of each and
#: the group that holds the secret itself.
KINDS = ("assign", "access", "hex", "random")
PATTERNS = (
    (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1),
    (r"AKIA[A-Z0-9]{12,}", 0),
    (r"[0-9a-f]{32,}", 0),
)
MIN_ASSIGNED = 8
STRING = r"[A-Za-z0-9+/_=-]{20,}"
WORD = r"[A-Za-z0-9_]{4,}"
MIN_RATIO = 0.5  # mean log-likelihood ratio of a character, in nats
MAX_PAIR_RATIO = 2.0  # no single pair, such as a rare underscore, decides alone
TRAINING_DOCS = 20_000
_FAR = (1 << 31) - 1  # beyond the end of any text
_FOUND = "array<struct<start:int,kind:int,end:int,value:string>>"


def matches(text: Column, pattern: str, group: int, kind: int) -> Column:
    """All matches from left to right, with their place in characters and the
    text of ``group``. What lies between the matches gives their places."""
    regex = F.lit(pattern)
    length = lambda of: F.coalesce(F.char_length(of), F.lit(0))

    def spans(parts: Column) -> Column:
        def span(part: Column, end: Column) -> Column:
            start = end - length(part["whole"])
            return F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))

        ends = running(F.transform(parts, lambda p: length(p["before"]) + length(p["whole"])), lambda a, b: a + b)
        return F.filter(F.zip_with(parts, ends, span), lambda s: s["value"].isNotNull())

    parts = F.arrays_zip(
        F.split(text, pattern).alias("before"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )
    return F.when(text.rlike(pattern), let(parts, spans).cast(_FOUND)).otherwise(F.array().cast(_FOUND))


def known_secrets(text: Column) -> Column:
    """Spans of the three known forms."""
    assigned, access, hexadecimal = (matches(text, p, g, k) for k, (p, g) in enumerate(PATTERNS))
    assigned = F.filter(assigned, lambda s: F.char_length(s["value"]) >= MIN_ASSIGNED)
    return F.concat(assigned, access, hexadecimal)


def _pairs(string: Column) -> Column:
    """Each pair of neighbouring characters as one number; ASCII only."""
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c))
    return let(codes, lambda c: F.transform(F.slice(c, 2, F.size(c)), lambda code, i: F.get(c, i) * 128 + code))


def labelled_strings(docs: DataFrame, text: str = "text", max_docs: int = TRAINING_DOCS) -> DataFrame:
    """Strings (``string``) with whether they are secret (``secret``), from
    about ``max_docs`` documents: the values of the known forms against the
    words of texts without any."""
    share = max_docs / max(docs.count(), 1)
    sample = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < share * (1 << 20))
    found = sample.select(F.col(text).alias("text"), known_secrets(F.col(text)).alias("known"))
    words = F.regexp_extract_all(F.col("text"), F.lit(WORD), F.lit(0))
    values = F.transform("known", lambda s: s["value"])
    return found.select((F.size("known") > 0).alias("secret"), F.explode(F.when(F.size("known") > 0, values).otherwise(words)).alias("string"))


def fit(strings: DataFrame) -> list[float]:
    """The log-likelihood ratio of every pair of characters, random against
    ordinary, from labelled strings. Unseen pairs are as likely as any; without
    samples of a kind its model is uniform."""
    pairs = strings.select("secret", F.explode(_pairs(F.col("string"))).alias("pair")).groupBy("secret", "pair").count()
    seen = {True: Counter(), False: Counter()}
    for r in pairs.collect():  # at most 128 x 128 pairs of each kind
        seen[r.secret][r.pair] = r["count"]
    total = {kind: Counter() for kind in seen}
    for kind, counts in seen.items():
        for pair, n in counts.items():
            total[kind][pair // 128] += n

    def log_likelihood(kind: bool, pair: int) -> float:
        return math.log((seen[kind][pair] + 1) / (total[kind][pair // 128] + 64))

    ratio = lambda pair: log_likelihood(True, pair) - log_likelihood(False, pair)
    return [round(min(max(ratio(pair), -MAX_PAIR_RATIO), MAX_PAIR_RATIO), 4) for pair in range(128 * 128)]


def with_secrets(docs: DataFrame, ratios: list[float], text: str = "text", column: str = "secrets") -> DataFrame:
    """Add to each document its secrets as structs of ``start``, ``kind`` (an
    index into KINDS), ``end`` (places in characters, end excluded) and
    ``value``, sorted by start and kind.

    Random-looking strings are reported where no known form overlaps them. Null
    and empty texts have none. A column of the same name is replaced, all
    others are kept.
    """
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def looks_random(span: Column) -> Column:
        score = F.aggregate(_pairs(span["value"]), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
        return score >= MIN_RATIO * (F.char_length(span["value"]) - 1)

    def apart_or_known(spans: Column) -> Column:
        """Leaves out random-looking strings that a known form overlaps: one
        before them in the sorted spans that ends late, or one after them that
        starts early."""
        is_known = lambda s: s["kind"] < len(PATTERNS)
        ends = running(F.transform(spans, lambda s: F.when(is_known(s), s["end"]).otherwise(0)), F.greatest)
        room = F.transform(F.reverse(spans), lambda s: F.when(is_known(s), _FAR - s["start"]).otherwise(0))
        both = F.arrays_zip(ends.alias("end"), F.reverse(running(room, F.greatest)).alias("room"))
        apart = lambda s, other: (other["end"] <= s["start"]) & (_FAR - other["room"] >= s["end"])
        return let(both, lambda others: F.filter(spans, lambda s, i: is_known(s) | apart(s, F.get(others, i))))

    def all_spans(known: Column) -> Column:
        strings = F.filter(matches(body, STRING, 0, len(PATTERNS)), looks_random)
        merged = let(F.array_sort(F.concat(known, strings)), apart_or_known)
        return F.when(F.size(strings) > 0, merged).otherwise(F.array_sort(known))

    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(column, let(known_secrets(body), all_spans))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
