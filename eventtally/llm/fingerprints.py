"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: each word weighs 1 + ln(its count). Gamma-distributed
draws, fixed by the word alone, pick elements in proportion to their weight, and
two texts pick the same one as often as the weights they share are of all their
weights: the generalised Jaccard similarity.

To draw every sample in one pass over the words, each element falls into one of
N_BINS bins and competes only there. A weight above 1 is cut into elements of at
most 1, so no heavy word is confined to one bin. A bin that is empty in both
texts says nothing and is left out of the rate. All of it is one expression on
the text, without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventtally.llm.expressions import let

N_BINS = 128
TAG_BITS = 15
MAX_TAG = (1 << TAG_BITS) - 1
N_DRAWS = 1 << 12
SPACE = " \t\n\x0b\x0c\r"


def _gamma_draws(seed: int) -> tuple[Column, Column]:
    """Tables of N_DRAWS draws each: the rate of a race with its starting phase
    and the head start of a full weight, and the logarithm of its scale."""
    random = np.random.default_rng(seed)
    rate, start = random.gamma(2, 1, N_DRAWS), random.random(N_DRAWS)
    races = [{"rate": r, "start": s, "lead": r * (1 - s)} for r, s in zip(rate, start)]
    scales = np.log(random.gamma(2, 1, N_DRAWS)).tolist()
    return (
        F.from_json(F.lit(json.dumps(races)), "array<struct<rate:double,start:double,lead:double>>"),
        F.from_json(F.lit(json.dumps(scales)), "array<double>"),
    )


def _bits(value: Column, at: int, mask: int) -> Column:
    return F.shiftrightunsigned(value, at).bitwiseAND(F.lit(mask))


def _sampler(seed: int) -> tuple[Callable[[Column], Column], Callable[[Column, Column], Column]]:
    """Functions that give an element's bin, its race time there and a tag of
    what it picked, in one number that sorts by bin and then by time: for an
    element of weight 1, and for one that weighs less. The bits of the
    element's hash choose its draws, its bin and its tag."""
    races, scales = _gamma_draws(seed)
    race = lambda element: F.get(races, element.bitwiseAND(F.lit(N_DRAWS - 1)).cast("int"))
    scale = lambda element: F.get(scales, _bits(element, 12, N_DRAWS - 1).cast("int"))

    def packed(element: Column, time: Column, tag: Column) -> Column:
        place = ((time + F.lit(128.0)) * F.lit(float(1 << 32))).cast("long")
        return F.shiftleft(_bits(element, 24, N_BINS - 1), 56).bitwiseOR(F.shiftleft(place, TAG_BITS)).bitwiseOR(tag)

    def full(element: Column) -> Column:
        return packed(element, scale(element) - race(element)["lead"], _bits(element, 31, MAX_TAG))

    def part(element: Column, weight: Column) -> Column:
        def raced(r: Column) -> Column:
            step = F.floor(F.ln(weight) / r["rate"] + r["start"])
            time = scale(element) - r["rate"] * (step - r["start"] + 1)
            return packed(element, F.greatest(time, F.lit(-127.0)), _bits(element, 31, MAX_TAG).bitwiseXOR(step.bitwiseAND(F.lit(MAX_TAG))))

        return let(race(element), raced)

    return full, part


def _elements(hashes: Column, seed: int) -> Column:
    """A sample for every element of a text, from its sorted word hashes."""
    full, part = _sampler(seed)
    begins = F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: (i == 0) | (F.get(hashes, i) != F.get(hashes, i - 1)))

    def more(word: Column, count: Column) -> Column:
        """The elements of a repeated word after its first."""
        rest = F.ln(count.cast("double"))
        each = lambda i: let(
            F.xxhash64(word, i), lambda e: F.when(rest >= i, full(e)).otherwise(part(e, rest - i + 1))
        )
        return F.transform(F.sequence(F.lit(1), F.ceil(rest).cast("int")), each)

    def of_words(b: Column) -> Column:
        first = F.transform(b, lambda begin: full(F.get(hashes, begin)))
        runs = F.transform(b, lambda begin, i: F.struct(begin.alias("begin"), (F.coalesce(F.get(b, i + 1), F.size(hashes)) - begin).alias("n")))
        repeated = F.filter(runs, lambda r: r["n"] > 1)
        return F.concat(first, F.flatten(F.transform(repeated, lambda r: more(F.get(hashes, r["begin"]), r["n"]))))

    return let(begins, of_words)


def fingerprint(text: Column, seed: int = 5) -> Column:
    """The text's fingerprint: for each bin with words its number and the tag of
    the winner, as array<int>. Words lie between ASCII white space, in lower
    case. Null, empty and blank texts share one fingerprint."""
    words = F.split(F.lower(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))), "[ \t-\r]+")
    samples = let(F.sort_array(F.transform(words, lambda w: F.xxhash64(w))), lambda h: _elements(h, seed))
    bin_of = lambda code: F.shiftright(code, 56)
    winners = lambda s: F.filter(s, lambda code, i: (i == 0) | (bin_of(code) != bin_of(F.get(s, i - 1))))
    tag = lambda code: code.bitwiseAND(F.lit(MAX_TAG))
    return F.transform(let(F.sort_array(samples), winners), lambda c: (F.shiftleft(bin_of(c), TAG_BITS) + tag(c)).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bins in which two fingerprints agree, from 0 to 1: an
    estimate of the texts' generalised Jaccard similarity."""
    bins = lambda f: F.transform(f, lambda code: F.shiftright(code, TAG_BITS))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal, six digits a bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda code: F.lpad(F.hex(code), 6, "0")), ""))
