"""Secrets against a search in plain Python. All texts and secrets are made up for the test."""

import os
import random
import re
import string

import pytest

from eventtally.llm import secret_scan
from eventtally.llm.jobs import read

KNOWN = (
    (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 8),
    (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    (re.compile("[0-9a-f]+"), 0, 32),
)
LETTERS = string.ascii_letters + string.digits


def expected(text):
    found = []
    for kind, (pattern, group, least) in enumerate(KNOWN):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return sorted(found)


def some_text(rng, n):
    """Words and made-up secrets, ``n`` of them."""
    draw = lambda letters, k: "".join(rng.choices(letters, k=k))
    makers = (
        lambda: "plain wörds 😀 here",
        lambda: f"password = '{draw(LETTERS, rng.randint(5, 12))}'",
        lambda: f"API_KEY:{draw('0123456789abcdef', 40)}",
        lambda: "AKIA" + draw("ABCDEF0123", rng.randint(9, 16)),
        lambda: draw("0123456789abcdef", rng.choice((12, 19, 32, 40))),
        lambda: draw(LETTERS, 32),
        lambda: "the_number_of_open_connections",
    )
    return " ".join(rng.choice(makers)() for _ in range(n))


@pytest.fixture(scope="module")
def ratios(spark, data_root):
    docs = read(spark, os.path.join(data_root, "sf0.01"), "documents")
    return secret_scan.fit(secret_scan.labelled_strings(docs))


def test_finds_what_a_plain_search_finds(spark, ratios):
    rng = random.Random(1)
    texts = [None, "", "x", *(some_text(rng, n) for n in (1, 3, 10, 40, 127, 128, 129, 600))]
    rows = secret_scan.with_secrets(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), ratios).collect()
    missed, n_random = 0, 0
    for row in rows:
        spans = [(s.start, s.kind, s.end) for s in row.secrets]
        known = [s for s in spans if s[1] < len(KNOWN)]
        assert known == expected(row.text) and spans == sorted(spans)
        strings = [(m.start(), m.end()) for m in re.finditer("[A-Za-z0-9+/_=-]{20,}", row.text or "")]
        apart = {(a, b) for a, b in strings if not any(s < b and a < e for s, _, e in known)}
        reported = {(a, b) for a, kind, b in spans if kind == len(KNOWN)}
        looks_random = {(a, b) for a, b in apart if "_" not in row.text[a:b]}
        assert reported <= looks_random  # no identifier is reported
        missed, n_random = missed + len(looks_random - reported), n_random + len(looks_random)
    assert n_random > 100 and missed < 0.1 * n_random
