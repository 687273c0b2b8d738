"""SimHash groups against all pairs. All texts are made up."""

import random

import numpy as np
import pytest
import xxhash

from eventtally.llm.simhash import close_links, close_pairs, connected, deduplicate, near_duplicate_groups, text_fingerprint


def majority(text):
    words = text.lower().split()
    n = max(1, len(words) - 2) if words else 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(n)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c d e f a b c", "x y " * 5000])
def test_fingerprint_bits(text):
    assert text_fingerprint(text.encode()) % (1 << 64) == majority(text)


def groups(values, max_bits):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if label[b] < label[a] and (a ^ b).bit_count() <= max_bits:
                    label[a], changed = label[b], True
    return {frozenset(v for v in values if label[v] == r) for r in set(label.values())}


def cloud(n, seed):
    """Numbers in tight clusters, as fingerprints of edited copies are."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(n // 20)]
    return sorted({rng.choice(centres) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(n)})


def test_trie_walk_finds_all_close_pairs():
    values = cloud(500, 1)
    i, j = close_pairs(np.array(values, np.uint64), np.zeros(len(values)), 2)
    found = {(values[a], values[b]) for a, b in zip(i, j)}
    assert found == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}
    assert len(i) == len(found)


@pytest.mark.parametrize("large", [4096, 3])
def test_links_connect_what_close_pairs_connect(spark, large):
    values = cloud(300, 2)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    prints = spark.createDataFrame([(v,) for v in signed], "print long")
    roots = dict(map(tuple, connected(close_links(prints, 2, large)).collect()))
    found = {}
    for s, v in signed.items():
        found.setdefault(roots.get(s, s), set()).add(v)
    assert set(map(frozenset, found.values())) == groups(values, 2)


DOCS = [
    (5, "alpha beta gamma delta", "x"),
    (3, "Alpha  beta\tgamma delta", None),
    (3, "Alpha  beta\tgamma delta", None),
    (9, None, "y"),
    (8, "", "y"),
    (None, " \n", None),
    (7, "something else entirely here today", "x"),
]


def test_groups_and_deduplication(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, print string")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, 8), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    kept = deduplicate(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) == 3 and {3, 7} <= {r.doc_id for r in rows}
    assert deduplicate(docs.limit(0)).collect() == []
