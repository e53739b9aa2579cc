"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

from xxhash import xxh64_intdigest

from brisa.llm import simhash
from brisa.llm.components import connected_components
from made_up import prose


def brute_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in range(len(words) - width + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(prints, linked):
    """Smallest key that chains of links reach, by repeated relabelling."""
    label = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_groups_match_brute_force(make_docs, odd_rows):
    rng = random.Random(3)
    base = prose(7, 400).split()
    near = []
    for i in range(60):
        words = list(base)
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = f"w{rng.randrange(9)}"
        near.append((100 + i, " ".join(words), "en", "a"))
    rows = [r for r in odd_rows if r[0] is not None] + near
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(make_docs(rows)).collect()}
    prints = {i: brute_fingerprint(t) for i, t, *_ in rows}
    label = brute_components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == {i: (f"{prints[i]:016x}", label[i]) for i in prints}
    kept = simhash.drop_near_duplicates(make_docs(rows + [(None, "no name", "en", "a")]))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(label.values()))
    assert kept.where("doc_id is null").count() == 1
    assert kept.columns == make_docs([]).columns


def test_one_document_stays_of_each_group_whatever_its_id(make_docs):
    """Different texts share ids, and some documents have none."""
    a, b, c, d, e = (prose(900 + k, 80) for k in range(5))
    rows = [(1, a), (1, b), (2, b), (3, c), (4, c), (4, d), (5, d), (0, e), (4, e), (None, a), (None, "no name"), (None, "no name"), (None, "other")]
    kept = simhash.drop_near_duplicates(make_docs([(i, t, "en", "a") for i, t in rows]))
    want = [(0, e), (1, a), (1, b), (3, c), (4, d), (None, "no name"), (None, "other")]
    assert sorted(repr((r.doc_id, r.text)) for r in kept.collect()) == sorted(map(repr, want))


def test_crowds_link_like_pairs(spark):
    """A crowd of fingerprints that differ in a few bits, far more than a block compares pair by pair."""
    rng = random.Random(5)
    center = rng.getrandbits(64)
    values = {center}
    for _ in range(500):
        value = center
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            value ^= 1 << bit
        values.add(value)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    prints = spark.createDataFrame([(v,) for v in signed.values()], "fp long")
    got = {r.node: r.component for r in connected_components(simhash.close_fingerprints(prints)).collect()}
    names = list(signed.values())
    label = brute_components(names, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {v: got.get(v, v) for v in names} == label


def test_empty_table(make_docs):
    assert simhash.near_duplicates(make_docs([])).count() == 0
    assert simhash.drop_near_duplicates(make_docs([])).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    assert {r.component for r in connected_components(edges).collect()} == {0}
