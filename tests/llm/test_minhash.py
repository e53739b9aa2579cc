"""Groups of similar shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from brisa.llm import minhash
from made_up import prose


def brute_set(text):
    words = (text or "").encode().lower().split()
    return frozenset(zip(*(words[k:] for k in range(3)))) if len(words) >= 3 else frozenset([tuple(words)] if words else [])


def brute_groups(texts):
    """Smallest id that links reach, by merging every linked pair."""
    sets, group = {i: brute_set(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sets, group


def edited(words, edits, seed):
    """A copy with some words replaced, dropped or doubled."""
    rng, words = random.Random(seed), list(words)
    for k in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = [[f"new{seed}x{k}"], [], [words[at]] * 2][rng.randrange(3)]
    return " ".join(words)


def test_groups_match_all_pairs(make_docs, odd_rows):
    """A crowd of edited copies, of which some are linked with the rest, some in chains and some not at all."""
    base = prose(21, 160).split()
    crowd = [(1000 + k, edited(base, k % 9, k), "en", "a") for k in range(150)]
    chain = [(2000 + k, prose(22, 200 + 12 * k), "en", "a") for k in range(12)]
    rows = [r for r in odd_rows if r[0] is not None] + crowd + chain
    sets, group = brute_groups({i: t for i, t, *_ in rows})
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.similar_documents(make_docs(rows)).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert 1 < sum(group[i] == i for i, *_ in crowd) < 150


def test_documents_without_an_id(make_docs):
    rows = [(None, prose(1, 50)), (5, prose(1, 50)), (None, prose(2, 50)), (None, prose(2, 50)), (None, None)]
    got = minhash.similar_documents(make_docs([(i, t, "en", "a") for i, t in rows])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True)] * 3 + [(0, 5, False), (5, 5, True)]
    assert minhash.similar_documents(make_docs([])).count() == 0


@pytest.mark.parametrize("size", [3, 60, 5000])
def test_sketches_estimate_similarity(size):
    """Coordinates are full whatever the size of a set, and agree as often as the sets are alike."""
    rng = np.random.default_rng(size)
    common, rest = rng.integers(0, 2**63, 2 * size, np.uint64), rng.integers(0, 2**63, size, np.uint64)
    a, b = minhash.similarity_sketch(common, 1024), minhash.similarity_sketch(np.concatenate([common, rest]), 1024)
    assert (a != np.iinfo(np.uint64).max).all()
    assert abs((a == b).mean() - 2 / 3) < 0.08
