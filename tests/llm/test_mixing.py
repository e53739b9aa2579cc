"""Mixing sources: targets against a loop of resharing, and selection near the targets."""

from __future__ import annotations

import re
from collections import defaultdict

from brisa.llm import mixing
from made_up import prose


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def brute_targets(sizes):
    """Shares words by weight, fixes sources above their cap, and shares again until none is."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    fixed, free = {}, set(names)
    while free:
        left, total = sum(sizes.values()) - sum(fixed.values()), sum(weight[n] for n in free)
        over = {n for n in free if left * weight[n] / total > 3 * sizes[n]}
        if not over:
            return fixed | {n: left * weight[n] / total for n in free}
        fixed |= {n: 3.0 * sizes[n] for n in over}
        free -= over
    return fixed


def test_mix_meets_targets(make_docs, odd_rows):
    more = [(100 + i, prose(i, 20 + i % 70), "en", f"s{i % 5}" if i % 3 else "s0") for i in range(600)]
    docs = make_docs(odd_rows + more)
    got = mixing.mix_sources(docs).collect()
    source = {i: s for i, _, _, s in odd_rows + more}
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"]
    want = brute_targets(sizes)
    assert sorted(repr((r.doc_id, r["size"])) for r in got) == sorted(repr((i, words(t))) for i, t, *_ in odd_rows + more)
    for name, target in want.items():
        largest = max(r["size"] for r in got if source[r.doc_id] == name)
        assert abs(targets[name] - target) < 1e-6 * max(1, target)
        assert abs(taken[name] - target) <= largest
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix_sources(docs.repartition(7)).collect()))

    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(words(r.text) for r in mixed.select("text").collect()) == sum(r.taken for r in got)


def test_empty_and_wordless_tables(make_docs):
    assert mixing.mix_sources(make_docs([])).count() == 0
    assert [r.taken for r in mixing.mix_sources(make_docs([(1, None, None, None), (2, " ", None, "a")])).collect()] == [0, 0]
