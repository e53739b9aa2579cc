"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brisa.llm.manifest import dataset_manifest
from made_up import prose


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(i, text, lang, source):
    values = (i, source, lang, None if text is None else len(text), text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, proofs):
    """Joins (hash, rows below) nodes eight at a time; ``proofs`` gathers each row's siblings and its place among them."""
    while len(nodes) > 1:
        runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
        for run in runs:
            for place, (_, rows) in enumerate(run):
                for row in rows:
                    proofs[row].append((place, [h for h, _ in run]))
        nodes = [(digest("".join(h for h, _ in run)), [r for _, rows in run for r in rows]) for run in runs]
    return nodes[0]


def brute_manifest(rows, changed):
    """One tuple per row, ordered as the rows are."""
    langs, proofs = defaultdict(list), defaultdict(list)
    for k, (i, text, lang, source) in enumerate(rows):
        langs[lang].append(((i is not None, i or 0, leaf(i, text, lang, source)), k))
    tops = [climb([(key[2], [k]) for key, k in sorted(langs[lang])], proofs) for lang in sorted(langs, key=lambda v: (v is not None, (v or "").encode()))]
    subroot = {k: h for h, below in tops for k in below}
    root = climb(tops, proofs)[0]
    out = []
    for k, (i, text, lang, source) in enumerate(rows):
        folded = leaf(i, changed(text), lang, source)
        for place, run in proofs[k]:
            folded = digest("".join(folded if at == place else h for at, h in enumerate(run)))
        proof = digest("".join(h for place, run in proofs[k] for at, h in enumerate(run) if at != place))
        out.append((i, leaf(i, text, lang, source), subroot[k], root, proof, folded, folded == root))
    return sorted(out, key=repr)


def test_manifest_matches_plain_python(make_docs, odd_rows):
    """Languages of one, a few and several hundred rows, and three levels above them."""
    many = [(100 + 7 * k, prose(k, 5) + " Éa" * (k % 2), "en" if k % 3 else f"l{k % 30}", "a") for k in range(400)]
    rows = odd_rows + many
    got = dataset_manifest(make_docs(rows), F.replace("text", F.lit("Éa"), F.lit("éa"))).collect()
    want = brute_manifest(rows, lambda text: text and text.replace("Éa", "éa"))
    assert sorted(map(tuple, got), key=repr) == want
    assert {row[-1] for row in want} == {True, False}


@pytest.mark.parametrize("count", [1, 8, 9])
def test_one_language(make_docs, count):
    rows = [(k, str(k), None, "a") for k in range(count)]
    got = dataset_manifest(make_docs(rows)).collect()
    assert sorted(map(tuple, got), key=repr) == brute_manifest(rows, lambda text: text)
    assert all(r.verified for r in got)


def test_empty_table(make_docs):
    assert dataset_manifest(make_docs([])).count() == 0
