"""Repeated passages against a brute-force look-up of every 50-byte string."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd

from brisa.llm import passages
from made_up import prose


def brute(rows):
    """Bytes removed, runs and hash of the rest, from the smallest id that each 50-byte string occurs in."""
    smallest = {}
    coded = [(passages.NO_ID if i is None else i, (t or "").encode()) for i, t, *_ in rows]
    for i, data in coded:
        for at in range(len(data) - 49):
            piece = data[at : at + 50]
            smallest[piece] = min(smallest.get(piece, i), i)
    out = []
    for (i, data), row in zip(coded, rows):
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 49):
            if smallest[data[at : at + 50]] < i:
                gone[at : at + 50] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0]) if len(data) else 0
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((row[0], len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(map(repr, out))


def test_removal_matches_brute_force(make_docs, odd_rows):
    rng = random.Random(9)
    shared = [prose(s, 60) for s in range(4)] + ["é" * 60, "ab " * 40, prose(50, 9)[:50], prose(51, 9)[:49]]
    rows = [r for r in odd_rows if r[1] is None or len(r[1]) < 20_000]
    for i in range(150):
        parts = [prose(1000 + 7 * i + k, rng.randrange(1, 40)) for k in range(3)]
        for _ in range(rng.randrange(3)):
            piece = rng.choice(shared)
            cut = rng.randrange(len(piece) // 2) if len(piece) > 60 else 0
            parts.insert(rng.randrange(4), piece[cut:])
        rows.append((100 + rng.randrange(10_000), "".join(parts), "en", "a"))
    rows += [(20_000 + i, rows[20 + i % 3][1], "en", "a") for i in range(30)]
    docs = make_docs(rows)
    assert sorted(repr(tuple(r)) for r in passages.passage_report(docs.repartition(5)).collect()) == brute(rows)

    left = passages.without_repeats(docs)
    assert left.columns == docs.columns and left.count() == len(rows)
    assert left.where("text is not null and n_chars != length(text)").count() == 0


def test_phrases_around_a_common_passage_are_spread(make_docs, monkeypatch):
    """Every text goes on differently after the passage, yet no task gets a phrase of each."""
    monkeypatch.setattr(passages, "CROWD", 50, raising=False)
    trace = passages.trace_phrases

    def few_per_trigger(batches):
        def watched():
            for batch in batches:
                assert batch[batch["phrase"].notna()]["trigger"].value_counts().max() <= 50
                yield batch

        return trace(watched())

    monkeypatch.setattr(passages, "trace_phrases", few_per_trigger)
    passage = prose(77, 20)
    rows = [(i, f"{prose(3000 + i, 12)} {passage} {prose(6000 + i, 12)}", "en", "a") for i in range(400)]
    docs = make_docs(rows).repartition(5)
    assert sorted(repr(tuple(r)) for r in passages.passage_report(docs).collect()) == brute(rows)


def test_many_rows_without_an_id_share_a_passage():
    """Strings are compared in pieces, and equal ids do not repeat each other."""
    phrase = prose(78, 20).encode()[:60]
    ids = [5, 5, *[passages.NO_ID] * 50_000]
    rows = pd.DataFrame({"trigger": 1, "id": ids, "key": range(len(ids)), "start": 0, "until": None, "phrase": phrase})
    spans = pd.concat(passages.trace_phrases(rows[at : at + 7_000] for at in range(0, len(rows), 7_000)))
    assert set(spans["key"]) == set(range(2, len(ids))) and set(spans["until"]) == {60}


def test_long_texts_are_hashed_in_chunks(make_docs, monkeypatch):
    data = passages.as_bytes(prose(3, 3000))
    whole = dict(zip(*passages.phrases(data)))
    monkeypatch.setattr(passages, "CHUNK", 700)
    starts, triggers = passages.phrases(data)
    assert whole.items() <= dict(zip(starts, triggers)).items() and starts[-1] == len(data) - 49


def test_empty_table(make_docs):
    assert passages.passage_report(make_docs([])).count() == 0
