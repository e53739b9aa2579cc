"""Sharding keeps its law and packing round-trips, odd rows included."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from brisa.llm import packing, sharding, tokens
from made_up import prose


def test_shards_are_even_and_keep_copies_together(make_docs, odd_rows):
    rows = [r for r in odd_rows if r[1] is None or len(r[1]) < 20_000]
    rows += [(100 + i, prose(i % 1000, 20 + i % 50), "en", "a") for i in range(3000)]
    rows += [(5000 + i, "the same text everywhere", "en", "a") for i in range(600)]
    got = sharding.shard_documents(make_docs(rows)).collect()
    want = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows]
    assert sorted(repr((r.doc_id, r["size"], r.text_crc32)) for r in got) == sorted(map(repr, want))
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        if 100 <= (r.doc_id or 0) < 5000:
            homes[r.text_crc32].add(r.shard)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) < 0.1 * np.mean(list(sizes.values()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) == 1 for h in homes.values()) > 0.8 * len(homes)
    assert sharding.shard_documents(make_docs([])).count() == 0


def test_large_documents_do_not_part_copies(make_docs):
    """One text is far larger than a shard's share and two copies are half of it; a common text still fits in a shard."""
    rows = [(i, prose(i, 20 + i % 50), "en", "a") for i in range(2000)]
    rows += [(5000 + i, "everywhere", "en", "a") for i in range(1200)]
    rows += [(7000, "x" * 150_000, "en", "a"), (7001, "y" * 12_000, "en", "a"), (7002, "y" * 12_000, "en", "a")]
    got = sharding.shard_documents(make_docs(rows)).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, *_ in rows)
    home, sizes = {r.doc_id: r.shard for r in got}, defaultdict(int)
    for r in got:
        sizes[r.shard] += r["size"]
    assert len({home[5000 + i] for i in range(1200)}) == 1 and home[7001] == home[7002]
    assert sizes.pop(home[7000]) == 150_001
    assert len(sizes) == 15 and max(sizes.values()) - min(sizes.values()) < 0.1 * np.mean(list(sizes.values()))


@pytest.mark.parametrize("copies", [950, 1050])
def test_groups_of_any_size_stay_together(make_docs, copies):
    """Forty common texts fill the shards, so some are cut where a shard is full, but none is scattered."""
    rows = [(i, prose(i % 40, 30), "en", "a") for i in range(40 * copies)]
    homes, sizes = defaultdict(set), defaultdict(int)
    for r in sharding.shard_documents(make_docs(rows)).collect():
        homes[r.text_crc32].add(r.shard)
        sizes[r.shard] += r["size"]
    assert len(homes) == 40 and max(map(len, homes.values())) <= 5
    assert sum(len(h) == 1 for h in homes.values()) >= 24
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 16


def test_packed_pieces_hold_the_documents_tokens(make_docs, odd_rows):
    path = tokens.default_tokenizer("word_bpe_49k.json")
    rows = [r for r in odd_rows if r[0] not in (None, 8)] + [(100 + i, prose(i, 30 + i), "en", "a") for i in range(300)]
    got = packing.pack_documents(make_docs(rows), path, with_ids=True).collect()
    whole, places = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: r.piece):
        assert r.start == len(whole[r.doc_id]) and r.length == len(r.ids) <= 2048
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        whole[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert whole == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows}
    for held in places.values():
        ends = np.cumsum([0] + [length for _, length in sorted(held)])
        assert [at for at, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(places) <= 1.03 * sum(map(len, whole.values())) / 2048 + 1
    assert packing.pack_documents(make_docs([]), path).count() == 0
