"""Per-document operators against plain Python readings of their rules."""

from __future__ import annotations

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brisa.llm import quality, tokens
from made_up import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_quality(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    dup = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), failed


def test_quality_measures_match_a_plain_reading(make_docs, odd_rows):
    rows = [r for r in odd_rows if r[1] is None or len(r[1]) < 20_000]
    got = quality.judge_quality(make_docs(rows)).collect()
    assert sorted(map(repr, (tuple(r)[:7] for r in got))) == sorted(repr((i, *brute_quality(t))) for i, t, *_ in rows)
    assert all(not r.kept for r in got if r.base_failed)


def test_cascade_keeps_prose_and_rejects_junk(make_docs):
    clean = [(i, prose(i, 200).capitalize() + ".", "en", "a") for i in range(5)]
    junk = [
        (10, " ".join(w + "$$$" for w in prose(10, 200).split()), "en", "a"),
        (11, prose(11, 200).upper(), "en", "a"),
        (12, " | ".join(prose(12, 200).split()), "en", "a"),
        (13, "short", "en", "a"),
    ]
    kept = quality.keep_good(make_docs(clean + junk))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4]
    assert kept.columns == make_docs(clean).columns


def test_empty_table(make_docs):
    assert quality.judge_quality(make_docs([])).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_match_whole_text_tokenizing(make_docs, odd_rows, tokenizer):
    special = [(20, "a <|endoftext|> b<|endoftext|>\n\n  c  ", "en", "a"), (21, "it's  'll 　　 x\x1c\x1cy  \n z\r\n", "en", "a")]
    rows = odd_rows + special
    got = tokens.count_tokens(make_docs(rows), tokens.default_tokenizer("byte_bpe_50k.json")).collect()
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows]
    assert sorted(repr((r.doc_id, r.n_bytes, r.n_tokens)) for r in got) == sorted(map(repr, want))
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab'sT1.-! \n\t\r\x0b\x1c\x85\xa0 　é́中\U0001f600")), max_size=30))
def test_pieces_tokenize_like_whole_texts(text):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        definition = tokens.read_definition(tokens.default_tokenizer(name))
        table = tokens.piece_table(definition, token_ids)
        pieces = tokens.PIECE.findall(text)
        known = table.look_up(pieces)
        whole = table.tokenizer.encode(text, add_special_tokens=False).ids
        assert [i for piece in pieces for i in known[piece]] == whole


def token_ids(encoding):
    return encoding.ids


def test_word_length_counts_characters():
    assert not quality.long_words(quality.Page("天" * 30 + " " + "气" * 20))
    assert quality.long_words(quality.Page("x" * 50 + " " + "y" * 40))
