"""Texts tokenized by their distinct words, against the tokenizer on whole texts. All texts are made up for the test."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from brisa.llm import tokens, words

DEFINITION = tokens.read_definition(tokens.default_tokenizer("word_bpe_49k.json"))
SIGNS = [*"abAKZßÉöÿ×µİΣς'sT19½-.<>! \n\t\r\x0b\x1c\x85\xa0　́̌中\U0001f600", "<|endoftext|>", "<|ENDOFTEXT|>", "'LL"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.none() | st.lists(st.sampled_from(SIGNS), max_size=25).map("".join), min_size=1, max_size=20))
def test_words_tokenize_like_whole_texts(texts):
    table = words.WordTable(DEFINITION)
    whole = [words.packed(table.tokenizer.encode(text or "", add_special_tokens=False).ids) for text in texts]
    assert list(table.text_ids(pd.Series(texts, dtype=object))) == whole


def test_each_part_of_a_plain_word_meets_the_model_once():
    table, seen = words.WordTable(DEFINITION), []
    model = table.model

    class Watched:
        def tokenize(self, part):
            seen.append(part)
            return model.tokenize(part)

    table.model = Watched()
    list(table.text_ids(pd.Series(["Wind, wind\nWIND!", "(wind) wind."])))
    assert sorted(seen) == sorted({"wind", ",", "!", "(", ")", "."})


def test_only_tokenizers_that_skip_space_are_served():
    assert words.skips_space(DEFINITION)
    assert not words.skips_space(tokens.read_definition(tokens.default_tokenizer("byte_bpe_50k.json")))
