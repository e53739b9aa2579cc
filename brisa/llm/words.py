"""Token ids of whole texts through their distinct words, for tokenizers that skip white space and case.

Such a tokenizer lower-cases a text, drops its white space and cuts each word into
runs of letters, single digits and runs of signs, which its model turns into tokens.
So the words of many texts are told apart in one column, and the model sees each part
of a plain Latin word once. Any other word passes through the whole tokenizer.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from brisa.llm.tokens import KNOWN_CHARACTERS, load_tokenizer

#: Bytes of text whose words are told apart together.
TEXT_AT_ONCE = 16_000_000
#: Words without marks that could join a letter, and without the sign that special tokens begin with.
PLAIN = re.compile("[!-;=-~À-ÖØ-öø-ÿ]*")
LETTERS = "a-zß-öø-ÿ"
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def skips_space(definition: str) -> bool:
    """Whether a tokenizer's JSON definition is of the kind served here."""
    rules = json.loads(definition)
    steps = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (rules["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["pattern"], steps[0]["behavior"], steps[0]["invert"]) == ({"Regex": PARTS}, "Removed", True)
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and all(token["content"].startswith("<") for token in rules["added_tokens"])
    )


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTable(dict):
    """The ids of each part of a plain word, computed by the tokenizer's model when first asked for."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = load_tokenizer(definition)
        self.model = self.tokenizer.model
        self.cut = re.compile(PARTS.replace(r"\p{L}", LETTERS).replace(r"\p{N}", "0-9")).findall
        letters = map(chr, range(ord("ß"), ord("ÿ") + 1))
        # The model knows a letter beyond ASCII by one sign for each of its bytes.
        self.signs = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        self.characters = 0

    def __missing__(self, part: str) -> bytes:
        self.characters += len(part)
        signs = part if part.isascii() else part.translate(self.signs)
        ids = self[part] = packed([token.id for token in self.model.tokenize(signs)])
        return ids

    def look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        found, others = [], []
        for word in words:
            if self.characters > KNOWN_CHARACTERS:
                self.clear()
                self.characters = 0
            if word.isascii() and word.isalpha():
                found.append(self[word.lower()])
            elif PLAIN.fullmatch(word):
                found.append(b"".join([self[part] for part in self.cut(word.lower())]))
            else:
                others.append(len(found))
                found.append(b"")
        coded = self.tokenizer.encode_batch_fast([words[at] for at in others], add_special_tokens=False)
        for at, encoding in zip(others, coded):
            found[at] = packed(encoding.ids)
        return found

    def text_ids(self, texts: pd.Series) -> Iterator[bytes]:
        """The ids of each text; none for a null text."""
        column = pc.fill_null(pa.array(texts, pa.large_string(), from_pandas=True), "")
        group = np.cumsum(pc.binary_length(column)) // TEXT_AT_ONCE
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(column)]):
            words = pc.ascii_split_whitespace(column[start:end])
            distinct = words.values.dictionary_encode()
            ids = pa.array(self.look_up(distinct.dictionary.to_pylist()), pa.large_binary()).take(distinct.indices)
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids))])[words.offsets]
            data = memoryview(ids.buffers()[2] or b"")
            for at, until in zip(ends.tolist(), ends[1:].tolist()):
                yield bytes(data[at:until])
