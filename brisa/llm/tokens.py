"""Tokenizing whole texts through the distinct pieces they are made of.

The tokenizers served here never join a character with white space that follows
it, so the tokens of a text are the tokens of its pieces in turn, a piece being
a word with the white space before it. Natural text repeats its pieces: each
distinct piece is tokenized once in a worker, and its result is joined to the
pieces of every document.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterable
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Unicode's White_Space characters, as a regular expression's character class.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(rf"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+\Z")
#: Characters of the pieces that a worker remembers between texts, so that its memory stays bounded
#: where pieces are long as well, as in text without spaces.
KNOWN_CHARACTERS = 2_000_000
TOKEN_LIMIT = 1024


def default_tokenizer(name: str) -> str:
    """Path of tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """A tokenizer's JSON definition, which is sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str) -> Any:
    """The tokenizer of a JSON definition, neither truncating nor padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceTable:
    """What a tokenizer makes of each piece: ``result`` of its encoding, computed once."""

    def __init__(self, definition: str, result: Callable[[Any], Any]) -> None:
        self.tokenizer = load_tokenizer(definition)
        self.result = result
        self.known: dict[str, Any] = {}
        self.characters = 0

    def look_up(self, pieces: Iterable[str]) -> dict[str, Any]:
        """The table, holding at least ``pieces``."""
        if self.characters > KNOWN_CHARACTERS:
            self.known.clear()
            self.characters = 0
        fresh = list({piece for piece in pieces if piece not in self.known})
        for at in range(0, len(fresh), 10_000):
            part = fresh[at : at + 10_000]
            coded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)  # without places in the text
            self.known.update(zip(part, map(self.result, coded)))
        self.characters += sum(map(len, fresh))
        return self.known


_tables: dict[tuple[int, str], PieceTable] = {}


def piece_table(definition: str, result: Callable[[Any], Any]) -> PieceTable:
    """This worker process's table for a tokenizer, kept from task to task."""
    key = (hash(definition), result.__name__)
    if key not in _tables:
        _tables[key] = PieceTable(definition, result)
    return _tables[key]


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text (long); none for a null or empty text."""
    definition = read_definition(tokenizer_path)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        table = piece_table(definition, len)
        totals = []
        for text in texts:
            frequencies = Counter(PIECE.findall(text or ""))
            tokens = table.look_up(frequencies)
            totals.append(sum(n * tokens[piece] for piece, n in frequencies.items()))
        return pd.Series(totals, dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, bytes and tokens of each document, and whether it exceeds ``limit`` tokens.

    Special strings inside a text become their special token, as the tokenizer
    does by default; nothing is added, cut off or padded. A null text counts as empty.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", size, token_count(F.col("text"), tokenizer_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
