"""Packing documents into token sequences by length patterns.

How documents fit together depends only on their lengths, and a piece has at
most as many lengths as a sequence has tokens. So the plan is made on the
histogram: patterns of a few lengths that fill a sequence are enumerated,
non-negative least squares fits how often each is used, the counts are rounded,
and what is left over is packed best-fit. Every piece then finds its place by its
number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.llm.common import running_total, stored
from brisa.llm.tokens import PIECE, PieceTable, piece_table, read_definition
from brisa.llm.words import WordTable, packed, skips_space

SEQUENCE_TOKENS = 2048
END_ID = 0
TEXTS_AT_ONCE = 100
PATTERNS_PER_LENGTH = 4
FIT_SWEEPS = 60

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def id_bytes(encoding) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return packed(encoding.ids)


def piece_ids(texts: pd.Series, table: PieceTable) -> Iterator[bytes]:
    """The ids of each text; the new pieces of many texts are tokenized together."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        split = [PIECE.findall(text or "") for text in texts.iloc[at : at + TEXTS_AT_ONCE]]
        known = table.look_up(set().union(*split))
        for pieces in split:
            yield b"".join(map(known.__getitem__, pieces))


@lru_cache(maxsize=2)
def text_tokenizer(definition: str) -> Callable[[pd.Series], Iterator[bytes]]:
    """What gives the ids of each text; a worker process keeps it from task to task."""
    if skips_space(definition):
        return WordTable(definition).text_ids
    return partial(piece_ids, table=piece_table(definition, id_bytes))


def cut_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``size`` tokens: each document's ids and an end id, cut only if longer.

    A null text counts as empty and gives a piece of just the end id. ``with_ids``
    adds the ids themselves, as an array.
    """
    definition = read_definition(tokenizer_path)
    names = [part.split()[0] for part in PIECES.split(", ")] + ["ids"] * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text_ids = text_tokenizer(definition)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], text_ids(batch["text"])):
                ids += END_ID.to_bytes(4, "little")
                for number, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    row = (doc_id, number, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<u4").astype(np.int32)) if with_ids else row)
            frame = pd.DataFrame(rows, columns=names)
            yield frame.assign(doc_id=frame["doc_id"].astype("Int64"))

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES + ", ids array<int>" * with_ids)


def length_patterns(lengths: np.ndarray, size: int) -> list[tuple[int, ...]]:
    """Patterns of one to four lengths that fill a sequence as far as the present lengths allow.

    Each length is combined with companions spread over the histogram, and the
    last place takes the longest length that still fits.
    """
    found = set()
    for first in lengths[::-1]:
        room = size - first
        fits = lengths[: np.searchsorted(lengths, room, "right")]
        if not len(fits):
            found.add((int(first),))
            continue
        found.add((int(first), int(fits[-1])))
        for k in range(1, PATTERNS_PER_LENGTH):
            second = fits[len(fits) * k // (PATTERNS_PER_LENGTH + 1)]
            pattern, left = [int(first), int(second)], room - second
            while len(pattern) < 4 and (at := np.searchsorted(lengths, left, "right")):
                last = lengths[at - 1] if len(pattern) == 3 or k % 2 else lengths[at // 2]
                pattern.append(int(last))
                left -= last
            found.add(tuple(sorted(pattern, reverse=True)))
    return sorted(found, key=lambda p: (size - sum(p), p))


def fit_repeats(patterns: list[tuple[int, ...]], histogram: np.ndarray, sweeps: int = FIT_SWEEPS) -> np.ndarray:
    """Non-negative repeat counts whose sum of patterns comes nearest to the histogram in least squares.

    Coordinate descent: each pattern's count in turn takes its best value given the others.
    """
    uses = [np.unique(p, return_counts=True) for p in patterns]
    repeats, left = np.zeros(len(patterns)), histogram.astype(float).copy()
    for _ in range(sweeps):
        for k, (lengths, times) in enumerate(uses):
            step = max(-repeats[k], float(left[lengths] @ times) / float(times @ times))
            if step:
                repeats[k] += step
                left[lengths] -= step * times
    return repeats


def packing_plan(histogram: np.ndarray, size: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Which sequences take the pieces of each length.

    Each row sends the pieces numbered ``first`` up to before ``until`` of one
    ``length`` to sequences ``sequence``, ``sequence + 1``, ... at one ``offset``.
    """
    left = histogram.astype(np.int64).copy()
    used = np.zeros_like(left)
    rows, sequences = [], 0

    def use(pattern: list[int], wanted: int) -> None:
        nonlocal sequences
        lengths, times = np.unique(pattern, return_counts=True)
        repeats = min(wanted, int((left[lengths] // times).min()))
        if repeats <= 0:
            return
        offset = 0
        for length in pattern:
            rows.append((length, used[length], used[length] + repeats, sequences, offset))
            used[length] += repeats
            left[length] -= repeats
            offset += length
        sequences += repeats

    lengths = np.flatnonzero(left)
    patterns = length_patterns(lengths, size)
    for pattern, repeats in zip(patterns, fit_repeats(patterns, left)):
        use(list(pattern), round(repeats))
    # Best fit for the rest: the longest piece left, then again and again the longest that still fits.
    while len(lengths := np.flatnonzero(left)):
        pattern, room, spare = [], size, left.copy()
        while len(fits := lengths[: np.searchsorted(lengths, room, "right")]):
            fits = fits[spare[fits] > 0]
            if not len(fits):
                break
            pattern.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            room -= fits[-1]
        use(pattern, sequences + int(left.sum()))
    return pd.DataFrame(rows, columns=["length", "first", "until", "sequence", "offset"])


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The pieces of ``cut_documents`` with their ``sequence_id`` and ``offset``.

    Only the histogram of lengths, at most ``size`` counts, comes to the driver;
    the plan it returns is as bounded.
    """
    pieces = stored(cut_documents(docs, tokenizer_path, size, with_ids), "pieces")
    histogram = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    plan = packing_plan(histogram, size)

    keyed = pieces.withColumn("_order", F.xxhash64("doc_id", "piece", "ids_crc32")).withColumn("_one", F.lit(1))
    numbered = running_total(keyed, ["length"], "_order", "_one", "_number", int(histogram.sum()))
    by_length = {length: part.sort_values("first") for length, part in plan.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for value, at in length.groupby(length).indices.items():
            rows = by_length[value]
            n = number.to_numpy()[at]
            row = np.searchsorted(rows["first"].to_numpy(), n, "right") - 1
            out[at, 0] = rows["sequence"].to_numpy()[row] + n - rows["first"].to_numpy()[row]
            out[at, 1] = rows["offset"].to_numpy()[row]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = numbered.withColumn("_place", place("length", "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
