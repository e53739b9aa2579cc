"""Removing passages that repeat from earlier documents, by prefix-free parsing.

A rolling hash picks a trigger in every string of 50 bytes, the same in equal
strings. Neighbouring strings with one trigger make up a phrase, and a text is
the sequence of its phrases. Phrases whose trigger only one text has cannot repeat
and are left out at once; the distinct ones of the others form the dictionary, in
which equal strings are brought together and traced to the smallest id. What holds
for a phrase is then carried back to every place it stands at. Around a passage that
very many texts share, each has a phrase of its own with the same trigger; those
phrases are taken apart and each string is brought together with its equals alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.common import stored

MATCH = 50  # bytes of a string that counts as repeated
TRIGGER = 18  # bytes hashed for a trigger
TEXT_MARK = (1 << 40) - 1  # part of a text's hash that tells texts with one trigger apart
CROWD = 20_000  # phrases of one trigger that a task may compare; with more, strings are dealt out one by one
CHUNK = 1 << 20  # bytes hashed at a time, so that long texts stay within memory
NO_ID = (1 << 63) - 1  # documents without an id come last

BASE = np.array([0x9E3779B97F4A7C15], np.uint64)  # an array, as its powers are meant to wrap around
BYTE_VALUES = np.random.default_rng(50).integers(0, 2**64, 256, dtype=np.uint64)


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of every run of ``size`` bytes along the last axis, built from runs of doubling length."""
    run, length, power = BYTE_VALUES[data], 1, BASE
    out, done = None, 0
    while True:
        if size & length:
            if out is None:
                out = run
            else:
                width = run.shape[-1] - done
                out = out[..., :width] * power + run[..., done:]
            done += length
        if 2 * length > size:
            break
        run = run[..., :-length] * power + run[..., length:]
        length, power = 2 * length, power * power
    out = out[..., : data.shape[-1] - size + 1]
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def phrases(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a text's phrases start, with an end mark, and their triggers.

    The trigger of a 50-byte string is the least hash in it. A phrase holds the
    strings from its start up to before the next one's.
    """
    starts, triggers = [], []
    last = len(data) - MATCH + 1
    for start in range(0, last, CHUNK):
        least = sliding_minimum(rolling_hashes(data[start : start + CHUNK + MATCH - 1], TRIGGER), MATCH - TRIGGER + 1)
        new = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        starts.append(new + start)
        triggers.append(least[new].view(np.int64))
    if not starts:
        return np.zeros(1, np.int64), np.zeros(0, np.int64)
    return np.concatenate([*starts, [last]]), np.concatenate(triggers)


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def list_triggers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's distinct triggers, ready to be counted by ``part``.

    Two texts of a batch are enough to show that a trigger is shared. Any
    further ones are marked by their ``trigger`` column and spread over all parts,
    so a trigger that very many documents hold is not dealt to one task. The first
    text also carries the number of ``phrases`` that the batch has for the trigger.
    """
    for batch in batches:
        found, counts = zip(*(np.unique(phrases(as_bytes(text))[1], return_counts=True) for text in batch["text"]))
        rows = pd.DataFrame({"part": np.concatenate(found), "mark": np.repeat(batch["mark"].to_numpy(), [*map(len, found)])})
        rows["phrases"] = np.concatenate(counts)
        rows = rows.sort_values(["part", "mark"], ignore_index=True).drop_duplicates(["part", "mark"], ignore_index=True)
        first = np.flatnonzero(np.diff(rows["part"], prepend=~rows["part"].iloc[:1]))
        total = np.zeros(len(rows), np.int64)
        total[first] = np.add.reduceat(rows["phrases"].to_numpy(), first)
        rows["phrases"] = total
        known = rows["part"] == rows["part"].shift(2)
        rows["trigger"] = rows["part"].astype("Int64").where(known)
        rows["part"] = np.where(known, rows["part"] ^ rows["mark"], rows["part"])
        yield rows[["part", "mark", "trigger", "phrases"]]


def cut_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct phrases with shared triggers, each with the smallest id of the batch that has it.

    The other documents of the batch repeat that phrase, so their spans are known
    already; these have an ``until`` and no phrase. Phrases of ``crowded`` triggers are
    taken apart into their strings.
    """
    for batch in batches:
        parts, crowded = [], [np.asarray(c, np.int64) for c in batch["crowded"] if c is not None]
        crowded = np.unique(np.concatenate([np.zeros(0, np.int64), *crowded]))
        for doc_id, key, text, shared in zip(batch["id"], batch["key"], batch["text"], batch["shared"]):
            data = as_bytes(text)
            starts, found = phrases(data)
            own = np.flatnonzero(np.isin(found, np.asarray(shared, np.int64)))
            raw, begin, end = data.tobytes(), starts[own], starts[own + 1] + MATCH - 1
            cut = [raw[a:b] for a, b in zip(begin.tolist(), end.tolist())]
            parts.append(pd.DataFrame({"trigger": found[own], "id": doc_id, "key": key, "start": begin, "phrase": cut}))
        rows = pd.concat(parts, ignore_index=True)
        if rows.empty:
            continue
        repeats = rows["id"] > rows.groupby(["trigger", "phrase"], sort=False)["id"].transform("min")
        if len(crowded):
            apart = ~repeats & np.isin(rows["trigger"], crowded)
            many = rows[apart]
            for _, some in many.groupby(many["trigger"] % (len(many) // CROWD + 1)):  # bounds memory
                yield from single_strings(some)
            rows, repeats = rows[~apart].copy(), repeats[~apart]
        rows["until"] = (rows["start"] + rows["phrase"].str.len()).astype("Int64").where(repeats)
        rows["phrase"] = rows["phrase"].where(~repeats, None)
        rows["trigger"] = np.where(repeats, rows["key"] ^ rows["start"], rows["trigger"])  # any even spread does for known spans
        yield rows[["trigger", "id", "key", "start", "until", "phrase"]]


def strings(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, offset and hash of each 50-byte string of phrases sorted by id, and whether a smaller id has it too."""
    sizes = rows["phrase"].str.len().to_numpy(np.int64)
    counts = sizes - MATCH + 1
    row = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    joined = np.frombuffer(b"".join(rows["phrase"]), np.uint8)
    hashes = rolling_hashes(joined, MATCH)[np.repeat(np.cumsum(sizes) - sizes, counts) + offset]
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    ids = rows["id"].to_numpy()[row]
    return row, offset, hashes, ids > ids[first[group]]


def repeated_spans(rows: pd.DataFrame) -> pd.DataFrame:
    """For all phrases of some triggers, the spans that 50-byte strings of smaller ids cover."""
    rows = rows.sort_values("id", kind="stable")
    row, offset, _, repeated = strings(rows)
    found = np.flatnonzero(repeated)
    if not len(found):
        return pd.DataFrame({"key": [], "start": [], "until": []}, dtype="int64")
    begins = np.concatenate([[True], (np.diff(found) > 1) | (np.diff(row[found]) > 0)])
    ends = np.roll(begins, -1)
    start = rows["start"].to_numpy()[row[found]] + offset[found]
    return pd.DataFrame({"key": rows["key"].to_numpy()[row[found]][begins], "start": start[begins], "until": start[ends] + MATCH})


def single_strings(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Phrases taken apart: what repeats among them as known spans, any other string as a phrase dealt by its own hash."""
    columns = ["trigger", "id", "key", "start", "until", "phrase"]
    known = repeated_spans(rows)
    yield known.assign(trigger=known["key"] ^ known["start"], id=0, phrase=None)[columns]
    rows = rows.sort_values("id", kind="stable")
    row, offset, hashes, repeated = strings(rows)
    row, offset, hashes = row[~repeated], offset[~repeated], hashes[~repeated]
    texts = rows["phrase"].to_numpy()
    for at in range(0, len(row), 10 * CROWD):
        some = slice(at, at + 10 * CROWD)
        left = rows.iloc[row[some]][["id", "key", "start"]].reset_index(drop=True)
        left["start"] += offset[some]
        cut = [texts[r][o : o + MATCH] for r, o in zip(row[some].tolist(), offset[some].tolist())]
        yield left.assign(trigger=hashes[some].view(np.int64), until=pd.array([pd.NA] * len(left), "Int64"), phrase=cut)[columns]


def trace_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated spans from rows sorted by trigger and id, holding no more than a batch and one trigger's distinct phrases."""
    waiting = []
    for batch in batches:
        known = batch["phrase"].isna()
        yield batch.loc[known, ["key", "start", "until"]]
        batch = batch[~known]
        if batch.empty:
            continue
        unfinished = batch["trigger"] == batch["trigger"].iloc[-1]
        if not unfinished.all():
            yield repeated_spans(pd.concat([*waiting, batch[~unfinished]]))
            waiting = []
        elif waiting and waiting[-1]["trigger"].iloc[-1] != batch["trigger"].iloc[-1]:
            yield repeated_spans(pd.concat(waiting))
            waiting = []
        waiting.append(batch[unfinished])
        if sum(map(len, waiting)) > CROWD:
            # Later rows have no smaller ids, so the first of equal phrases is all they need.
            rows = pd.concat(waiting)
            yield repeated_spans(rows)
            waiting = [rows.drop_duplicates("phrase")]
    if waiting:
        yield repeated_spans(pd.concat(waiting))


def repeated_passages(texts: DataFrame) -> DataFrame:
    """What repeats, for each distinct text that holds a repeated string or has copies.

    ``texts`` has ``id``, ``text`` and ``key``, a hash of the text. Returns ``key``;
    ``first``, the smallest id if there are copies; and ``spans`` of the first copy
    that smaller ids hold too, as a flat array of starts and ends in bytes.
    """
    long_enough = texts.where(F.octet_length("text") >= MATCH)
    mark = F.col("key").bitwiseAND(F.lit(TEXT_MARK)).alias("mark")
    known = long_enough.groupBy("key").agg(F.min("id").alias("smallest"), F.count("*").alias("copies"))
    known = stored(known, "texts")

    listed = long_enough.select(mark, "text").mapInPandas(list_triggers, "part long, mark long, trigger long, phrases long")
    together = Window.partitionBy("part")
    counted = listed.withColumn("texts", F.min("mark").over(together) != F.max("mark").over(together))
    counted = counted.withColumn("crowded", F.sum("phrases").over(together) > CROWD).where("texts or trigger is not null")
    crowd = F.when(F.col("crowded") & F.col("trigger").isNull(), F.col("part"))
    shared = counted.groupBy("mark").agg(F.collect_set(F.coalesce("trigger", "part")).alias("shared"), F.collect_set(crowd).alias("crowds"))
    shared = stored(known.select("key", "smallest", mark).join(shared, "mark").drop("mark"), "shared")

    # Only some of a crowded trigger's texts know that it is; the others have to learn it.
    crowds = stored(shared.select(F.explode("crowds").alias("trigger")).distinct(), "crowds")
    crowded = shared.select("key", F.explode("shared").alias("trigger")).join(crowds, "trigger")
    crowded = crowded.groupBy("key").agg(F.collect_list("trigger").alias("crowded"))
    shared = shared.drop("crowds").join(crowded, "key", "left")

    # No id is below its text's smallest. As an inequality this stays out of the join's keys, so that the
    # shuffle of the texts by key serves this join and the caller's.
    held = texts.join(shared, "key").where("id <= smallest").select("id", "key", "text", "shared", "crowded")
    cut = held.mapInPandas(cut_phrases, "trigger long, id long, key long, start long, until long, phrase binary")
    traced = cut.repartition("trigger").sortWithinPartitions("trigger", "id").mapInPandas(trace_phrases, "key long, start long, until long")
    spans = traced.groupBy("key").agg(F.flatten(F.collect_list(F.array("start", "until"))).alias("spans"))
    first = known.where("copies > 1").select("key", F.col("smallest").alias("first"))
    return spans.join(first, "key", "full")


def with_repeats(texts: DataFrame) -> DataFrame:
    """``texts`` with the repeated ``spans`` of each, and whether it is a ``copy`` of a smaller id's text.

    The texts are shuffled once: both joins with them read the same exchange.
    """
    joined = texts.join(repeated_passages(texts), "key", "left")
    return joined.withColumn("copy", F.coalesce(F.col("id") > F.col("first"), F.lit(False)))


def keyed_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """``id``, ``key`` and ``text`` of each row, without nulls."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"), *more)


def cut_out(text: str, spans: np.ndarray | None, copy: bool) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed and the number of removed runs."""
    data = text.encode("utf-8", "surrogatepass")
    if copy:
        return b"", len(data), 1
    if spans is None:
        return data, 0, 0
    kept, reach, runs = [], 0, 0
    for start, until in sorted(np.asarray(spans).reshape(-1, 2).tolist()):
        if start > reach or not runs:
            kept.append(data[reach:start])
            runs += 1
        reach = max(reach, until)
    left = b"".join(kept) + data[reach:]
    return left, len(data) - len(left), runs


def passage_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of each document.

    Every byte goes that a 50-byte string covers which also starts in a document
    with a smaller id. A null text counts as empty, rows without an id come after all
    others, and rows that share an id do not repeat each other.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def report(text: pd.Series, spans: pd.Series, copy: pd.Series) -> pd.DataFrame:
        cut = (cut_out(*row) for row in zip(text, spans, copy))
        found = [(len(left) + gone, gone, runs, hashlib.sha256(left).hexdigest()) for left, gone, runs in cut]
        return pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    doc_id = F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id")
    reported = with_repeats(keyed_texts(docs)).select(doc_id, report.asNondeterministic()("text", "spans", "copy").alias("r"))
    return reported.select("doc_id", "r.*")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_chars``, if there, brought up to date.

    Every row stays, even if nothing is left of its text. A character of which only
    some bytes repeat goes as a whole.
    """

    @F.pandas_udf("string")
    def left_over(text: pd.Series, spans: pd.Series, copy: pd.Series) -> pd.Series:
        return pd.Series([cut_out(*row)[0].decode("utf-8", "ignore") for row in zip(text, spans, copy)], dtype=object)

    others = F.struct(*(F.col(name) for name in docs.columns if name != "text"), F.col("text").isNull().alias("_no_text"))
    marked = with_repeats(keyed_texts(docs, others.alias("row")))
    changed = F.col("copy") | F.col("spans").isNotNull()
    text = F.when(changed, left_over.asNondeterministic()("text", "spans", "copy")).when(~F.col("row._no_text"), F.col("text"))
    cut = marked.select("row", changed.alias("changed"), text.alias("text"))
    columns = {name: F.col(f"row.`{name}`") for name in docs.columns if name != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("changed"), F.length("text")).otherwise(columns["n_chars"])
    return cut.select(*(columns[name].cast(kind).alias(name) for name, kind in docs.dtypes))
