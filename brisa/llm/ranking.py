"""Ranked lexical search of all documents for a set of items, by branch and bound over document trees.

Only terms of the items matter, so each document is reduced to the frequencies of
those. Every task arranges its documents in prefix trees of their terms, most
frequent terms first, so that documents with the same common terms share a path.
A subtree's greatest term frequencies and its shortest document bound the score of
every document below it. For each item a depth-first search skips the subtrees
that can't reach the documents found so far.

All scores are whole numbers, so results don't depend on the order of additions.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.common import stored

TOP = 20
#: Items that are searched together; larger sets are searched in blocks, which bounds what tasks are sent.
ITEMS_AT_ONCE = 500
#: Documents of one tree, and of a leaf that is not split any further.
TREE_DOCUMENTS = 1024
LEAF_DOCUMENTS = 16

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in turn: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_vectors(text: Column, vocabulary: dict[bytes, int]) -> Column:
    """Number of terms of each text, and the frequencies of those in ``vocabulary``."""

    @F.pandas_udf("n long, terms array<int>, times array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = terms(text)
            known = [(vocabulary[t], n) for t, n in Counter(found).items() if t in vocabulary]
            rows.append((len(found), [t for t, _ in known], [n for _, n in known]))
        return pd.DataFrame(rows, columns=["n", "terms", "times"])

    return count(text)


def gains(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds per unit of weight, given its frequency and its document's length measure."""
    return (1_000_000_000 * times) // (1000 * times + 12 * length)


class DocumentTree:
    """A prefix tree over documents sorted by their terms; every node is a range of them."""

    def __init__(self, paths: list[tuple[int, ...]]) -> None:
        self.order = sorted(range(len(paths)), key=paths.__getitem__)
        self.ranges: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        rows = [paths[k] for k in self.order]
        self._grow(rows)

    def _grow(self, rows: list[tuple[int, ...]]) -> None:
        waiting = [(0, len(rows), 0, -1)]
        while waiting:
            start, end, depth, parent = waiting.pop()
            node = len(self.ranges)
            self.ranges.append((start, end))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if end - start <= LEAF_DOCUMENTS:
                continue
            first, last = rows[start], rows[end - 1]  # sorted, so they share what all rows share
            while depth < min(len(first), len(last)) and first[depth] == last[depth]:
                depth += 1
            if depth == len(last):  # all rows are equal
                waiting += [(at, min(end, at + LEAF_DOCUMENTS), depth, node) for at in range(start, end, LEAF_DOCUMENTS)]
                continue
            at = start
            for k in range(start + 1, end + 1):
                if k == end or rows[k][depth : depth + 1] != rows[at][depth : depth + 1]:
                    waiting.append((at, k, depth, node))
                    at = k


class Search:
    """The best documents for each item among those a task has seen."""

    def __init__(self, items: list[dict[int, int]], rank: np.ndarray, documents: int, all_terms: int, top: int) -> None:
        self.items = [(np.fromiter(i, np.int64, len(i)), np.fromiter(i.values(), np.int64, len(i))) for i in items]
        self.rank, self.documents, self.all_terms, self.top = rank, documents, all_terms, top
        self.best: list[list[tuple[int, bool, int]]] = [[] for _ in items]

    def add(self, batch: pd.DataFrame) -> None:
        """Search one tree of documents for every item."""
        paths = [tuple(sorted(self.rank[t].tolist())) for t in batch["terms"]]
        tree = DocumentTree(paths)
        rows = batch.iloc[tree.order]
        times = np.zeros((len(rows), len(self.rank)), np.int64)
        for at, (which, n) in enumerate(zip(rows["terms"], rows["times"])):
            times[at, which] = n
        length = 75 + (25 * rows["n"].to_numpy(np.int64) * self.documents) // self.all_terms
        most = np.stack([times[a:b].max(axis=0) for a, b in tree.ranges])
        least = np.array([length[a:b].min() for a, b in tree.ranges])
        ceilings, gained = gains(most, least[:, None]), gains(times, length[:, None])
        ids = [(pd.notna(i), -int(i) if pd.notna(i) else 0) for i in rows["doc_id"]]
        for best, (which, weights) in zip(self.best, self.items):
            self._descend(best, tree, ceilings[:, which] @ weights, gained[:, which], weights, ids)

    def _descend(self, best: list, tree: DocumentTree, bounds: np.ndarray, gained: np.ndarray, weights: np.ndarray, ids: list) -> None:
        """Depth first, most promising subtree first; a subtree that can at most tie is still searched."""
        stack = [0]
        while stack:
            node = stack.pop()
            needed = best[0][0] if len(best) == self.top else 1
            if bounds[node] < needed:
                continue
            if tree.children[node]:
                stack.extend(sorted(tree.children[node], key=bounds.__getitem__))
                continue
            start, end = tree.ranges[node]
            scores = gained[start:end] @ weights
            for k in np.flatnonzero(scores >= needed):
                found = (int(scores[k]), *ids[start + k])
                if len(best) < self.top:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)

    def results(self) -> pd.DataFrame:
        rows = [(item, -i if known else None, score) for item, best in enumerate(self.best) for score, known, i in best]
        found = pd.DataFrame(rows, columns=["item", "doc_id", "score"])
        return found.assign(doc_id=found["doc_id"].astype("Int64"))


def _search_block(docs: DataFrame, items: list, top: int) -> DataFrame:
    """``item`` (its place in ``items``), ``rank``, ``doc_id`` and ``score`` of each item's best documents."""
    wanted = [Counter(terms(item["text"])) for item in items]
    vocabulary = {term: k for k, term in enumerate(sorted(set().union(*wanted)))}
    vectors = docs.select("doc_id", term_vectors(F.col("text"), vocabulary).alias("_v")).select("doc_id", "_v.*")
    vectors = stored(vectors, "term-vectors")
    documents, all_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    found_in = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found_in[row["term"]] = row["count"]
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in found_in]
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(-found_in, kind="stable")] = np.arange(len(vocabulary))
    weighted = [{vocabulary[t]: n * weight[vocabulary[t]] for t, n in item.items()} for item in wanted]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Search(weighted, rank, documents, all_terms, top)
        for batch in batches:
            for at in range(0, len(batch), TREE_DOCUMENTS):
                found.add(batch.iloc[at : at + TREE_DOCUMENTS])
        yield found.results()

    best = vectors.where(F.size("terms") > 0).mapInPandas(search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best documents for each item.

    A document scores by the item's terms it holds, rare ones more, repeated ones
    with falling returns, long documents less. Equal scores are ordered by id, those
    without an id last. Documents without a common term are no result. Null, empty
    and very long texts are allowed on both sides. Repeated rows of documents are
    ranked one by one, repeated rows of items once; an ``item_id`` with several texts
    gets a ranking for each.
    """
    spark = docs.sparkSession
    named = items.select("item_id", "text").where("text is not null").distinct()
    blocks = max(1, -(-named.count() // ITEMS_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    result = None
    for number in range(blocks):
        part = named.where(block == number).collect()
        names = spark.createDataFrame([(k, row["item_id"]) for k, row in enumerate(part)], "item int, item_id long")
        found = _search_block(docs, part, top).join(names, "item").select("item_id", "rank", "doc_id", "score")
        result = found if result is None else result.union(found)
    return result
