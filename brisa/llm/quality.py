"""Quality rules for documents, run as a short-circuit cascade.

Every document gets the same base measures. A document that fails the base rule
is rejected; the others pass through the cascade, which stops at the first rule
that rejects. The rules' order is chosen from a sample: the rule that rejects
most per second comes first. The verdict does not depend on the order.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.llm.common import SPACE_CHARS

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words inside repeated three-word windows
SAMPLE_ROWS = 2_000

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


@dataclass
class Page:
    """One text and what the rules look at, each computed when first asked for."""

    text: str
    words: list[bytes] = field(init=False)

    def __post_init__(self) -> None:
        # bytes.split() cuts at ASCII white space only, which is what a word boundary is here.
        self.words = self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACE_CHARS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACE_CHARS)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        return repeated_words(self.words)

    @cached_property
    def letters(self) -> int:
        return sum(map(str.isalpha, self.text))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more, its first copy included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, covered, reach = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(i, reach)
            reach = i + 3
    return covered


def symbol_heavy(page: Page) -> bool:
    """More than one symbol in four words: markup, tables or noise."""
    return 4 * page.n_symbols > len(page.words)


def repeated_lines(page: Page) -> bool:
    """More than half of the lines repeat an earlier one."""
    return 2 * page.n_dup_lines > len(page.lines)


def shouting(page: Page) -> bool:
    """More than 30 % of the letters are capitals."""
    capitals = sum(map(str.isupper, page.text))
    return 10 * capitals > 3 * page.letters


def long_words(page: Page) -> bool:
    """Words of over 40 characters on average: encoded data rather than prose."""
    return page.word_chars > 40 * len(page.words)


def few_letters(page: Page) -> bool:
    """Letters make up less than half of the text."""
    return 2 * page.letters < len(page.text)


RULES: dict[str, Callable[[Page], bool]] = {
    rule.__name__: rule for rule in (symbol_heavy, repeated_lines, shouting, long_words, few_letters)
}


def cascade_order(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, measured on at most ``sample_rows`` texts.

    Each task times every rule on its share of the sample and returns one row a
    rule. The order only saves time; no verdict depends on it.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spent, rejected = Counter(), Counter()
        for batch in batches:
            for text in batch["text"]:
                for name, rule in RULES.items():
                    page = Page(text)
                    began = time.perf_counter()
                    rejected[name] += rule(page)
                    spent[name] += time.perf_counter() - began
        yield pd.DataFrame([(name, spent[name], rejected[name]) for name in RULES], columns=["rule", "seconds", "rejected"])

    sample = docs.select("text").where("text is not null").limit(sample_rows)
    measured = sample.mapInPandas(measure, "rule string, seconds double, rejected long")
    found = measured.groupBy("rule").agg(F.sum("seconds").alias("s"), F.sum("rejected").alias("n")).collect()
    rate = {row["rule"]: row["n"] / (row["s"] + 1e-9) for row in found}
    return sorted(RULES, key=lambda name: (-rate.get(name, 0.0), name))


def quality_measures(text: Column, order: list[str]) -> Column:
    """A struct of the base measures and the verdict for each text.

    A null or empty text has no words, so it fails the base rule.
    """
    rules = [RULES[name] for name in order]

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            page = Page(text or "")
            n = len(page.words)
            failed = n < MIN_WORDS or page.n_repeat_words > MAX_REPEATED * n
            kept = not failed and not any(rule(page) for rule in rules)
            rows.append((n, page.word_chars, page.n_symbols, page.n_dup_lines, page.n_repeat_words, failed, kept))
        names = [part.split()[0] for part in MEASURES.split(", ")]
        return pd.DataFrame(rows, columns=names)

    return measures.asNondeterministic()(text)  # keeps the optimizer from running it twice


def judge_quality(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the base measures and the verdict of each document."""
    judged = docs.select("doc_id", quality_measures(F.col("text"), cascade_order(docs)).alias("q"))
    return judged.select("doc_id", "q.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    judged = docs.select(F.struct("*").alias("_row"), quality_measures(F.col("text"), cascade_order(docs)).alias("q"))
    return judged.where("q.kept").select("_row.*")
