"""Language identification as inference of a mixture of languages.

A text is taken as drawn from several languages at once. Expectation-maximisation
estimates their proportions from the likelihoods of its character trigrams, and a
penalty on the likelihood decides how many languages the text is allowed. The
prediction is the language with the largest share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.llm.common import unit_interval

TEXTS_PER_LANGUAGE = 2_000
BUCKETS = 1 << 15
EM_STEPS = 12
PENALTY = 5.0  # log-likelihood that a further language must add, times the log of the text's length
UNKNOWN = "und"


@dataclass(frozen=True)
class Profiles:
    """Trigram probabilities: a row for each hashed trigram, a column for each language."""

    languages: list[str]
    probabilities: np.ndarray


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of a lower-cased text and their frequencies; anything but letters counts as a space."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = ((points >= ord("a")) & (points <= ord("z"))) | (points >= 0xC0)
    points = np.where(letters, points, np.uint32(32))
    mixed = points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA6B) + points[2:] * np.uint32(0xC2B2AE35)
    counts = np.bincount(mixed >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


def learn_profiles(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Profiles:
    """Profiles from rows of ``doc_id``, ``text`` and ``lang``.

    They are fitted on about ``texts_per_language`` texts of each language, chosen by
    hashed id. Rows without a text or language teach nothing.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles([], np.zeros((BUCKETS, 0)))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, texts_per_language / n)))
    sample = labelled.where(unit_interval(F.xxhash64("doc_id")) < share[F.col("lang")])

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = np.zeros(BUCKETS)
                for text in texts:
                    found, counts = trigrams(text)
                    total[found] += counts
                found = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": found, "n": total[found]})

    counted = sample.select("lang", "text").mapInPandas(count, "lang string, bucket int, n double")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[table["bucket"], table["lang"].map(languages.index)] += table["n"]
    return Profiles(languages, counts / counts.sum(axis=0))


def proportions(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture proportions of the languages (columns) by expectation-maximisation, and the log-likelihood."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(EM_STEPS if len(shares) > 1 else 0):
        shares = shares * (likelihood.T @ (counts / (likelihood @ shares))) / counts.sum()
    return shares, float(counts @ np.log(likelihood @ shares))


def infer_mixture(text: str, profiles: Profiles) -> dict[str, float]:
    """The languages of a text with their proportions.

    Languages join in the order of their shares in the full mixture, as long as
    each raises the penalised likelihood.
    """
    found, counts = trigrams(text)
    likelihood = profiles.probabilities[found]
    order = np.argsort(-proportions(likelihood, counts)[0], kind="stable")
    price = PENALTY * np.log(counts.sum() + 1)
    chosen, shares, best = order[:1], np.ones(1), proportions(likelihood[:, order[:1]], counts)[1]
    for size in range(2, len(order) + 1):
        wider, value = proportions(likelihood[:, order[:size]], counts)
        if value - price <= best:
            break
        chosen, shares, best = order[:size], wider, value
    return {profiles.languages[k]: float(share) for k, share in zip(chosen, shares)}


def identify_language(text: Column, profiles: Profiles) -> Column:
    """``lang_pred`` and ``score``, the share of that language in the text, as a struct.

    A null text, one without a letter, or no profile at all gives ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if not profiles.languages or not text or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0))
                continue
            mixture = infer_mixture(text, profiles)
            lang = max(mixture, key=mixture.get)
            rows.append((lang, min(1.0, mixture[lang])))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return identify.asNondeterministic()(text)  # keeps the optimizer from running it twice
