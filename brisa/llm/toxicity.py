"""Toxicity scores from gradient-boosted trees over a few dense features.

A lexicon of words and word stems typical of toxic texts is learned first. The
trees see how dense its terms are, how near they stand to second-person pronouns,
and the rates of capitals, punctuation and obfuscated words. Isotonic regression
on texts that the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.llm.common import stored, unit_interval

LABELLED_TEXTS = 20_000
LEXICON_TERMS = 5_000
LEAST_TEXTS = 5  # toxic texts that a lexicon term must occur in
LEAST_ODDS = 2.5  # how much likelier, as a logarithm, it is in toxic texts
STEMS = (4, 5)
CALIBRATION_SHARE = 0.25
TREES, DEPTH = 20, 4

WORD = re.compile(r"\w+")
OBFUSCATED = re.compile(r"[^\W\d_]+[\d@$*!|]+[^\W\d_]")
MARKS = "!?"
#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
NEAR = 5  # words


def terms(text: str) -> set[str]:
    """Words and word stems of a lower-cased text; a stem ends in ``-``."""
    words = set(WORD.findall(text.lower()))
    return words | {f"{word[:n]}-" for word in words for n in STEMS if len(word) > n}


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms typical of toxic texts with their log odds, at most ``LEXICON_TERMS``."""

    def listed(batches):
        for batch in batches:
            rows = [(term, toxic) for text, toxic in zip(batch["text"], batch["toxic"]) for term in terms(text)]
            yield pd.DataFrame(rows, columns=["term", "toxic"]).groupby("term")["toxic"].agg(["sum", "count"]).reset_index()

    total = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    counted = labelled.select("text", "toxic").mapInPandas(listed, "term string, sum long, count long")
    counted = counted.groupBy("term").agg(F.sum("sum").alias("toxic"), F.sum("count").alias("n"))
    clean = (F.col("n") - F.col("toxic") + 0.5) / (total["n"] - total["toxic"] + 1)
    odds = F.log((F.col("toxic") + 0.5) / (total["toxic"] + 1) / clean)
    typical = counted.withColumn("odds", odds).where((F.col("toxic") >= LEAST_TEXTS) & (F.col("odds") >= LEAST_ODDS))
    best = typical.orderBy((F.col("odds") * F.sqrt("toxic")).desc(), "term").limit(LEXICON_TERMS)
    return {row["term"]: row["odds"] for row in best.collect()}


def text_features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The dense features of one text; all zero if it has no word."""
    words = WORD.findall(text.lower())
    if not words:
        return [0.0] * 9
    whole = [k for k, word in enumerate(words) if word in lexicon]
    odds = {}
    for word in set(words):
        found = [lexicon[t] for t in (word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)) if t in lexicon]
        if found:
            odds[word] = max(found)
    hits = [k for k, word in enumerate(words) if word in odds]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - NEAR) : k + NEAR + 1]) for k in hits)
    n = len(words)
    return [
        len(whole) / n,
        len(hits) / n,
        float(len({words[k] for k in hits})),
        sum(odds[words[k]] for k in hits) / n,
        near / n,
        sum(map(str.isupper, text)) / len(text),
        sum(map(text.count, MARKS)) / n,
        len(OBFUSCATED.findall(text)) / n,
        math.log(n),
    ]


def features(text: Column, lexicon: dict[str, float]) -> Column:
    """``text_features`` as a vector column."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text or "", lexicon) for text in texts])

    return array_to_vector(measured(text))


class ToxicityModel:
    """Fitted on rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1), at most about ``LABELLED_TEXTS`` of them."""

    def __init__(self, labelled: DataFrame, rows: int) -> None:
        share = LABELLED_TEXTS / max(1, rows)
        sample = labelled.where("text is not null and toxic is not null").where(unit_interval(F.xxhash64("doc_id")) < share)
        sample = stored(sample.select("doc_id", "text", F.col("toxic").cast("double").alias("toxic")), "labelled")
        kinds = sample.groupBy("toxic").count().count()
        self.trees = None
        if kinds < 2:  # nothing to tell apart
            return
        self.lexicon = learn_lexicon(sample.withColumn("toxic", F.col("toxic").cast("long")))
        measured = stored(sample.select("doc_id", "toxic", features(F.col("text"), self.lexicon).alias("features")), "features")
        unseen = unit_interval(F.xxhash64(F.lit("calibration"), "doc_id")) < CALIBRATION_SHARE
        trees = GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, seed=2)
        self.trees = trees.fit(measured.where(~unseen))
        held = self._probability(measured.where(unseen))
        self.calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(held)

    def _probability(self, measured: DataFrame) -> DataFrame:
        scored = self.trees.transform(measured)
        return scored.withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` from 0 to 1 for each row of ``docs``; 0 if nothing could be learned."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(0.0).alias("score"))
        measured = docs.select("doc_id", features(F.col("text"), self.lexicon).alias("features"))
        calibrated = self.calibration.transform(self._probability(measured))
        # A small part of the trees' own output keeps the order that the steps of the calibration level out.
        score = 0.99 * F.col("prediction") + 0.01 * F.col("raw")
        return calibrated.select("doc_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), score)).alias("score"))
