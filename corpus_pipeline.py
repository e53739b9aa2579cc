"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it left and returns those it
keeps, with the same columns; the last returns the packed pieces. ``run`` writes
every stage's result to the shared folder and reads it back, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brisa.llm import mixing, packing, passages, quality, simhash
from brisa.llm.common import read_documents, stored
from brisa.llm.tokens import default_tokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that a quality rule rejects."""
    return quality.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints of three-word shingles link at two bits or fewer."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages out of a document that one with a smaller id has as well."""
    return passages.without_repeats(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of the words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places every document's tokens in sequences of 2,048."""
    return packing.pack_documents(docs, default_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_weight),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the ``documents`` table under ``root``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
