"""Corpus jobs over a folder of tables, each applied to its whole table."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm import language, manifest, minhash, mixing, neighbours, packing, passages, quality, ranking, sharding, simhash, tokens, toxicity
from brisa.llm.common import read_documents


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources by weight 5, 2, 1 takes from each document."""
    return mixing.mix_sources(read_documents(spark, root))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality.judge_quality(read_documents(spark, root))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document under the byte-level vocabulary of 50,257 tokens."""
    return tokens.count_tokens(read_documents(spark, root), tokens.default_tokenizer("byte_bpe_50k.json"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal size."""
    return sharding.shard_documents(read_documents(spark, root))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_documents(spark, root), tokens.default_tokenizer("word_bpe_49k.json"))


def _remainder(parts: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``parts``."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from four of five folds of the labelled ones."""
    docs, labels = read_documents(spark, root), read_documents(spark, root, "labels")
    known = labels.where(_remainder(5) != 0).where("toxic is not null").select("doc_id", "toxic")
    model = toxicity.ToxicityModel(docs.select("doc_id", "text").join(known, "doc_id"), known.count())
    scored = model.score(docs).withColumn("held_out", _remainder(5) == 0)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of each document, learned from two of three folds."""
    docs = read_documents(spark, root)
    held_out = _remainder(3) == 1
    profiles = language.learn_profiles(docs.where(~held_out))
    named = docs.select("doc_id", held_out.alias("held_out"), language.identify_language(F.col("text"), profiles).alias("found"))
    return named.select("doc_id", "held_out", "found.*")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = neighbours.usable_vectors(read_documents(spark, root, "embeddings"))
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that repeat 50-byte strings of documents with smaller ids."""
    return passages.passage_report(read_documents(spark, root))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose shingle sets are at least 85 per cent alike, and the one that stays of each."""
    return minhash.similar_documents(read_documents(spark, root))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranking.rank_documents(read_documents(spark, root), read_documents(spark, root, "benchmark"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of each document, checked against a copy in which a third of the texts lost their capitals."""
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return manifest.dataset_manifest(read_documents(spark, root), F.when(changed, lowered).otherwise(F.col("text")))
