"""Keyed merge: delete stored rows whose key is staged, then insert every staged row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def without_keys(target: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key matches no staged key; duplicates kept, null keys never match.

    The keys grow with the batch, so they are joined by shuffle and never pass through the driver.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("at least one key column is needed")
    staged_keys = staged.select(*keys).dropna(subset=keys).distinct()
    return target.join(staged_keys.hint("merge"), on=keys, how="left_anti")


def union_staged(kept: DataFrame, staged: DataFrame) -> DataFrame:
    """Bag union by column name: every kept row plus every staged row."""
    return kept.unionByName(staged.select(*kept.columns))


def merge_rows(target: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whole-row upsert: a staged row replaces every stored row of its key, nulls included."""
    return union_staged(without_keys(target, staged, keys), staged)
