"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def null_safe_keys(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition in which NULL matches NULL on every (left, right) column pair."""
    condition = None
    for left_name, right_name in pairs:
        test = left[left_name].eqNullSafe(right[right_name])
        condition = test if condition is None else condition & test
    if condition is None:
        raise ValueError("a join needs at least one key pair")
    return condition
