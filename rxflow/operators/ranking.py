"""Dense ranking and top-k per group.

Two plans, chosen by what is asked:

* ``dense_rank_window`` keeps the first ``k`` ranks. Spark limits each group in every task before
  the shuffle, so no group of raw rows is gathered whole.
* ``dense_rank_desc`` ranks every row. A dense rank depends only on the distinct values of a
  group, so it ranks those, stores the small rank table and joins it to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxflow.operators.joins import null_safe_keys
from rxflow.sinks import stored


def value_ranks(df: DataFrame, partition: list[str], order: str, rank_col: str) -> DataFrame:
    """Distinct (partition..., order) values with their dense rank, highest value first, NULL last."""
    spec = Window.partitionBy(*partition).orderBy(F.col(order).desc_nulls_last())
    return df.select(*partition, order).distinct().withColumn(rank_col, F.dense_rank().over(spec))


def dense_rank_desc(df: DataFrame, partition: list[str], order: str, rank_col: str) -> DataFrame:
    """Every row of ``df`` with the dense rank of ``order`` (descending) within ``partition``.

    Equal values share a rank, ranks have no gaps, NULL ranks last. Partition values are compared
    exactly and NULL forms its own group, as in a window. The rank table is stored first, so Spark
    chooses the join by its real size.
    """
    keys = [*partition, order]
    ranked = value_ranks(df, partition, order, rank_col)
    table = stored(ranked.select(*[F.col(c).alias(f"__rank_{c}") for c in keys], rank_col), "ranks")
    condition = null_safe_keys(df, table, [(c, f"__rank_{c}") for c in keys])
    return df.join(table, condition, "inner").drop(*[f"__rank_{c}" for c in keys])


def dense_rank_window(
    df: DataFrame, partition: list[str], order: str, rank_col: str, k: int | None = None
) -> DataFrame:
    """Rows with the dense rank of ``order`` (descending, NULL last) per group.

    With ``k`` only ranks up to ``k`` are kept (ties can give more rows); the comparison with a
    literal lets Spark plan a group limit on both sides of the shuffle.
    """
    spec = Window.partitionBy(*partition).orderBy(F.col(order).desc_nulls_last())
    ranked = df.withColumn(rank_col, F.dense_rank().over(spec))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)
