"""Sharding along a Hilbert curve through several metadata dimensions.

Each dimension is quantised into equally filled cells, a row's cells give its place on the curve,
and the rows in curve order are cut into runs. Rows of one run lie close together in every
dimension, so readers that filter on any of them skip most files.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxflow.llm.corpus import stored


def ranked(df: DataFrame, *order: str | Column, weight: str | None = None) -> tuple[DataFrame, int]:
    """``df`` with ``place``: the rows before each row in the given order; and the number of rows.

    With ``weight``, a row counts as that many. Rows are range-partitioned and sorted where they
    lie; only one sum per partition goes through the driver. Rows equal in ``order`` get
    neighbouring places.
    """
    own = F.monotonically_increasing_id()
    split = {"_part": F.shiftright(own, 33), "_row": own.bitwiseAND(F.lit((1 << 33) - 1))}
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(split), "ranked")
    size = F.count("*") if weight is None else F.sum(weight)
    firsts, total = [], 0
    for part, count in sorted(map(tuple, rows.groupBy("_part").agg(size).collect())):
        firsts.append((part, total))
        total += count
    first = df.sparkSession.createDataFrame(firsts, "_part long, _first long")
    if weight is not None:
        earlier = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("_row", F.coalesce(F.sum(weight).over(earlier), F.lit(0)))
    placed = rows.join(F.broadcast(first), "_part").withColumn("place", F.col("_first") + F.col("_row"))
    return placed.drop("_part", "_row", "_first"), total


def quantised(df: DataFrame, dimension: str, bits: int, name: str) -> DataFrame:
    """``df`` with the cell of a dimension: 2**bits cells that hold about equally many rows.

    Cells follow the order of the values, nulls first, and equal values share a cell. Only
    distinct values are sorted; each is placed by the rows that come before it.
    """
    values = df.groupBy(F.col(dimension).alias("_value")).agg(F.count("*").alias("_rows"))
    placed, total = ranked(values, F.col("_value").asc_nulls_first(), weight="_rows")
    cell = F.floor(F.col("place") * (1 << bits) / F.lit(max(total, 1))).cast("long")
    return df.join(placed.select("_value", cell.alias(name)), F.col(dimension).eqNullSafe(F.col("_value")), "left").drop(
        "_value"
    )


def curve_index(cells: list[str], bits: int) -> Column:
    """Place on the Hilbert curve of a cell given by one whole number below 2**bits a dimension.

    The bits times the number of dimensions must be at most 62.
    """

    @F.pandas_udf("long")
    def index(*columns: pd.Series) -> pd.Series:
        import numpy as np

        axes = [column.to_numpy(np.int64).copy() for column in columns]
        # From the highest bit down, undo the turn and the exchange of axes of each sub-cube.
        for level in range(bits - 1, 0, -1):
            low = (1 << level) - 1
            for axis in axes:
                turned = (axis >> level & 1).astype(bool)
                swap = np.where(turned, 0, (axes[0] ^ axis) & low)
                axes[0] ^= np.where(turned, low, swap)
                axis ^= swap
        for before, axis in zip(axes, axes[1:]):
            axis ^= before
        parity = np.zeros_like(axes[0])
        for level in range(bits - 1, 0, -1):
            parity ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
        result = np.zeros_like(axes[0])
        for level in range(bits - 1, -1, -1):
            for axis in axes:
                result = result << 1 | ((axis ^ parity) >> level & 1)
        return pd.Series(result)

    return index(*cells)


def assign_shards(rows: DataFrame, dimensions: list[str], shards: int, tie: str, bits: int = 8) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (from 0 in each shard), both long.

    The shards are runs along the curve whose row counts differ by one at most; rows in one cell
    are ordered by ``tie``. Nulls in a dimension form a value of their own; an empty table stays
    empty. Give just the columns to keep: every row is shuffled once with all of them.
    """
    cells = [f"_cell{i}" for i in range(len(dimensions))]
    for dimension, cell in zip(dimensions, cells):
        rows = quantised(rows, dimension, bits, cell)
    rows = rows.withColumn("_curve", curve_index(cells, bits)).drop(*cells)
    placed, total = ranked(rows, "_curve", tie)
    shard = F.expr(f"(place * {shards}L) div {max(total, 1)}L")
    start = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return placed.drop("_curve").withColumn("shard", shard).withColumn("slot", F.col("place") - start).drop("place")


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write each shard as a folder of its own, in slot order, for readers to skip by file statistics."""
    assigned.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
