"""Near duplicates, sharding and the quality classifier against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
import zlib
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rxflow.llm import hilbert, quality, queries, simhash


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    runs = [words[i : i + 4] for i in range(len(words) - 3)] or [words]
    hashes = [xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(rows: list[tuple[int | None, int]]) -> list[int | None]:
    """Least id reachable over links of at most four differing bits, by flooding."""
    values = list({value for _, value in rows})
    root = {value: value for value in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if root[a] > root[b] and (a ^ b).bit_count() <= 4:
                    root[a], changed = root[b], True
    ids = {}
    for own, value in rows:
        if own is not None:
            ids[root[value]] = min(own, ids.get(root[value], own))
    return [ids.get(root[value]) for _, value in rows]


def test_every_pair_within_four_bits_meets_and_chains_join(spark):
    rng = random.Random(3)
    values = []
    for _ in range(150):  # chains whose ends lie far apart, over all bits
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            values.append(value)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
    signed = np.array(values, np.uint64).view(np.int64)
    numbers, places = simhash.meeting_places(signed)
    met = {}
    for number, place in zip(numbers.tolist(), places.tolist()):
        met.setdefault(number, set()).add(place)
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 4:
                assert met[i] & met[j]
    links = [(int(min(a, b)), int(max(a, b))) for a, b in zip(signed, signed[1:]) if (int(a) ^ int(b)) & (2**64 - 1)]
    close = [(a, b) for a, b in links if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    found = simhash.components(spark.createDataFrame(close, "low long, high long")).collect()
    root = {node: node for pair in close for node in pair}
    for _ in root:
        for a, b in close:
            root[a] = root[b] = min(root[a], root[b])
    assert {row.node: row.root for row in found} == {node: top for node, top in root.items() if node != top}


def test_curve_visits_every_cell_one_step_at_a_time(spark):
    cells = spark.range(512).selectExpr("id div 64 as a", "(id div 8) % 8 as b", "id % 8 as c")
    rows = cells.withColumn("at", hilbert.curve_index(["a", "b", "c"], 3)).orderBy("at").collect()
    assert [row["at"] for row in rows] == list(range(512))
    assert all(sum(abs(x[k] - y[k]) for k in "abc") == 1 for x, y in zip(rows, rows[1:]))


def test_written_shards_are_narrow_in_each_dimension(spark, tmp_path):
    rows = spark.range(4096).selectExpr("id", "cast(id % 64 as string) as a", "id div 64 as b")
    hilbert.write_shards(hilbert.assign_shards(rows, ["a", "b"], 16, tie="id"), str(tmp_path / "shards"))
    spans = spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").agg(
        F.count_distinct("a").alias("a"), F.count_distinct("b").alias("b")
    )
    assert [(row.a, row.b) for row in spans.collect()] == [(16, 16)] * 16


def test_scores_equal_the_density_formula():
    rng = np.random.default_rng(0)
    factor = np.linalg.cholesky(np.cov(rng.normal(size=(3, 50))) + np.eye(3))
    means = rng.normal(size=(2, 3))
    model = quality.Discriminant(np.log([0.3, 0.7]), means, np.array([factor, np.eye(3)]))
    x = rng.normal(size=(5, 3))

    def density(point, prior, mean, covariance):
        gap = point - mean
        return prior * np.exp(-gap @ np.linalg.inv(covariance) @ gap / 2) / np.sqrt(np.linalg.det(covariance))

    one = np.array([density(p, 0.7, means[1], np.eye(3)) for p in x])
    zero = np.array([density(p, 0.3, means[0], factor @ factor.T) for p in x])
    assert np.allclose(model.scores(x), one / (one + zero))


def test_without_both_classes_nothing_is_rejected(spark):
    table = spark.createDataFrame([(1, "a", 1), (2, None, None)], "doc_id long, text string, quality int")
    assert {row.score for row in queries.quality_scores(table, table.select("doc_id", "quality")).collect()} == {1.0}


def test_frequent_keys_join_like_others(spark):
    from rxflow.llm.corpus import frequent_keys, join_by_key

    rows = spark.createDataFrame([("a", i) for i in range(3000)] + [("b", 1), (None, 2), ("c", 3)], "key string, n long")
    table = spark.createDataFrame([("a", 1), ("b", 2)], "key string, value long")
    frequent = frequent_keys(rows, "key")
    assert frequent == ["a"]
    for how in ("inner", "left"):
        got, want = join_by_key(rows, table, "key", frequent, how), rows.join(table, "key", how)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
