"""Near-duplicate texts by SimHash fingerprints, compared around the anchors of a covering code.

The 64 bits of a fingerprint are cut into three blocks. If two fingerprints differ in at most
four bits, they differ in at most one bit of some block. The codewords of the binary Golay code
are the anchors of a block: each 23-bit value has one within the covering radius 3. A fingerprint
goes to every anchor within radius plus threshold, 3 + 1, of each block, so two that are close in
a block meet at the anchor nearest to either. To keep the crowd at an anchor small however many
fingerprints there are, it is split by the bits outside the block: cut into five parts, at least
one part agrees in both. Fingerprints are compared only with those at the same anchor and part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.llm.corpus import frequent_keys, join_by_key, stored, texts

#: Generator polynomial of the binary Golay code of length 23: a perfect code of radius 3.
GOLAY, LENGTH, RADIUS = 0b101011100011, 23, 3
#: First bit and width of each block; the bits outside a block are cut into five parts.
BLOCKS = ((0, 22), (22, 21), (43, 21))
MOST_BITS, PARTS = 4, 5


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased; words are runs without white space. Each run of ``shingle`` words,
    repeats included, is hashed with XXH64 (seed 42); fewer words make one shingle. A bit is set
    if more than half of the hashes have it. A null text or one without words gives 0.
    """

    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from itertools import repeat

        from xxhash import xxh64_intdigest

        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)
        planes = np.arange(8) * 256

        def one(value: str | None) -> int:
            words = (value or "").encode().lower().split()
            if not words:
                return 0
            runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
            hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
            # How often each byte value occurs in each of the 8 places gives the count of every bit.
            seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + planes).ravel(), minlength=2048)
            more = (seen.reshape(8, 256) @ bits).ravel() * 2 > len(hashes)
            return int(np.packbits(more, bitorder="little").view(np.int64)[0])

        for batch in batches:
            yield pa.array([one(value.as_py()) for value in batch], pa.int64())

    return hashed(text)


def remainder(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit values by the generator polynomial: 0 for codewords, 11 bits else."""
    values = values.copy()
    for bit in range(LENGTH - 1, 10, -1):
        values ^= np.where(values >> bit & 1, GOLAY << (bit - 11), 0)
    return values


@lru_cache(maxsize=1)
def offsets_to_anchors(reach: int = RADIUS + MOST_BITS // len(BLOCKS)) -> np.ndarray:
    """For each remainder, the bit patterns that lead to the anchors within ``reach``; -1 fills up."""
    values = np.arange(1 << LENGTH, dtype=np.int64)
    light = values[np.bitwise_count(values) <= reach]
    groups = remainder(light)
    order = np.argsort(groups, kind="stable")
    light, groups = light[order], groups[order]
    place = np.arange(len(light)) - np.searchsorted(groups, groups)
    table = np.full((1 << 11, place.max() + 1), -1, np.int64)
    table[groups, place] = light
    return table


def meeting_places(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a fingerprint is compared, and the number of the fingerprint.

    A place is one number made of block, anchor, part and the part's bits.
    """
    numbers, places = [], []
    unsigned = fingerprints.view(np.uint64)
    for block, (first, width) in enumerate(BLOCKS):
        value = (unsigned >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        offsets = offsets_to_anchors()[remainder(value)]
        number, column = np.nonzero(offsets >= 0)
        anchor = value[number] ^ offsets[number, column]
        below = unsigned & np.uint64((1 << first) - 1)
        rest = below | unsigned >> np.uint64(first + width) << np.uint64(first) if first + width < 64 else below
        cuts = np.linspace(0, 64 - width, PARTS + 1).astype(int)
        for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
            own = (rest >> np.uint64(low) & np.uint64((1 << (high - low)) - 1)).astype(np.int64)
            numbers.append(number)
            places.append(((block * PARTS + part) << LENGTH | anchor) << 9 | own[number])
    return np.concatenate(numbers), np.concatenate(places)


def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row (place, fingerprint) for each place where a fingerprint is compared."""
    for batch in batches:
        own = batch.column(0).to_numpy()
        for start in range(0, len(own), 20_000):
            some = own[start : start + 20_000]
            numbers, places = meeting_places(some)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(some[numbers])], ["place", "fingerprint"])


def chain(fingerprints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join what is connected at one place, one less than its members, not all pairs.

    Each reached fingerprint is compared with those not reached yet, so a dense crowd costs
    little more than its size.
    """
    left = fingerprints
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            own = waiting.pop()
            near = np.bitwise_count(left ^ own) <= MOST_BITS
            if near.any():
                yield own, left[near]
                waiting.extend(left[near])
                left = left[~near]


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (low, high) among the fingerprints of each place; rows come sorted by place."""

    def links(places: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]]) if len(places) else np.array([], int)
        sizes = np.diff(np.r_[starts, len(places)])
        first = starts[sizes == 2]
        close = first[np.bitwise_count(own[first] ^ own[first + 1]) <= MOST_BITS]
        left, right = [own[close]], [own[close + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            for one, near in chain(own[start : start + size]):
                left.append(np.full(len(near), one))
                right.append(near)
        ends = np.stack([np.concatenate(left), np.concatenate(right)]).view(np.int64)
        ends = np.unique(np.sort(ends, axis=0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["low", "high"])

    places, own = np.array([], np.int64), np.array([], np.uint64)  # unsigned, for counting bits
    for batch in batches:
        places = np.r_[places, batch.column(0).to_numpy()]
        own = np.r_[own, batch.column(1).to_numpy().view(np.uint64)]
        if len(places) > 1_000_000:  # the last place may go on in the next batch
            last = np.searchsorted(places, places[-1])
            yield links(places[:last], own[:last])
            places, own = places[last:], own[last:]
    yield links(places, own)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for the nodes of ``low``, ``high``.

    Every round hangs each node's greater neighbours under its least neighbour, then each node's
    lesser neighbours under the least of them, until nothing changes; that takes a number of
    rounds that grows with the logarithm of the longest chain. Each round is stored.
    """

    def hang(pairs: DataFrame, both: bool) -> DataFrame:
        """Pairs (high, low) rehung under the least neighbour of each node."""
        around = pairs.select(F.col("high").alias("node"), F.col("low").alias("next"))
        if both:
            around = around.union(around.select("next", "node"))
        least = around.groupBy("node").agg(F.min("next").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        hung = around.join(least, "node").where(F.col("next") > F.col("node") if both else F.lit(True))
        moved = hung.select(F.col("next").alias("high"), F.col("least").alias("low"))
        if not both:
            moved = moved.union(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
        return moved.where("high > low").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    pairs = stored(links.select("high", "low").where("high > low").distinct(), "links")
    before, now = None, state(pairs)
    while now != before:
        pairs = stored(hang(hang(pairs, both=True), both=False), "links")
        before, now = now, state(pairs)
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("root"))


def near_duplicates(
    documents: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` for each row.

    Documents are linked if their fingerprints differ in at most four bits; ``component_id`` is
    the least id that links lead to. Texts without words share fingerprint 0. Null ids keep their
    rows and never name a component unless it has no other id. Copies are one fingerprint in all
    comparisons, whatever their number.
    """
    rows = texts(documents, id_col, text_col)
    marked = stored(rows.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    places = distinct.select("fingerprint").mapInArrow(spread, "place long, fingerprint long")
    links = places.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "low long, high long")
    roots = components(links).withColumnRenamed("node", "fingerprint")
    named = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = stored(named.join(least, "root").select("fingerprint", "component_id"), "groups")
    found = join_by_key(marked, groups, "fingerprint", frequent_keys(marked, "fingerprint"))
    return found.select("doc_id", "fingerprint", "component_id")
