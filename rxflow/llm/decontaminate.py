"""Benchmark decontamination by SimHash over item-sized windows.

A document leaks a benchmark item if some window of as many words as the item has, or the whole of
a shorter document, is nearly the same. The SimHash of every such window is looked up in a
multi-index: fingerprints are cut into one block more than the bits that may differ, so any
fingerprint within that radius agrees in a whole block and is found. Candidates are then verified by
the exact similarity of their weighted shingles, which alone decides.

Two windows that are similar enough share most of their shingles. Windows with fewer benchmark
shingles than any leak must have are therefore never fingerprinted, which loses nothing and leaves
clean text at the price of one lookup for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.llm.corpus import texts

SHINGLE, SIMILARITY = 5, 0.8
#: Bits in which fingerprints may differ. Windows of the least similarity that counts differ in
#: ten bits of 64 on average, and in more than 19 hardly ever.
RADIUS = 19
#: Words of benchmark text that are sent to the executors at once.
BLOCK_WORDS = 2_000_000

LEAKS = "array<struct<item_id: bigint, word: int, similarity: double>>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z in lower case."""
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, text.encode().lower().split()), np.uint64)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    n = len(words) - size + 1
    if n < 1:
        return np.array([], np.uint64)
    mixed = words[:n]
    for i in range(1, size):
        mixed = (mixed ^ mixed >> np.uint64(29)) * _MIX + words[i : n + i]
    return mixed * _MIX


def bit_sums(shingles: np.ndarray) -> np.ndarray:
    """For each bit, how many of the first i shingles have it set, less half of i; a row for each i."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0)])


def fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of ``size`` shingles at ``starts``."""
    return np.packbits(sums[starts + size] > sums[starts], axis=1).view(np.uint64).ravel()


def block_keys(values: np.ndarray) -> np.ndarray:
    """The RADIUS + 1 blocks of each fingerprint, each with its number; a row for each fingerprint."""
    cuts = np.linspace(0, 64, RADIUS + 2).astype(int)
    blocks = []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        own = values >> np.uint64(low) & np.uint64((1 << (high - low)) - 1)
        blocks.append(own.astype(np.int64) << 8 | i)
    return np.stack(blocks, axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity: each shingle weighs as often as it occurs."""
    kinds, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.bincount(places[: len(a)], minlength=len(kinds)), np.bincount(places[len(a) :], minlength=len(kinds))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


def ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each ``first`` up to its ``last``, and the place of the range each is from."""
    counts = (last - first).ravel()
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(counts.sum()) + np.repeat(first.ravel() - np.cumsum(counts) + counts, counts), owner


class Items:
    """Benchmark items of one block, with an index of their fingerprints for each number of shingles."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids, self.shingles = [], []
        #: Items of fewer words than a shingle: by their number of words and the hash of them all.
        self.short: dict[int, dict[int, list[int]]] = {}
        for item_id, text in items:
            words = word_hashes(text)
            if len(words) >= SHINGLE:
                self.ids.append(item_id)
                self.shingles.append(shingle_hashes(words))
            elif len(words):
                alike = self.short.setdefault(len(words), {})
                alike.setdefault(int(shingle_hashes(words, len(words))[0]), []).append(item_id)
        # Every shingle with the sizes of the items that hold it, sorted by shingle.
        pairs = {(int(shingle), len(own)) for own in self.shingles for shingle in own}
        self.known = np.array(sorted(pairs), np.uint64).reshape(-1, 2)[:, 0]
        self.sizes = np.array([size for _, size in sorted(pairs)], int)
        # A small table answers for nearly every word of clean text.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.known >> np.uint64(42)] = True
        self.index: dict[int, tuple] = {}
        for size in {len(s) for s in self.shingles}:
            members = np.array([i for i, s in enumerate(self.shingles) if len(s) == size])
            values = np.concatenate([fingerprints(bit_sums(self.shingles[i]), np.array([0]), size) for i in members])
            keys = block_keys(values)
            order = np.argsort(keys.ravel(), kind="stable")
            self.index[size] = (members, values, keys.ravel()[order], order // keys.shape[1])

    def candidates(self, size: int, found: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of window and item within RADIUS: all that agree in a block, then by distance."""
        members, values, keys, owners = self.index[size]
        wanted = block_keys(found)
        places, asked = ranges(np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right"))
        window, owner = asked // wanted.shape[1], owners[places]
        window, owner = np.divmod(np.unique(window * len(members) + owner), len(members))
        near = np.bitwise_count(found[window] ^ values[owner]) <= RADIUS
        return zip(window[near].tolist(), members[owner[near]].tolist())

    def leaks(self, text: str) -> list[dict]:
        """The most similar window of each item that the text leaks."""
        words = word_hashes(text)
        return self.short_leaks(words) + self.long_leaks(shingle_hashes(words))

    def short_leaks(self, words: np.ndarray) -> list[dict]:
        """Where items shorter than a shingle first stand in the text, word for word."""
        found = []
        for size, items in self.short.items():
            runs = shingle_hashes(words, size)
            hits = np.flatnonzero(np.isin(runs, np.array([*items], np.uint64)))
            kinds, first = np.unique(runs[hits], return_index=True)
            for run, at in zip(kinds.tolist(), hits[first].tolist()):
                found += [{"item_id": item, "word": at, "similarity": 1.0} for item in items[run]]
        return found

    def long_leaks(self, shingles: np.ndarray) -> list[dict]:
        """The most similar window of each item of at least one whole shingle."""
        hits = np.flatnonzero(self.maybe[shingles >> np.uint64(42)])
        wanted = shingles[hits]
        places, asked = ranges(np.searchsorted(self.known, wanted), np.searchsorted(self.known, wanted, side="right"))
        best: dict[int, tuple[float, int]] = {}
        sums = None
        for size in set(self.sizes[places].tolist()):
            hits_of_size = hits[asked[self.sizes[places] == size]]
            # A text shorter than the item is one window.
            width = min(size, len(shingles))
            # Windows of similarity s share at least s / (1 + s) of the shingles of both together.
            needed = int(np.ceil(SIMILARITY / (1 + SIMILARITY) * (size + width) - 1e-9))
            if len(hits_of_size) < needed:
                continue
            # A window with enough hits starts at most width - needed before one of them.
            starts = np.unique((hits_of_size[:, None] - np.arange(width - needed + 1)).ravel())
            starts = starts[(starts >= 0) & (starts <= len(shingles) - width)]
            inside = np.searchsorted(hits_of_size, starts + width) - np.searchsorted(hits_of_size, starts)
            starts = starts[inside >= needed]
            if len(starts):
                sums = bit_sums(shingles) if sums is None else sums
                for window, item in self.candidates(size, fingerprints(sums, starts, width)):
                    start = int(starts[window])
                    alike = similarity(shingles[start : start + width], self.shingles[item])
                    if alike >= SIMILARITY and (alike, -start) > best.get(item, (0.0, 0)):
                        best[item] = (alike, -start)
        return [{"item_id": self.ids[i], "word": -at, "similarity": alike} for i, (alike, at) in sorted(best.items())]


def find_leaks(text: Column, items: list[tuple[int, str]]) -> Column:
    """Items that a text leaks, with the word where each window starts and its similarity."""

    @F.arrow_udf(LEAKS)
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = Items(items)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("word", pa.int32()), ("similarity", pa.float64())]))
        for batch in batches:
            yield pa.array([block.leaks(value.as_py()) for value in batch], kind)

    return searched(text)


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items (``item_id``, ``text``) in blocks of about BLOCK_WORDS words, small enough for every machine."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(4096))
    sizes = items.groupBy(part.alias("part")).agg(F.sum(F.size(F.split("text", r"\s+"))))
    groups: list[list[int]] = []
    filled = BLOCK_WORDS
    for number, words in sorted(map(tuple, sizes.collect())):
        if filled + words > BLOCK_WORDS:
            groups.append([])
            filled = 0
        groups[-1].append(number)
        filled += words
    for group in groups:
        yield [tuple(row) for row in items.where(part.isin(group)).collect()]


def leaked_items(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each document and benchmark item (``item_id``, ``text``) that it leaks.

    Returns ``doc_id``, ``item_id``, ``word`` (where the most similar window starts, from 0) and
    ``similarity``. An item of fewer than SHINGLE words is one shingle: it leaks where all its words
    stand in a row. Items without words and null texts are passed over; items with the same text are
    all reported, and repeated rows or null ids of documents keep their leaks. Every block of the
    benchmark is held against all documents.
    """
    rows = texts(documents, id_col, text_col)
    found = [rows.select("doc_id", find_leaks(F.col("text"), block).alias("leaks")) for block in item_blocks(benchmark)]
    nothing = rows.limit(0).select("doc_id", F.array().cast(LEAKS).alias("leaks"))
    return reduce(DataFrame.union, found or [nothing]).select("doc_id", F.inline("leaks"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` that leak no benchmark item, unchanged."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    for block in item_blocks(benchmark):
        documents = documents.where(F.size(find_leaks(text, block)) == 0)
    return documents
