"""Ranked lexical search without random access to scores.

The documents' term counts are cut into blocks. For each block a task builds one list for each term,
sorted by impact, which is what the term adds to a document's score. A question reads the lists of
its terms from the top, all at the same time. What has been read gives each document a lower bound;
the impacts next in the lists not yet seen for it give an upper one. Reading goes on until no other
document can enter the best ``k`` or tie with them, and until their own bounds meet.

A task keeps its best documents from block to block. Later blocks start from the score they must
reach, so for most questions only the tops of their lists are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxflow.llm.corpus import stored, texts

#: Words of questions that are answered in one pass over the documents.
BLOCK_WORDS = 200_000
#: Postings that a question reads from each list at first; each further read is four times as long.
FIRST_READ = 64

#: Bytes to term characters (digits, letters, all of non-ASCII; A-Z in lower case) or spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

COUNTS = "struct<n: bigint, terms: array<int>, times: array<int>>"
ANSWERS = "question int, doc_id bigint, score bigint"


def terms_of(text: str) -> list[bytes]:
    """The terms of a text: maximal runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(TERM_BYTES).split(b" ")


def question_blocks(questions: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The different questions (``item_id``, ``text``) in blocks of about BLOCK_WORDS words."""
    rows = questions.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    words = rows.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = words // BLOCK_WORDS + 1
    for i in range(blocks):
        yield [tuple(row) for row in rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()]


def numbered_terms(questions: list[str]) -> tuple[dict[bytes, int], list[tuple[np.ndarray, np.ndarray]]]:
    """A number for each term, and for each question its terms' numbers with how often it has them."""
    numbers: dict[bytes, int] = {}
    asked = []
    for question in questions:
        own = [numbers.setdefault(term, len(numbers)) for term in terms_of(question) if term]
        asked.append(np.unique(np.array(own, np.int64), return_counts=True))
    return numbers, asked


def term_counts(text: Column, numbers: dict[bytes, int]) -> Column:
    """Number of terms of a text, and how often it holds each of the numbered ones."""

    @F.arrow_udf(COUNTS)
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from collections import Counter

        for batch in batches:
            totals, terms, times, ends = [], [], [], [0]
            for value in batch:
                words = terms_of(value.as_py())
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                totals.append(len(words) - words.count(b""))
                terms.extend(found.keys())
                times.extend(found.values())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), *lists], ["n", "terms", "times"])

    return counted(text)


def stretches(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to its end, and the number of the stretch that each is in."""
    lengths = ends - starts
    which = np.repeat(np.arange(len(starts)), lengths)
    return which, np.arange(lengths.sum()) + (starts - np.cumsum(lengths) + lengths)[which]


class ImpactLists:
    """The postings of a block of documents: for each term its documents, highest impact first."""

    def __init__(self, documents: int, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((-impacts, terms))
        self.documents, self.places = documents, places[order]
        self.impacts = np.append(impacts[order], 0)  # one more, so that the place after the last can be read
        self.starts = np.append(0, np.cumsum(np.bincount(terms, minlength=n_terms)))

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that are among the best ``k`` and score ``least`` or more.

        Documents that tie with the last of them are all returned.
        """
        starts, ends = self.starts[terms], self.starts[terms + 1]
        at, depth = starts, FIRST_READ
        lower = np.zeros(self.documents, np.int64)
        while True:
            upto = np.minimum(starts + depth, ends)
            which, postings = stretches(at, upto)
            np.add.at(lower, self.places[postings], self.impacts[postings] * times[which])
            at, depth = upto, depth * 4

            unread = np.where(at < ends, self.impacts[at], 0) * times  # the most that each list can still add
            if self.documents > k:
                least = max(least, int(np.partition(lower, -k)[-k]))
            which, postings = stretches(starts, at)
            upper = lower + unread.sum()
            np.subtract.at(upper, self.places[postings], unread[which])
            possible = np.flatnonzero(upper >= least)
            if unread.sum() < least and (upper[possible] == lower[possible]).all():
                return possible, upper[possible]


def answers(
    counts: DataFrame, asked: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, k: int
) -> DataFrame:
    """The best ``k`` documents of each partition for each question: ``question``, ``doc_id``, ``score``.

    ``counts`` has ``doc_id``, ``length`` (the share of a document's length in the score), ``terms``
    and ``times``.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Columns: score, id is null, id. Sorted by descending score, then ascending id, nulls last.
        best = [np.zeros((0, 3), np.int64) for _ in asked]
        for batch in batches:
            lists = batch.column("terms")
            places = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            terms = lists.flatten().to_numpy().astype(np.int64)
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            lengths = batch.column("length").to_numpy()[places]
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * lengths))
            block = ImpactLists(len(batch), terms, places, impacts, len(weights))
            ids = batch.column("doc_id")
            no_id, ids = ids.is_null().to_numpy(False), ids.fill_null(0).to_numpy()
            for i, (own, often) in enumerate(asked):
                least = int(best[i][-1, 0]) if len(best[i]) == k else 1
                found, scores = block.best(own, often, k, least)
                rows = np.concatenate([best[i], np.stack([scores, no_id[found], ids[found]], axis=1)])
                best[i] = rows[np.lexsort((rows[:, 2], rows[:, 1], -rows[:, 0]))[:k]]
        rows = np.concatenate(best) if best else np.zeros((0, 3), np.int64)
        questions = np.repeat(np.arange(len(best)), [len(b) for b in best])
        columns = [questions.astype(np.int32), pa.array(rows[:, 2], mask=rows[:, 1] == 1), rows[:, 0]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["question", "doc_id", "score"])

    return counts.mapInArrow(searched, ANSWERS)


def search(
    documents: DataFrame, questions: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each question (``item_id``, ``text``), of those scoring above 0.

    A term weighs the more the fewer documents hold it; in a document it counts the more the more
    often it occurs there, and the less the longer the document is. Returns ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score``, a whole number. Equal scores rank by ascending id, null ids
    last. Ids are whole numbers. Every row of ``documents`` is a document of its own; a null text has
    no terms. A question that is repeated with its id is answered once. Questions without terms, and
    all of them if there are no documents, have no rows.
    """
    rows = texts(documents, id_col, text_col)
    found = []
    for block in question_blocks(questions):
        numbers, asked = numbered_terms([text for _, text in block])
        counts = stored(rows.select("doc_id", term_counts(F.col("text"), numbers).alias("c")), "term-counts")
        counts = counts.select("doc_id", "c.*").where("n > 0")
        n_documents, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        weights = np.zeros(len(numbers), np.int64)
        for term, n in zip(holding["term"].to_pylist(), holding["count"].to_pylist()):
            weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
        # In decimals, since the product can exceed 64 bits.
        relative = F.expr(f"cast((25 * cast(n as decimal(20, 0)) * {n_documents}) div {max(n_terms, 1)} as bigint)")
        measured = counts.select("doc_id", (relative + 75).alias("length"), "terms", "times")
        order = Window.partitionBy("question").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        best = answers(measured, asked, weights, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = documents.sparkSession.createDataFrame(
            [(i, item) for i, (item, _) in enumerate(block)], "question int, item_id bigint"
        )
        found.append(best.join(F.broadcast(ids), "question").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)
