"""Katz back-off language model over a corpus that is too large for any one machine's memory.

The probability of a word after the words before it is the discounted share of their count
(Good-Turing), or, where they never occur together, the back-off weight of the words before times
the probability after one word fewer. Back-off weights are computed so that the probabilities after
each context add up to one.

Texts are kept in chunks of numbered words. What the model must know of a run of words, how often
it occurs and how much is left for words never seen after it, is a sum over all chunks: each chunk
sends its part once for each different run, to a partition chosen by the run's hash, and gets the
total back. So no machine holds a vocabulary, rare words have runs of their own in a corpus of any
size, and a frequent run costs its partition one number for each chunk.

Most runs occur in one chunk only. Answers say so, and the chunk then knows that longer runs around
such a run are its own too: it counts them and works out their back-off weights without asking.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.llm.corpus import stored, stored_by_key, texts

#: Words in the longest runs that are counted: a word and those before it that it depends on.
ORDER = 3
#: Counts up to this are discounted; higher ones are taken as they are.
DISCOUNTED = 5
#: Tokens for each partition of the sums, and for each chunk of documents.
PARTITION_TOKENS, CHUNK_TOKENS = 2_000_000, 1_000_000
#: Stands after the last word and before the first; no word holds white space.
END = "\n"

SENT = "part long, chunk long, keys binary, sums binary, kinds array<double>"
ANSWERS = "part long, chunk long, totals binary, alone binary, kinds array<double>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the lowest byte of all first."""
    values = np.ascontiguousarray(values)
    data = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``packed`` wrote."""
    size = np.dtype(kind).itemsize
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as packed differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_KINDS = ("kinds", pa.list_(pa.float64()))
_SENT = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("sums", pa.binary()), _KINDS])
_ANSWERS = pa.schema(
    [("part", pa.int64()), ("chunk", pa.int64()), ("totals", pa.binary()), ("alone", pa.binary()), _KINDS]
)


def chunks_of(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``training`` of all rows in chunks, with hashes of the words of each."""
    limit = CHUNK_TOKENS
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        number, size, kind = 0, 0, pa.null()
        ids, training, places = [], [], []
        seen: defaultdict[bytes, int] = defaultdict()
        seen.default_factory = seen.__len__

        def taken() -> pa.RecordBatch:
            chunk = TaskContext.get().partitionId() << 32 | number
            hashes = np.fromiter(map(xxh64_intdigest, seen), np.uint64, len(seen))
            lengths = np.array([len(p) for p in places], np.uint32)
            values = [chunk, size, ids, packed(lengths), packed(np.array(training, bool)), packed(hashes)]
            kinds = [pa.int64(), pa.int64(), pa.list_(kind), *[pa.binary()] * 4]
            names = ["chunk", "tokens", "ids", "lengths", "training", "words", "places"]
            columns = [pa.array([v], k) for v, k in zip([*values, packed(np.concatenate(places))], kinds)]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            kind = batch.column(0).type
            for own_id, text, trained in zip(*batch.columns):
                words = [*text.as_py().encode().lower().split(), END.encode()]
                places.append(np.fromiter(map(seen.__getitem__, words), np.uint32, len(words)))
                ids.append(own_id.as_py())
                training.append(trained.as_py())
                size += len(words)
                if size > limit:
                    yield taken()
                    ids, training, places, size, number = [], [], [], 0, number + 1
                    seen.clear()
        if ids:
            yield taken()

    columns = f"chunk long, tokens long, ids array<{id_type}>, lengths binary, training binary, words binary, places binary"
    return rows.select("doc_id", "text", "training").mapInArrow(encoded, columns)


class Runs:
    """Runs of 1 to ``order`` words in a chunk, by the token that each ends at.

    Token 0 is an END before the first text; every other text follows the END of the one before.
    """

    def __init__(self, chunk: dict, order: int) -> None:
        from xxhash import xxh64_intdigest

        lengths = unpacked(chunk["lengths"], np.uint32).astype(np.int64)
        words = unpacked(chunk["words"], np.uint64)[unpacked(chunk["places"], np.uint32)]
        words = np.r_[np.uint64(xxh64_intdigest(END.encode())), words]
        self.docs = np.repeat(np.arange(len(lengths)), lengths)
        self.training = np.r_[False, np.repeat(unpacked(chunk["training"], np.bool_), lengths)]
        before = np.r_[-1, np.arange(len(self.docs)) - np.repeat(np.cumsum(lengths) - lengths, lengths)]
        self.hashes = [words]
        #: Tokens that end a run of each length, which may start with the END before the text.
        self.ends = [np.arange(1, len(words))]
        self._found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in range(2, order + 1):
            last = self.hashes[-1]
            self.hashes.append(np.r_[np.uint64(0), (last[:-1] ^ last[:-1] >> np.uint64(31)) * _MIX + words[1:]])
            self.ends.append(np.flatnonzero(before >= size - 2))

    def kinds(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Different runs of ``size`` words, sorted, and which of them ends at each of ``ends``."""
        if size not in self._found:
            self._found[size] = np.unique(self.hashes[size - 1][self.ends[size - 1]], return_inverse=True)
        return self._found[size]

    def contexts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Kinds of runs of one word fewer, and which of them each of these runs starts with."""
        keys, places = self.kinds(size - 1)
        at = np.zeros(len(self.training), np.int64)
        at[self.ends[size - 2]] = places
        at[0] = at[-1]  # both are an END
        return keys, at[self.ends[size - 1] - 1]

    def asked(self, size: int, shared: list[np.ndarray]) -> np.ndarray:
        """Which of ``kinds`` other chunks may hold: those whose runs of one word fewer are all ``shared``."""
        ends, (keys, places) = self.ends[size - 1], self.kinds(size)
        if size < 3:
            return np.ones(len(keys), bool)
        others = np.zeros(len(keys), bool)
        others[places] = shared[size - 2][ends] & shared[size - 2][ends - 1]
        return others


def sent(
    step: int, parts: int, chunk: int, keys: np.ndarray, sums: np.ndarray, kinds: list[float] | None = None
) -> list[tuple]:
    """Rows with the sums (one row of the array for each key) for every partition of a step.

    ``kinds`` describes runs that the chunk has alone; it goes with the first row, which is always sent.
    """
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    return [
        (step * parts + i, chunk, packed_keys(keys[a:b]), packed(sums[a:b].T.ravel()), None if i else kinds)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
        if b > a or i == 0
    ]


def totals(rows: DataFrame, order: int, parts: int) -> DataFrame:
    """Answers to all chunks, from the totals of each key that they sent: ``counted`` or ``weighed``.

    ``alone`` tells which keys no other chunk sent; only runs that can be part of longer ones need it.
    """

    def summed(group: pa.Table) -> pa.Table:
        step = group["part"][0].as_py() // parts
        counts = step < order
        keys = [unpacked_keys(k) for k in group["keys"].to_pylist()]
        kind, width = (np.float64, 1) if counts else (np.float32, 3)
        sums = np.concatenate([unpacked(s, kind).reshape(width, -1) for s in group["sums"].to_pylist()], axis=1)
        found, places = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.stack([np.bincount(places, row, len(found)) for row in sums])
        answer = sums.astype(np.int64) if counts else weighed(sums)
        known = [k for k in group["kinds"].to_pylist() if k]
        kinds = np.sum([kinds_of(sums[0]), *known], axis=0).tolist() if counts else None
        alone = (np.bincount(places, minlength=len(found)) == 1) & (step < order - 1)
        cuts = np.cumsum([0, *map(len, keys)])
        rows = [
            (part, chunk, packed(answer[:, places[a:b]].ravel()), packed(alone[places[a:b]]), None if i else kinds)
            for i, (part, chunk, a, b) in enumerate(
                zip(group["part"].to_pylist(), group["chunk"].to_pylist(), cuts, cuts[1:])
            )
        ]
        return pa.Table.from_batches([batch_of(rows, _ANSWERS)])

    return rows.groupBy("part").applyInArrow(summed, ANSWERS)


def discounts(kinds: np.ndarray) -> np.ndarray:
    """Factor for runs seen 1 to DISCOUNTED times, from how many kinds were seen 1, 2, ... times.

    Good-Turing, scaled so that higher counts keep theirs. Where a small corpus gives no usable
    factor (not between 0 and 1), count r gets r / (r + 1).
    """
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = (DISCOUNTED + 1) * kinds[DISCOUNTED] / kinds[0]
        factors = ((r + 1) * kinds[1:] / (r * kinds[:-1]) - rest) / (1 - rest)
    return np.where((factors > 0) & (factors < 1), factors, r / (r + 1))


def kinds_of(counts: np.ndarray) -> list[float]:
    """How many kinds of runs were seen 1, 2, ... times, how many at all, and the sum of their counts."""
    seen = np.bincount(np.minimum(counts, DISCOUNTED + 2).astype(int), minlength=DISCOUNTED + 3)[1:]
    return [*map(float, seen[:-1]), float(seen.sum()), float(counts.sum())]


def weighed(sums: np.ndarray) -> np.ndarray:
    """log10 of each context's back-off weight, and of what the runs seen after it are multiplied by.

    The sums are the context's count, what discounts took from it, and the probability that words
    seen after it have with one word fewer before them. They come in single precision, so what is
    left below a millionth counts as nothing.
    """
    total, taken, lower = np.maximum(sums[0], 1), sums[1], sums[2]
    left = 1 - lower
    # What unseen runs get: the discounts, or one count where nothing was discounted; but none if
    # every word was seen after the context.
    spared = np.where(left > 1e-6, np.maximum(taken / total, 1 / (total + 1)), 0)
    unseen = np.log10(np.where(spared > 0, spared / np.maximum(left, 1e-6), 1))
    seen = np.log10((1 - spared) / (1 - taken / total))
    return np.where(sums[0] > 0, [unseen, seen], 0).astype(np.float32)


@dataclass
class Model:
    """The few numbers that every machine knows of the model."""

    order: int
    parts: int
    tokens: int
    words: int
    #: Discount factors for runs of two words, three words, ...
    factors: list[np.ndarray]

    def kept(self, size: int, counts: np.ndarray) -> np.ndarray:
        """Share of their counts that runs of ``size`` words keep."""
        return np.r_[0.0, self.factors[size - 2], 1.0][np.minimum(counts, DISCOUNTED + 1)]

    def answers(self, table: pa.Table) -> dict[int, np.ndarray]:
        """The answers to one chunk by step, in the order of its sorted keys.

        Counts have a second row: whether the run occurs in this chunk alone.
        """
        found = defaultdict(list)
        for part, data, alone in sorted(zip(*(table[name].to_pylist() for name in ("part", "totals", "alone")))):
            step = part // self.parts
            if step < self.order:
                found[step].append(np.stack([unpacked(data, np.int64), unpacked(alone, np.bool_)]))
            else:
                found[step].append(unpacked(data, np.float32).reshape(2, -1))
        return {step: np.concatenate(own, axis=1) for step, own in found.items()}

    def counts(self, runs: Runs, answers: dict[int, np.ndarray], longest: int) -> tuple[list, list]:
        """Counts of the runs of 1 to ``longest`` words that end at each token, and which other chunks hold too."""
        counts, shared = [], []
        for size in range(1, longest + 1):
            ends, (keys, places) = runs.ends[size - 1], runs.kinds(size)
            own = np.bincount(places, runs.training[ends], len(keys)).astype(np.int64)
            others = runs.asked(size, shared)
            own[others], alone = answers[size - 1]
            others[others] = alone == 0
            counts.append(np.zeros(len(runs.training), np.int64))
            shared.append(np.zeros(len(runs.training), bool))
            counts[-1][ends], shared[-1][ends] = own[places], others[places]
        for first in (counts[0], shared[0]):
            first[0] = first[-1]  # both are an END
        return counts, shared

    def context_sums(
        self, runs: Runs, size: int, score: np.ndarray, counts: list, shared: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """What the chunk adds to the sums of each context of its runs of ``size`` words; see ``weighed``.

        Also tells the contexts whose sums need other chunks. ``score`` is log10 of the probability
        of each token with one word fewer before it.
        """
        ends = runs.ends[size - 1]
        training, count = runs.training[ends].astype(float), np.maximum(counts[size - 1][ends], 1)
        keys, places = runs.contexts(size)
        # Each occurrence adds its part of what the run adds once.
        parts_of = [training, training * (1 - self.kept(size, count)), training * 10 ** score[ends] / count]
        others = np.zeros(len(keys), bool)
        others[places] = shared[size - 2][ends - 1] & (counts[size - 2][ends - 1] > 0)
        return np.array([np.bincount(places, part, len(keys)) for part in parts_of], np.float32), others

    def scores(self, runs: Runs, answers: dict[int, np.ndarray], order: int, counts: list, shared: list) -> np.ndarray:
        """log10 P(word | up to ``order`` - 1 words before) at each token."""
        score = np.log10(np.maximum(counts[0], 1) / (self.tokens + 1))
        for size in range(2, order + 1):
            ends = runs.ends[size - 1]
            sums, others = self.context_sums(runs, size, score, counts, shared)
            weights = weighed(sums.astype(float))
            weights[:, others] = answers[self.order + size - 2]
            unseen, seen = weights[:, runs.contexts(size)[1]].astype(float)
            own, context = counts[size - 1][ends], np.maximum(counts[size - 2][ends - 1], 1)
            known = np.log10(np.where(own > 0, own * self.kept(size, own) / context, 1)) + seen
            score[ends] = np.where(own > 0, known, unseen + score[ends])
        return score


def run_counts(chunks: DataFrame, order: int, parts: int) -> DataFrame:
    """How often each word and each pair of each chunk occurs in all training texts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                chunk = batch.slice(i, 1).to_pylist()[0]
                runs = Runs(chunk, min(order, 2))
                for size in range(1, min(order, 2) + 1):
                    keys, places = runs.kinds(size)
                    own = np.bincount(places, runs.training[runs.ends[size - 1]], len(keys))
                    yield batch_of(sent(size - 1, parts, chunk["chunk"], keys, own[:, None]), _SENT)

    numbers = chunks.select("chunk", "lengths", "training", "words", "places")
    return totals(numbers.mapInArrow(send, SENT), order, parts)


def context_weights(chunks: DataFrame, answers: DataFrame, model: Model, size: int) -> DataFrame:
    """Back-off weights of the contexts of runs of ``size`` words, and counts of runs one word longer."""

    def send(own: pa.Table, known: pa.Table) -> pa.Table:
        chunk = own.to_pylist()[0]
        runs, found = Runs(chunk, min(size + 1, model.order)), model.answers(known)
        counts, shared = model.counts(runs, found, size)
        score = model.scores(runs, found, size - 1, counts, shared)
        sums, others = model.context_sums(runs, size, score, counts, shared)
        keys = runs.contexts(size)[0][others]
        rows = sent(model.order + size - 2, model.parts, chunk["chunk"], keys, sums[:, others].T)
        if size < model.order:
            keys, places = runs.kinds(size + 1)
            count = np.bincount(places, runs.training[runs.ends[size]], len(keys))
            others = runs.asked(size + 1, shared)
            kinds = kinds_of(count[~others])
            rows += sent(size, model.parts, chunk["chunk"], keys[others], count[others, None], kinds)
        return pa.Table.from_batches([batch_of(rows, _SENT)])

    numbers = chunks.select("chunk", "lengths", "training", "words", "places").groupBy("chunk")
    known = answers.select("part", "chunk", "totals", "alone").groupBy("chunk")
    return totals(numbers.cogroup(known).applyInArrow(send, SENT), model.order, model.parts)


def fit(chunks: DataFrame, order: int) -> tuple[Model, DataFrame]:
    """The model of the training texts, and all that each chunk needs to know of it."""
    tokens = chunks.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    model = Model(order, tokens // PARTITION_TOKENS + 1, 0, 0, [])
    answers = None
    for size in range(1, order + 1):
        if size == 1:
            found = answers = stored(run_counts(chunks, order, model.parts), "run-counts")
        else:
            found = stored(context_weights(chunks, answers, model, size), "context-weights")
            answers = answers.union(found)
        sums = [F.sum(F.col("kinds")[i]) for i in range(DISCOUNTED + 3)]
        step = F.floor(F.col("part") / model.parts).alias("step")
        for runs, *kinds in found.where("kinds is not null").groupBy(step).agg(*sums).orderBy("step").collect():
            if runs == 0:
                model = replace(model, tokens=int(kinds[-1]), words=int(kinds[-2]))
            else:
                model = replace(model, factors=[*model.factors, discounts(np.array(kinds[: DISCOUNTED + 1]))])
    return model, answers


def score_documents(
    documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER
) -> DataFrame:
    """Score all documents by a model of those for which ``training`` (over ``doc_id``) holds.

    A word's probability depends on up to ``order`` - 1 words before it. Returns ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (words on their own, one added to each count) and ``score``, the model's log10
    probability of the text. A null text counts as empty: one token. Repeated rows and null ids
    keep their rows. Runs of words are told apart by 64 bits of a hash.
    """
    rows = texts(documents, id_col, text_col)
    chunks = chunks_of(rows.withColumn("training", F.coalesce(training, F.lit(False))))
    chunks = stored_by_key(chunks, "text_chunks", "chunk")  # the answers come to the chunks
    model, answers = fit(chunks, order)

    def scored(own: pa.Table, known: pa.Table) -> pa.Table:
        runs = Runs(own.drop_columns(["ids"]).to_pylist()[0], model.order)
        found = model.answers(known)
        counts, shared = model.counts(runs, found, model.order)
        score = model.scores(runs, found, model.order, counts, shared)
        ids, words = own["ids"].combine_chunks().flatten(), counts[0][1:]
        base = np.log10((words + 1) / (model.tokens + model.words + 1))
        total = lambda values: np.bincount(runs.docs, values, len(ids))
        columns = [ids, *(pa.array(total(v).astype(np.int64)) for v in (np.ones(len(words)), words > 0))]
        columns += [pa.array(np.full(len(ids), model.tokens)), pa.array(total(base)), pa.array(total(score[1:]))]
        return pa.table(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    known = answers.select("part", "chunk", "totals", "alone").groupBy("chunk")
    return chunks.drop("tokens").groupBy("chunk").cogroup(known).applyInArrow(
        scored,
        f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
