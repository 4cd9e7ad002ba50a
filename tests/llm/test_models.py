"""Language model, personal data, outlier rules and decontamination against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import zlib
from pyspark.sql import functions as F

from rxflow.llm import decontaminate, katz, pii, queries


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


class PlainModel:
    """The back-off model by its definition, with all counts in one dictionary."""

    def __init__(self, texts: list[str], order: int) -> None:
        self.order, self.counts, self.after = order, Counter(), defaultdict(set)
        for text in texts:
            words = (b"\n", *words_of(text), b"\n")
            self.counts.update((w,) for w in words[1:])
            for size in range(2, order + 1):
                self.counts.update(zip(*(words[i:] for i in range(size))))
        kinds = Counter((len(run), n) for run, n in self.counts.items())
        self.factors = {k: katz.discounts(np.array([kinds[k, r] for r in range(1, 7)], float)) for k in range(2, order + 1)}
        self.tokens = sum(n for run, n in self.counts.items() if len(run) == 1)
        for run in self.counts:
            self.after[run[:-1]].add(run[-1])
        self.weights = {}

    def kept(self, run: tuple) -> float:
        n = self.counts[run]
        return n * self.factors[len(run)][n - 1] if n <= 5 else n

    def weight(self, context: tuple) -> tuple[float, float]:
        if context not in self.weights:
            total, words = self.counts[context], self.after[context]
            seen = sum(self.kept((*context, w)) for w in words) / total
            spared = max(1 - seen, 1 / (total + 1))
            left = 1 - sum(self.probability(context[1:], w) for w in words)
            self.weights[context] = spared / left, (1 - spared) / seen
        return self.weights[context]

    def probability(self, context: tuple, word: bytes) -> float:
        if not context:
            return max(self.counts[word,], 1) / (self.tokens + 1)
        if not self.after.get(context):
            return self.probability(context[1:], word)
        unseen, seen = self.weight(context)
        if self.counts[*context, word]:
            return self.kept((*context, word)) / self.counts[context] * seen
        return unseen * self.probability(context[1:], word)

    def score(self, text: str) -> float:
        words = (b"\n", *words_of(text), b"\n")
        return sum(
            math.log10(self.probability(words[max(i - self.order + 1, 0) : i], words[i])) for i in range(1, len(words))
        )


def letters(rng: random.Random, texts: int) -> list[str]:
    return [" ".join(rng.choices("a a a b b c d e f g h".split(), k=rng.randint(0, 12))) for _ in range(texts)]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_plain_model_whose_probabilities_add_up_to_one(spark, monkeypatch, order):
    monkeypatch.setattr(katz, "CHUNK_TOKENS", 40)
    monkeypatch.setattr(katz, "PARTITION_TOKENS", 100)
    rng = random.Random(2)
    texts = letters(rng, 60) + ["x y"] * 9  # a context that was never followed by anything else
    plain = PlainModel(texts, order)
    words = {run[0] for run in plain.counts if len(run) == 1} | {b"never seen"}
    for context in [c for c in plain.after if len(c) < order]:
        assert sum(plain.probability(context, w) for w in words) == pytest.approx(1)
    texts += [*letters(rng, 20), "new a b new new c", "y x"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row.doc_id: row.score for row in katz.score_documents(table, F.col("doc_id") < 69, order=order).collect()}
    assert found == {i: pytest.approx(plain.score(text), rel=1e-5) for i, text in enumerate(texts)}


def test_rare_words_keep_their_pairs_in_a_large_corpus(spark):
    texts = ["red fox", "blue whale", *["a b " * 300_000] * 4, "red fox", "red whale"]
    plain = PlainModel(texts[:6], 2)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row.doc_id: row.score for row in katz.score_documents(table, F.col("doc_id") < 6, order=2).collect()}
    assert found[6] == pytest.approx(plain.score("red fox"), rel=1e-5)
    assert found[7] == pytest.approx(plain.score("red whale"), rel=1e-5) and found[7] < found[6] - 1


def test_a_frequent_pair_is_asked_for_once_by_each_chunk(spark):
    rows = spark.createDataFrame([(i, "a b", True) for i in range(1000)], "doc_id int, text string, training boolean")
    answers = katz.run_counts(katz.chunks_of(rows.coalesce(1)), 2, 1).collect()
    found = [katz.unpacked(bytes(row.totals), np.int64).tolist() for row in answers]
    assert found == [[1000] * 3] * 2  # three words and three pairs, ends included


def test_discounts_follow_good_turing():
    kinds = np.array([1000, 400, 220, 150, 110, 85])
    rest = 6 * 85 / 1000
    expected = [((r + 1) * kinds[r] / (r * kinds[r - 1]) - rest) / (1 - rest) for r in range(1, 6)]
    assert np.allclose(katz.discounts(kinds), expected)
    assert np.allclose(katz.discounts(np.zeros(6)), [1 / 2, 2 / 3, 3 / 4, 4 / 5, 5 / 6])


def plain_personal_data(text: str) -> list[str]:
    digits = lambda value: re.sub("[^0-9]", "", value)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) <= 255),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    ]
    return [f"{k}:{m.start()}:{m.end()}" for k, p, right in kinds for m in re.finditer(p, text) if right(m[0])]


def test_trees_find_what_the_exact_patterns_miss(spark):
    """All numbers and addresses are made up."""
    rng = random.Random(8)
    number = lambda n: "".join(rng.choices("123456789", k=n))
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    texts = []
    for i in range(600):
        phone = f"{number(1)} {number(3)} {number(3)} {number(4)}"
        card = number(16)
        while luhn(card):
            card = number(16)
        name, other = ("".join(rng.choices("abcdefgh", k=rng.randint(2, 25))) for _ in range(2))
        texts.append([f"Please call +{phone} today.", f"Order {card} was sent.", f"Write to {name}@mail.example.com, or {other}@home now."][i % 3])
    missed = {1000: "Please call 1 555 234 9876 today.", 1001: "Write to ren\u00e9@mail.example.com, or not."}
    wrong = {1002: "Order 4111111111111112 was sent.", 1003: "Write to someone@home now."}
    rows = [*enumerate(texts), *missed.items(), *wrong.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: [text[s.start : s.end] for s in row.spans] for row in pii.find_personal_data(table).collect() for text in [dict(rows)[row.doc_id]]}
    assert found[1000] == ["1 555 234 9876"] and found[1001] == ["ren\u00e9@mail.example.com,"]
    assert not found[1002] and not found[1003]
    assert not any(found[i] for i in range(1, 600, 3))


def test_many_numbers_in_one_text_keep_their_places(spark):
    text = "\u00e9 12, " * 100_000 + "card 4111 1111 1111 1111"
    row = spark.createDataFrame([(text,)], "text string").select(pii.base_spans(F.col("text")).alias("spans")).first()
    assert [text[s.start : s.end] for s in row.spans] == ["4111 1111 1111 1111"]


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_items_shorter_than_a_shingle_leak_word_for_word(spark):
    items = [(1, "Paris is big"), (2, "paris IS big"), (3, "fox"), (4, " "), (5, "one two three four five")]
    texts = ["so paris is big and paris is big", "paris is not big", "a red fox", "", None, "one two three four five"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {tuple(row) for row in decontaminate.leaked_items(table, benchmark).collect()}
    assert found == {(0, 1, 1, 1.0), (0, 2, 1, 1.0), (2, 3, 2, 1.0), (5, 5, 0, 1.0)}
    kept = {row.doc_id for row in decontaminate.without_leaks(table, benchmark).collect()}
    assert kept == {1, 3, 4}
