"""License scan: an Aho-Corasick automaton finds notice phrases and identifier tags in one pass.

Texts are reduced to lower-case words, over which the automaton looks for all phrases at once.
Where it meets an identifier tag, the licence expression after the tag is parsed by the
shunting-yard method and evaluated: ``and`` needs both sides, ``or`` either, ``with`` adds an
exception to a licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases whose places are counted, with the licence each names.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices, with the licence each names.
NOTICE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
}
TAG_WORDS = "spdx license identifier"
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
#: Licence families that identifiers are known by.
KNOWN = frozenset([*BASE_PHRASES.values(), *NOTICE_PHRASES.values(), "isc", "zlib", "unlicense"])
#: How sure a notice phrase makes us, and an identifier of an unknown licence.
NOTICE_SCORE, UNKNOWN_SCORE = 0.8, 0.5

#: Every byte that stands in no word becomes a space; letters are lower-cased before.
_WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

FOUND = "n_words: bigint, notices: array<struct<phrase: string, word: bigint>>, labels: array<string>, score: double"


def family(identifier: str) -> str:
    """Licence family of an identifier: ``Apache-2.0`` is apache, ``GPL-3.0-or-later`` gpl."""
    return re.sub(r"-\d.*$|\+$", "", identifier.lower())


def evaluate_expression(expression: str) -> tuple[frozenset[str], float] | None:
    """Families a licence expression names and how sure they are known; None if it is malformed.

    Operators bind as with, and, or; each is left-associative and written in either case.
    """
    values: list[tuple[frozenset[str], float]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        (right, sure_right), (left, sure_left) = values.pop(), values.pop()
        if operator == "with":  # the exception belongs to the licence and names none itself
            values.append((left, sure_left))
        else:
            values.append((left | right, (min if operator == "and" else max)(sure_left, sure_right)))

    operand_next = True
    for token in TOKEN.findall(expression):
        word = token.lower()
        if operand_next != (word not in _PRECEDENCE and word != ")"):
            return None
        if word == "(":
            waiting.append(word)
        elif word == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif word in _PRECEDENCE:
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= _PRECEDENCE[word]:
                apply(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            name = family(word)
            values.append((frozenset([name]), 1.0 if name in KNOWN else UNKNOWN_SCORE))
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return values[0]


def leading_expression(line: str) -> str:
    """The longest complete expression that a line starts with; a comment's end or prose may follow."""
    end, depth, operand_next = 0, 0, True
    for token in TOKEN.finditer(line):
        word = token[0].lower()
        if operand_next != (word not in _PRECEDENCE and word != ")") or (word == ")" and not depth):
            break
        depth += (word == "(") - (word == ")")
        operand_next = word == "(" or word in _PRECEDENCE
        if not operand_next and not depth:
            end = token.end()
    return line[:end]


def find_licenses(text: Column) -> Column:
    """What a text says about its licence, as one struct.

    ``n_words``: words (runs of letters, digits and non-ASCII characters); ``notices``: each
    phrase found with the number of its first word, from 0; ``labels``: sorted licences of
    notices and expressions; ``score``: how sure the surest of them is, 0 without any. A null or
    empty text has no words, notices or labels. What follows a complete expression on
    its line is passed over, as is a line that starts with none.
    """

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        phrases = BASE_PHRASES | NOTICE_PHRASES
        automaton = ahocorasick.Automaton()
        for phrase in [*phrases, TAG_WORDS]:
            automaton.add_word(f" {phrase} ", phrase)
        automaton.make_automaton()

        def found(value: str | None) -> dict:
            words = (value or "").encode().lower().translate(_WORD_BYTES).split()
            line = f" {b' '.join(words).decode('latin-1')} "
            hits = [(end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(line)]
            at, word, notices, labels, score = 0, 0, [], set(), 0.0
            for start, phrase in sorted(hits):
                word, at = word + line.count(" ", at, start), start
                if phrase in phrases:
                    notices.append({"phrase": phrase, "word": word})
                    labels.add(phrases[phrase])
                    score = max(score, NOTICE_SCORE)
            if any(phrase == TAG_WORDS for _, phrase in hits):
                for expression in TAG.findall(value):
                    if result := evaluate_expression(leading_expression(expression)):
                        labels |= result[0]
                        score = max(score, result[1])
            return {"n_words": len(words), "notices": notices, "labels": sorted(labels), "score": score}

        kind = pa.struct(
            [
                ("n_words", pa.int64()),
                ("notices", pa.list_(pa.struct([("phrase", pa.string()), ("word", pa.int64())]))),
                ("labels", pa.list_(pa.string())),
                ("score", pa.float64()),
            ]
        )
        for batch in batches:
            yield pa.array([found(value.as_py()) for value in batch], kind)

    return scan(text)
