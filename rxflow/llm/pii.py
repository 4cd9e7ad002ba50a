"""Personal data by boosted trees over candidate spans, in DataFrame and ML functions throughout.

Exact patterns with checks (address octets, card checksum, digit counts) give the spans that are
always reported. Two loose generators propose many more, overlapping spans: anything around an @
and any longer run of digits. Boosted trees judge each proposal by its format, its own checks and its
context. They learn from the exact spans which shapes and surroundings carry personal data, but do not
see what alone makes a pattern exact: the plus sign of a phone number and the letters allowed in an
address. So they also find numbers written without the sign and addresses with other letters, while
a card number with a wrong checksum stays one. A threshold calibrated on documents kept out of
learning selects what is reported besides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.llm.corpus import fold, stored, texts

# Possessive quantifiers and look-behinds change no match; they keep long runs linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTETS = r"^0*(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.0*(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}$"
#: Kinds that are always reported, in the order of reports.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Generators of proposals: kind, what a text must contain, pattern.
PROPOSALS = (
    ("address", "@", r"(?:(?<![^\s@])|\G)[^\s@]++@[^\s@]++"),
    ("number", "[0-9]", r"\+?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+"),
)
CONTEXT_WORDS = r"(?i)\b(?:phone|tel|call|fax|mobile|cell|card|visa|account|iban|ssn|e-?mail|contact|write|address|ip)\b"

#: Proposals that the trees learn from at most, those least by a hash of their text and place; the folds of
#: documents, one of which calibrates; and the share of right ones the threshold must reach there.
MOST_TRAINING, FOLDS, PRECISION = 50_000, 5, 0.98

#: Matches whose positions are added up one after the other; see ``matches``.
BLOCK = 256

SPANS = "array<struct<kind: string, start: int, end: int>>"


def matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern from the left, as structs of value, start and end in code points.

    Splitting gives the gaps between the matches; their lengths add up to the positions. Matches are
    taken in blocks, each from the position where the one before ends: appending to one long array
    would copy it for every match.
    """
    gaps = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<value: string, start: int, end: int>>")

    def width(total: Column, pair: Column) -> Column:
        return total + pair["gap"] + F.length(pair["value"])

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(pair["value"].alias("value"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    def placed(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("at"), none.alias("spans")), step, lambda done: done["spans"])

    def added(starts: Column, block: Column) -> Column:
        return F.array_append(starts, F.aggregate(block, F.element_at(starts, -1), width))

    def all_placed(blocks: Column) -> Column:
        return F.flatten(F.zip_with(blocks, F.slice(F.aggregate(blocks, F.array(F.lit(0)), added), 1, F.size(blocks)), placed))

    def in_blocks(pairs: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(pairs) / BLOCK).cast("int"))
        return F.transform(numbers, lambda i: F.slice(pairs, i * BLOCK + 1, BLOCK))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return once(once(pairs, in_blocks), all_placed)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def passes_checksum(digits: Column) -> Column:
    """Luhn check: from the right, every second digit counts doubled, with its digits added."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d).otherwise(F.translate(d, "123456789", "246813579")))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d.cast("int")) % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans of the exact kinds, by kind and then start. Matches that fail their check are dropped."""
    digits = lambda value: F.regexp_replace(value, "[^0-9]", "")
    checks = {
        "email": (EMAIL, text.contains("@"), lambda v: F.lit(True)),
        "ip": (IP, text.rlike(r"[0-9]\.[0-9]"), lambda v: v.rlike(OCTETS)),
        "card": (
            CARD,
            text.rlike("[0-9][ -]?[0-9]"),
            lambda v: F.when(F.length(digits(v)).between(13, 19), passes_checksum(digits(v))).otherwise(False),
        ),
        "phone": (PHONE, text.contains("+"), lambda v: F.length(digits(v)).between(9, 15)),
    }

    def spans(kind: str) -> Column:
        pattern, possible, check = checks[kind]
        found = F.filter(matches(text, pattern), lambda m: check(m["value"]))
        named = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(possible, named).otherwise(F.array().cast(SPANS))

    return F.concat(*map(spans, BASE_KINDS))


def proposals(text: Column) -> Column:
    """Spans of the loose generators with their value and the text around them."""

    def seen(kind: str):
        def one(m: Column) -> Column:
            first = F.greatest(m["start"] - 30, F.lit(0))
            return F.struct(
                F.lit(kind).alias("kind"),
                m["start"].alias("start"),
                m["end"].alias("end"),
                m["value"].alias("value"),
                F.substring(text, first + 1, m["start"] - first).alias("before"),
                F.substring(text, m["end"] + 1, F.lit(3)).alias("after"),
            )

        return one

    kind = "array<struct<kind: string, start: int, end: int, value: string, before: string, after: string>>"
    return F.concat(
        *(
            F.when(text.rlike(needed), F.transform(matches(text, pattern), seen(name))).otherwise(F.array().cast(kind))
            for name, needed, pattern in PROPOSALS
        )
    )


def features() -> dict[str, Column]:
    """Format, checks and context of a proposal in columns ``value``, ``before`` and ``after``.

    A leading plus sign is left out, and letters of all scripts count alike.
    """
    body = F.regexp_replace("value", r"^\+", "")
    digits = F.regexp_replace("value", "[^0-9]", "")
    count = lambda pattern: F.size(F.regexp_extract_all(body, F.lit(pattern), F.lit(0))).cast("double")
    flag = lambda condition: condition.cast("double")
    card = F.when(F.length(digits).between(13, 19), passes_checksum(digits)).otherwise(False)
    return {
        "length": F.length(body).cast("double"),
        "digits": F.length(digits).cast("double"),
        "letters": count(r"\p{L}"),
        "dots": count(r"\."),
        "blanks": count(r"[\x20()]"),
        "dashes": count("[-/]"),
        "groups": count("[0-9]+"),
        "first_group": F.length(F.regexp_extract(body, "[0-9]+", 0)).cast("double"),
        "last_group": F.length(F.regexp_extract(body, "[0-9]+$", 0)).cast("double"),
        "checksum": flag(card),
        "octets": flag(body.rlike(OCTETS)),
        "domain": flag(body.rlike(r"@[\p{L}0-9-]+\.\p{L}")),
        "word_before": flag(F.col("before").rlike(CONTEXT_WORDS)),
        "open_before": flag(F.col("before").rlike(r"(^|\s)$")),
        "open_after": flag(F.col("after").rlike(r"^($|[\s.,;:!?])")),
    }


def calibrated(judged: DataFrame) -> float | None:
    """Probability from which on PRECISION of the proposals are right; None if there is none.

    It lies halfway between the least probability that can be let in and the next lower one that
    occurs. Only a count for each hundredth of probability goes to the driver.
    """
    cell = F.floor(F.col("probability") * 100)
    rows = judged.groupBy(cell.alias("cell")).agg(F.count("*").alias("n"), F.sum("label").alias("right")).collect()
    rows.sort(key=lambda row: -row["cell"])
    total = right = 0
    best = None
    for row, lower in zip(rows, [*(row["cell"] for row in rows[1:]), None]):
        total, right = total + row["n"], right + row["right"]
        if right >= PRECISION * total:
            best = (row["cell"] + (row["cell"] if lower is None else lower + 1)) / 200
    return best


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) for each row.

    Exact spans come first, by kind and start; then proposals that the trees select and that
    touch no exact span. A null text counts as empty, and repeated rows and null ids keep their
    rows. If all proposals are right or all wrong, there is nothing to learn and only exact spans
    are reported.
    """
    text = F.col("text")
    rows = texts(documents, id_col, text_col).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", base_spans(text).alias("base"), proposals(text).alias("proposals")
    )
    rows = stored(rows, "personal-data")
    touching = F.exists("base", lambda b: (b["start"] < F.col("end")) & (F.col("start") < b["end"]))
    proposed = (
        rows.where(F.size("proposals") > 0)
        .select("row", fold("doc_id", FOLDS).alias("fold"), "base", F.inline("proposals"))
        .select(
            "row",
            "fold",
            "kind",
            "start",
            "end",
            touching.cast("double").alias("label"),
            F.xxhash64("value", "before", "start").alias("order"),
            *(c.alias(n) for n, c in features().items()),
        )
    )
    proposed = VectorAssembler(inputCols=list(features()), outputCol="features").transform(proposed)
    training = proposed.where("fold > 0").select("label", "features", "order")
    training = stored(training.orderBy("order").limit(MOST_TRAINING).select("label", "features"), "proposals")
    selected = None
    if training.select("label").distinct().count() == 2:
        trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(training)
        judged = trees.transform(proposed).withColumn("probability", vector_to_array("probability")[1])
        threshold = calibrated(judged.where("fold = 0"))
        if threshold is not None:
            span = F.struct("kind", "start", "end")
            selected = judged.where((F.col("probability") >= threshold) & (F.col("label") == 0)).groupBy("row")
            selected = selected.agg(F.array_sort(F.collect_list(span)).alias("more"))
    if selected is None:
        return rows.select("doc_id", F.col("base").alias("spans"))
    more = F.coalesce("more", F.array().cast(SPANS))
    return rows.join(selected, "row", "left").select("doc_id", F.concat("base", more).alias("spans"))
