"""Secret scan over an incremental ledger of text blobs.

Every version of every document is addressed by its content. A ledger table records which blob
was scanned with which version of which rule, and what was found. A scan looks only at blobs and
rule versions that the ledger lacks, appends them, and joins the findings back to every document
that holds the blob. Scanning a corpus again costs hashing it; a new rule costs that rule alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.llm.corpus import texts
from rxflow.sinks import hadoop_path


@dataclass(frozen=True)
class Rule:
    """One kind of secret.

    ``pattern`` finds matches from the left without overlap; those whose group ``group`` is
    shorter than ``least`` are dropped. ``hint`` is a cheap pattern that every text with a match
    satisfies. Raise ``version`` with any change, so that stored findings are not reused.
    """

    name: str
    pattern: str
    hint: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGN = Rule(
    "assign",
    rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    rf"""{_NAMES}["']?\x20*[:=]""",
    group=2,
    least=8,
)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{12}", least=16)
# A run of hexadecimal digits is matched whole, so only runs of the least length need a look.
HEX = Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", r"[0-9a-f]{32}", least=32)
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", r"PRIVATE KEY-----")
HOST_TOKEN = Rule("host_token", r"gh[oprsu]_[A-Za-z0-9]{36,}", r"gh[oprsu]_[A-Za-z0-9]{36}")
CHAT_TOKEN = Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", r"xox[abprs]-")
# Tokens start where a run of their letters does, so that each run is read once.
SIGNED_TOKEN = Rule(
    "signed_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", r"eyJ[\w-]{8}", version=2
)

BASE_RULES = (ASSIGN, ACCESS, HEX)
RULES = (*BASE_RULES, PRIVATE_KEY, HOST_TOKEN, CHAT_TOKEN, SIGNED_TOKEN)

FINDINGS = "array<struct<rule: string, start: int, end: int>>"
LEDGER = f"blob_id string, rules array<string>, findings {FINDINGS}"


def find_secrets(text: Column, keys: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Findings of the rules whose keys ``keys`` lists, as rule key, start and end.

    Positions count code points; ``end`` is exclusive. Patterns are matched as ASCII.
    """

    @F.arrow_udf(FINDINGS)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        patterns = [(rule, re.compile(rule.pattern, re.ASCII).finditer) for rule in rules]
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for values, wanted in batches:
            found: dict[int, list[dict]] = {}
            for rule, matches in patterns:
                for i in pc.indices_nonzero(pc.match_substring_regex(values, rule.hint)).to_pylist():
                    if rule.key in wanted[i].as_py():
                        found.setdefault(i, []).extend(
                            {"rule": rule.key, "start": m.start(), "end": m.end()}
                            for m in matches(values[i].as_py())
                            if len(m[rule.group]) >= rule.least
                        )
            yield pa.array([found.get(i, []) for i in range(len(values))], kind)

    return scan(text, keys)


def read_ledger(spark, folder: str) -> DataFrame:
    """The ledger table; an absent one is empty."""
    path, files = hadoop_path(spark, folder)
    return spark.read.schema(LEDGER).parquet(folder) if files.exists(path) else spark.createDataFrame([], LEDGER)


def scan_documents(
    documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Scan what the ledger in folder ``ledger`` lacks, then return the findings of every document.

    Returns ``doc_id``, ``blob_id`` and ``findings`` (rule name, start, end; by start, then in the
    order of ``rules``), a row for each input row. A null text counts as empty; repeated rows and
    null ids keep their rows. One copy of each text is scanned: copies are dropped before the
    shuffle, so a text that a third of the documents share is sent once for each input split.
    """
    spark = documents.sparkSession
    keys = F.array(*(F.lit(rule.key) for rule in rules))
    paths = texts(documents, id_col, text_col).withColumn("blob_id", F.sha2("text", 256))

    known = read_ledger(spark, ledger).groupBy("blob_id").agg(F.flatten(F.collect_set("rules")).alias("known"))
    blobs = paths.groupBy("blob_id").agg(F.first("text").alias("text")).join(known, "blob_id", "left")
    unseen = blobs.select(
        "blob_id", "text", F.array_except(keys, F.coalesce("known", F.array().cast("array<string>"))).alias("rules")
    ).where(F.size("rules") > 0)
    unseen.select("blob_id", "rules", find_secrets(F.col("text"), F.col("rules"), rules).alias("findings")).write.mode(
        "append"
    ).parquet(ledger)

    order = F.create_map(*(F.lit(x) for i, rule in enumerate(rules) for x in (rule.key, i)))
    sortable = F.transform(
        F.filter("findings", lambda x: F.array_contains(keys, x["rule"])),
        lambda x: F.struct(x["start"].alias("start"), order[x["rule"]].alias("place"), x["end"].alias("end")),
    )
    names = F.array(*(F.lit(rule.name) for rule in rules))
    findings = (
        read_ledger(spark, ledger)
        .withColumn("findings", sortable)
        .where(F.size("findings") > 0)
        .groupBy("blob_id")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings"))
        .withColumn(
            "findings",
            F.transform(
                "findings",
                lambda x: F.struct(names[x["place"]].alias("rule"), x["start"].alias("start"), x["end"].alias("end")),
            ),
        )
    )
    nothing = F.array().cast(FINDINGS)
    return paths.drop("text").join(findings, "blob_id", "left").select(
        "doc_id", "blob_id", F.coalesce("findings", nothing).alias("findings")
    )


def may_hold_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether some rule's hint occurs in a text; if none does, no rule finds anything."""

    @F.arrow_udf("boolean")
    def hinted(values: pa.Array) -> pa.Array:
        found = pa.array([False] * len(values))
        for rule in rules:
            found = pc.or_(found, pc.match_substring_regex(values, rule.hint))
        return found

    return hinted(text)


def redacted_documents(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced, found through the ledger in folder ``ledger``.

    Only the few rows whose text may hold a secret are joined with the findings; the rest stay
    where they are. Rows and columns are kept as they are otherwise, and null texts stay null.
    """
    found = scan_documents(documents, ledger, rules).where(F.size("findings") > 0)
    found = found.groupBy("blob_id").agg(F.first("findings").alias("_findings")).withColumnRenamed("blob_id", "_blob_id")
    text = F.coalesce("text", F.lit(""))
    suspect = documents.where(may_hold_secrets(text, rules))
    clean = documents.where(~may_hold_secrets(text, rules))
    joined = suspect.join(found, F.sha2("text", 256) == F.col("_blob_id"), "left")
    without = F.coalesce("_findings", F.array().cast(FINDINGS))
    changed = joined.withColumn("text", redact(F.col("text"), without)).select(*documents.columns)
    return clean.unionByName(changed)


def redact(text: Column, findings: Column, mark: str = "[SECRET]") -> Column:
    """The text with every found span replaced by ``mark``; overlapping spans get one mark.

    ``findings`` must be ordered by start, as ``scan_documents`` returns them.
    """
    begun = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.when(fresh, F.concat(done["text"], kept, F.lit(mark))).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(findings) > 0, F.aggregate(findings, begun, step, rest)).otherwise(text)
