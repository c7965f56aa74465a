"""Secret scans over every version of a text, kept as an incremental ledger.

Each version is addressed by the digest of its content, so a text that turns up
under many paths, or comes back later, is one blob.  The ledger notes which
rule versions have seen a blob; only pairs still open are scanned, and the
findings are joined back to every path that holds the blob.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import bounded_broadcast, free_name, stored


class Rule(NamedTuple):
    """A pattern whose ``group`` must be ``least`` characters long; a changed rule needs a new version."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


# A key runs from its BEGIN to its END line.  Where END is missing, it is the base64 that follows: long runs, then at most
# one shorter line.  Line ends may be written out as \n, as in JSON.  Possessive loops take no stack, however long the key.
_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_BREAK = r"\x20*+(?:\r?\n|(?:\\r)?\\n)\x20*+"
PRIVATE_KEY = (
    rf"-----BEGIN {_LABEL}(?:(?:[^-]++|-(?!----))*+-----END {_LABEL}"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+)*+"
    rf"(?:(?:\s|\\[rn])*+[A-Za-z0-9+/]{{20,}}+=*+)*+(?:{_BREAK}[A-Za-z0-9+/]++=*+(?![^\s\\\"']|\x20))?)"
)

RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, "AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", 1, "[0-9a-f]{16,}"),
    Rule("private_key", 2, PRIVATE_KEY),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


class Ledger(NamedTuple):
    """``scanned``: blob_id and the labels of its rules; ``findings``: blob_id, kind, version, start, stop."""

    scanned: DataFrame
    findings: DataFrame


def blob_id(text: Column) -> Column:
    """The content address of a text: its SHA-256 digest; null counts as an empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _matches(text: Column, rule: Rule) -> Column:
    """All matches of a rule in order, as the gap before each, its length and the length of its group.

    Matches do not say where they are, but the text between them does.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    group = lambda g: F.regexp_extract_all(text, pattern, F.lit(g))
    row = lambda gap, whole, part: F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), F.length(gap).alias("gap"), F.length(whole).alias("size"), (F.length(part) >= rule.least).alias("counts"))
    zipped = F.arrays_zip(gaps.alias("gap"), group(0).alias("whole"), group(rule.group).alias("part"))
    found = F.filter(zipped, lambda x: x["whole"].isNotNull())
    return F.when(text.rlike(rule.pattern), F.transform(found, lambda x: row(x["gap"], x["whole"], x["part"])))


def scan_blobs(blobs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Findings in ``blobs`` (blob_id, text, open: labels of the rules to run), in code points, the end exclusive."""
    nothing = F.array().cast("array<struct<kind:string,version:int,gap:int,size:int,counts:boolean>>")
    of_rule = [F.coalesce(F.when(F.array_contains("open", r.label), _matches(F.col("text"), r)), nothing) for r in rules]
    rows = blobs.select("blob_id", F.posexplode(reduce(lambda a, b: F.concat(a, b), of_rule, nothing)).alias("place", "m")).select("blob_id", "place", "m.*")
    so_far = Window.partitionBy("blob_id", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stop = F.sum(F.col("gap").cast("long") + F.col("size")).over(so_far)
    return rows.select("blob_id", "kind", "version", (stop - F.col("size")).alias("start"), stop.alias("stop"), "counts").where("counts").drop("counts")


def update_ledger(versions: DataFrame, ledger: Ledger | None = None, rules: Sequence[Rule] = RULES) -> Ledger:
    """Scan the texts of ``versions`` that some rule has not seen, and return the ledger with them.

    Only the column text is looked at.  A null text is an empty blob, and
    repeated texts are scanned once.
    """
    labels = F.array(*[F.lit(r.label) for r in rules]).cast("array<string>")
    texts = versions.select(blob_id(F.col("text")).alias("blob_id"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is None:
        texts = texts.withColumn("open", labels)
    else:
        seen = ledger.scanned.groupBy("blob_id").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        texts = texts.join(seen, "blob_id", "left").withColumn("open", F.array_except(labels, F.coalesce("seen", F.array().cast("array<string>")))).drop("seen")
    blobs = texts.where(F.size("open") > 0).dropDuplicates(["blob_id"])
    new = Ledger(
        stored(blobs.select("blob_id", F.col("open").alias("rules")), "secret-blobs"),
        stored(scan_blobs(blobs, rules), "secret-findings"),
    )
    return new if ledger is None else Ledger(ledger.scanned.unionByName(new.scanned), ledger.findings.unionByName(new.findings))


def spans_by_blob(findings: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """blob_id and ``spans``: its findings under these rules by start, then by the order of the rules."""
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.label, i)])
    rank = order[F.concat_ws("@", "kind", "version")]
    kept = findings.withColumn("rule", rank).where("rule is not null")
    return kept.groupBy("blob_id").agg(F.array_sort(F.collect_set(F.struct("start", "rule", "stop", "kind"))).alias("spans"))


def with_findings(docs: DataFrame, ledger: Ledger, column: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with an array ``column`` of the secrets in each text, null where there are none."""
    blob = free_name(docs, "blob_id")
    spans = bounded_broadcast(stored(spans_by_blob(ledger.findings, rules).toDF(blob, column), "secret-spans"))
    return docs.withColumn(blob, blob_id(F.col("text"))).join(spans, blob, "left").drop(blob)


def redact(docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in text replaced by ``mask``; n_chars, if there is one, follows."""
    spans = free_name(docs, "spans")
    text = F.col("text")
    start = F.struct(F.lit(0).cast("long").alias("done"), F.lit("").alias("out"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["done"] + 1).cast("int"), (span["start"] - state["done"]).cast("int"))
        out = F.when(span["start"] >= state["done"], F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["done"], span["stop"]).alias("done"), out.alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(text, (state["done"] + 1).cast("int"), F.length(text)))
    found = with_findings(docs, update_ledger(docs, rules=rules), spans, rules)
    clean = F.when(F.col(spans).isNull(), text).otherwise(F.aggregate(spans, start, add, rest))
    found = found.withColumn("text", clean)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(length))
    return found.select(*docs.columns)
