"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a policy (a named, versioned set of rules) is a
bit mask: applying it, comparing versions or asking what a policy would keep
without one of its rules needs no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import CONTINUATION, WHITE_SPACE, free_name

WINDOW = 8  # words in a passage that counts as repeated
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_echoes"]

# Rule name -> the measurements that fail it.  A rule's position is its bit, so new rules go at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "upper_case": "2 * n_upper > word_chars",
    "exclamations": "5 * n_marks > n_words",
    "word_length": "word_chars > 25 * n_words",
    "echoes": "3 * n_echoes > n_words",
}
# Policy version -> the rules that reject a document.
POLICIES = {
    "base": ["few_words", "repeated_passages"],
    "v1": ["few_words", "repeated_passages", "symbols", "repeated_lines"],
    "v2": list(RULES),
}
CURRENT = "v2"

_rng = np.random.default_rng(8)
_WEIGHTS = _rng.integers(0, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """True for each word inside a window of ``WINDOW`` words that its document holds twice or more.

    ``words`` holds a 64-bit hash per word and ``doc`` the number of its
    document, in order.  Windows never span two documents.
    """
    n = len(words) - WINDOW + 1
    covered = np.zeros(len(words), dtype=bool)
    if n < 2:
        return covered
    window = (doc[:n].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for k, weight in enumerate(_WEIGHTS):
        window += words[k : k + n] * weight
    whole = np.flatnonzero(doc[:n] == doc[WINDOW - 1 :])
    window = window[whole]
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    starts = whole[np.concatenate([order[1:][same], order[:-1][same]])]
    for k in range(WINDOW):
        covered[starts + k] = True
    return covered


def measure_texts(texts: Sequence[bytes | None]) -> pd.DataFrame:
    """The measurements of each UTF-8 text; null and empty texts measure zero throughout."""
    rows, hashes = [], []
    for text in texts:
        text = text or b""
        words = text.split()
        lines = [x for x in text.split(b"\n") if x.strip()]
        size = len(text)
        hashes.append(np.fromiter(map(hash, words), dtype=np.int64, count=len(words)))
        rows.append((
            len(words), len(text.translate(None, WHITE_SPACE + CONTINUATION)), size - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), 0, size - len(text.translate(None, UPPER)), text.count(b"!"), 0,
        ))
    out = pd.DataFrame(rows, columns=MEASURES, dtype="int64")
    if hashes:
        doc = np.repeat(np.arange(len(hashes)), [len(x) for x in hashes])
        words = np.concatenate(hashes).view(np.uint64)
        hit = repeated_words(words, doc)
        echo = doc[1:][(words[1:] == words[:-1]) & (doc[1:] == doc[:-1])]
        out["n_repeat_words"] = np.bincount(doc[hit], minlength=len(hashes)).astype("int64")
        out["n_echoes"] = np.bincount(echo, minlength=len(hashes)).astype("int64")
    return out


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measured(text: pd.Series) -> pd.DataFrame:
    return measure_texts(text)


def failure_bits(rules: Mapping[str, str] = RULES, measures: str | None = None) -> Column:
    """One long with bit ``i`` set if the ``i``-th rule fails; ``measures`` names a struct that holds the measurements."""
    bits = []
    for i, condition in enumerate(rules.values()):
        for m in MEASURES if measures else []:
            condition = condition.replace(m, f"`{measures}`.{m}")
        bits.append(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return reduce(Column.bitwiseOR, bits, F.lit(0).cast("long"))


def policy_mask(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the rules that ``policy`` names."""
    return sum(1 << list(rules).index(name) for name in set(policy))


def build_ledger(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """One row per document: doc_id, the measurements and ``failed_rules``.

    A null text measures like an empty one.  Repeated rows give repeated
    entries, and columns other than doc_id and text are not looked at.
    """
    found = docs.select("doc_id", _measured(F.col("text").cast("binary")).alias("m")).select("doc_id", "m.*")
    return found.withColumn("failed_rules", failure_bits(rules))


def passes(policy: Sequence[str], rules: Mapping[str, str] = RULES, failed: str = "failed_rules") -> Column:
    """True where no rule of ``policy`` failed."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Per policy and rule: documents the rule rejects, and those that only this rule rejects.

    The second figure is what the policy would keep without the rule.  The
    ledger is first counted by failure bits, so what is compared afterwards is
    one row per combination of rules, whatever the number of documents.
    """
    cases = [(name, rule, policy_mask(policy, rules), policy_mask([rule], rules)) for name, policy in policies.items() for rule in policy]
    case = F.explode(F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(c, ("policy", "rule", "mask", "bit"))]) for c in cases]))
    counts = ledger.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("n")).select("failed_rules", "n", case.alias("c"))
    hit = F.col("failed_rules").bitwiseAND(F.col("c.mask"))
    return counts.groupBy("c.policy", "c.rule").agg(
        F.sum(F.when(F.col("failed_rules").bitwiseAND(F.col("c.bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
        F.sum(F.when(hit == F.col("c.bit"), F.col("n")).otherwise(0)).alias("rejected_by_this_alone"),
    )


def keep_good(docs: DataFrame, policy: Sequence[str] = tuple(POLICIES[CURRENT]), rules: Mapping[str, str] = RULES) -> DataFrame:
    """Documents that ``policy`` accepts, with their own columns."""
    m, failed = free_name(docs, "measured"), free_name(docs, "failed_rules")
    bits = docs.withColumn(m, _measured(F.col("text").cast("binary"))).withColumn(failed, failure_bits(rules, m))
    return bits.where(passes(policy, rules, failed)).select(*docs.columns)
