"""Quality rules against a plain word-by-word count on small made-up texts."""

import random

import pytest

from tripyard.llm import quality_rules as rules

SPACE = " \t\n\x0b\x0c\r"


def plain_measures(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in SPACE:
            words += [word] if word else []
            word = ""
        else:
            word += c
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(SPACE):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(hit)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = [None, "", " \n ", "a", "é b c d", "x\ny\nx\n\n\n x", "one two three four five six seven eight " * 3, "w " * 40, "##$ <a> | b" * 9]
    made += [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(40)]
    return made + [" ".join(str(i % 97) for i in range(30_000)), made[6]]


def test_measures_equal_a_plain_count(spark, texts):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in rules.build_ledger(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        if text is None or len(text) < 10_000:
            r = got[i]
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text), text


def test_policies_and_ablations_follow_the_bits(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "a b"), (None, "a b")], "doc_id long, text string")
    ledger = rules.build_ledger(docs).cache()
    rows = ledger.collect()
    names = list(rules.RULES)
    for r in rules.ablations(ledger).collect():
        mask, bit = rules.policy_mask(rules.POLICIES[r.policy]), 1 << names.index(r.rule)
        assert r.rejected == sum(bool(x.failed_rules & bit) for x in rows)
        assert r.rejected_by_this_alone == sum(x.failed_rules & mask == bit for x in rows)


def test_filter_keeps_columns_and_clean_rows(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, clean, 1, "a"), (1, clean, 1, "a"), (2, "short", 2, "b"), (None, clean, 3, None), (4, None, 4, "c")], "doc_id long, text string, measured int, FAILED_RULES string")
    kept = rules.keep_good(docs)
    assert kept.schema == docs.schema
    assert sorted(r.measured for r in kept.collect()) == [1, 1, 3]
    assert rules.keep_good(docs.limit(0)).count() == 0
