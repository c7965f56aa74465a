"""Benchmark matches against a plain search for every window, on small made-up texts."""

import random
import re

from tripyard.llm import decontamination as dec


def plain(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(10, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for d in range(len(words) - size + 1):
                if words[d : d + size] == item[i : i + size]:
                    hit |= set(range(d, d + size))
                    names.add(str(name))
    return len(words), len(hit), names


def made_rows():
    rng = random.Random(5)
    words = ["a", "B", "the", "été", "x1", "of-it", "漢字"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, line(n)) for i, n in enumerate([12, 30, 10, 3, 0, 1, 15, 15])] + [(8, None), (8, "only here"), (9, "z " * 14)]
    items += [items[1], (1, items[6][1]), (7, items[6][1])]
    docs = [line(rng.randrange(30)) for _ in range(30)] + [None, "", "...", "z " * 50, items[1][1].upper().replace(" ", "\n")]
    docs += [line(8) + " " + items[i][1] + ", " + line(8) for i in (0, 1, 2, 6, 6)] + [line(3000)]
    return [(i, t) for i, t in enumerate(docs)], items


def test_matches_equal_a_plain_search(spark):
    docs, items = made_rows()
    left = spark.createDataFrame(docs, "doc_id long, text string")
    # One block, and several.
    for size in (dec.BLOCK_BYTES, 400):
        for kept in (items, [x for x in items if len((x[1] or "").split()) > 9]):
            tests = spark.createDataFrame(kept, "item_id long, text string")
            got = dec.with_matches(left, tests, "found", block_bytes=size).collect()
            for r in got:
                assert (r.found.n_words, r.found.n_hit, {m.item_id for m in r.found.matches}) == plain(r.text, kept)


def test_a_match_is_the_longest_one_and_says_where(spark):
    item = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, f"so {item} then {item[:40]}")], "doc_id long, text string")
    found = dec.with_matches(docs, spark.createDataFrame([(4, item)], "item_id long, text string"), "found").head().found
    assert [tuple(m) for m in found.matches] == [("4", 1, 25), ("4", 27, 12)]


def test_removal_keeps_clean_rows_and_columns(spark):
    item = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, item, 1), (None, item, 2), (3, "clean", 3), (3, "clean", 3), (None, None, 4)], "doc_id long, text string, found int")
    tests = spark.createDataFrame([(4, item)], "item_id long, text string")
    kept = dec.remove_contaminated(docs, tests)
    assert kept.schema == docs.schema and sorted(r.found for r in kept.collect()) == [3, 3, 4]
    assert dec.remove_contaminated(docs, tests.limit(0)).count() == 5
    assert dec.remove_contaminated(docs.limit(0), tests).count() == 0
