"""Fingerprints and near-duplicate components against plain versions, on small made-up rows."""

import random

import numpy as np
import xxhash

from tripyard.llm import simhash
from tripyard.llm.components import connected


def plain_components(nodes, links):
    root = {n: n for n in nodes}
    while True:
        old = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if old == root:
            return root


def plain_fingerprint(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [word] if word else []
            word = ""
        else:
            word += c.lower() if c < "\x7f" else c
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_a_plain_count():
    rng = random.Random(1)
    texts = [None, "", " ", "One", "one two", "É a B c", "a b c d"] + [" ".join(rng.choice("abCdé") for _ in range(n)) for n in range(30)]
    for text in texts + ["x y z " * 5000]:
        assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text), text


def test_search_finds_every_close_pair():
    rng = np.random.default_rng(2)
    for bits in (4, 10, 30):  # codes that differ in few places only, so groups are large
        codes = np.unique(rng.integers(0, 1 << bits, 300, dtype=np.uint64) << np.uint64(9))
        codes = codes[np.argsort(simhash.gray_rank(codes))]
        want = {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes)) if int(codes[i] ^ codes[j]).bit_count() <= 2}
        got = [p for a, b in simhash.search(codes, np.zeros(len(codes), dtype=np.int64), 2) for p in zip(a.tolist(), b.tolist())]
        assert len(got) == len(want) and set(got) == want


def test_links_connect_what_is_close(spark):
    rng = random.Random(3)
    codes = {0}
    for _ in range(40):
        code = rng.getrandbits(64)
        for _ in range(rng.randrange(12)):
            codes.add(code)
            for _ in range(rng.randrange(1, 4)):
                code ^= 1 << rng.randrange(64)
    codes = sorted(codes)
    want = plain_components(codes, [(a, b) for a in codes for b in codes if (a ^ b).bit_count() <= 2])
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    table = spark.createDataFrame([(signed(c),) for c in codes], "code long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_links(table).collect()]
    assert plain_components(codes, links) == want


def test_large_groups_are_dealt_out_again(spark):
    rng = random.Random(5)
    codes = {0b1011 << 60}
    while len(codes) < 300:  # all within a few bits of one code, so that blocks are shared by many
        code = 0b1011 << 60
        for _ in range(rng.randrange(2, 7)):
            code ^= 1 << rng.randrange(64)
        codes.add(code)
    close = {(a, b) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 2}
    want = plain_components(codes, close)
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    table = spark.createDataFrame([(signed(c),) for c in codes], "code long")
    for group in (40, 300):
        links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_links(table, group=group).collect()]
        assert plain_components(codes, links) == want


def test_block_masks_share_out_all_free_bits():
    for mask in (0, 0xFFFF, (1 << 63) | 5, (1 << 64) - 4):
        parts = simhash.block_masks(mask, 3)
        assert sum(p ^ mask for p in parts) == mask ^ ((1 << 64) - 1) and all(p & mask == mask for p in parts)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    chain = list(range(60))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(100, i) for i in range(101, 140)] + [(7000, 200), (200, 200), (7000, 200)]
    want = plain_components({n for x in links for n in x}, links)
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if n != r}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents_of_all_kinds(spark):
    words = [f"w{i}" for i in range(400)]
    near = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in range(0, 400, 40)]
    texts = near + ["short", None, "", " ", "short", "other words here"]
    docs = spark.createDataFrame([(50 - i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "lone", "y", 2), (34, "short", "z", 3)], "doc_id long, text string, fingerprint string, removed_id int")
    prints = {i: simhash.fingerprint(None if t is None else t.encode()) for i, t in [(50 - i, t) for i, t in enumerate(texts)] + [(34, "short")]}
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 2
    want = plain_components(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2])
    ids = {r.doc_id: r.component_id for r in rows}
    assert ids.pop(None) is None and ids == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, *sorted(set(want.values()))]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_rows_are_decided_one_by_one(spark):
    long, other = " ".join(f"w{i}" for i in range(300)), " ".join(f"v{i}" for i in range(300))
    lone = " ".join(f"u{i}" for i in range(300))
    rows = [(None, lone)] * 5 + [(1, long), (2, long), (2, other), (None, long)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id or -1, r.text) for r in kept) == sorted([(-1, lone), (1, long), (2, other)])
