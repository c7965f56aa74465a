"""Encoding against the tokenizers library, and the exact way back, on made-up strings."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tripyard.llm import bpe

PARTS = ["a", "b", "the", "é", "漢", "😀", " ", "  ", "\n", "\t", "'s", "'ve", "<|endoftext|>", "1", "23", "#", "!!", " ", "\u0085", "\x1c", "<|", "|>", "ing", "tion"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_of_any_size_join_to_the_exact_encoding(library):
    rng = random.Random(1)
    for piece in (1, 3, 8):
        codec = bpe.Codec(bpe.vocabulary_path(), piece)
        for _ in range(1500):
            text = "".join(rng.choice(PARTS[: rng.randrange(1, len(PARTS))]) for _ in range(rng.randrange(60)))
            assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_any_ids_decode_like_the_library(library):
    rng = random.Random(2)
    for _ in range(500):
        ids = [rng.randrange(50257) for _ in range(9)]
        assert bpe.codec(bpe.vocabulary_path()).decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_columns_round_trip(spark, library):
    texts = [None, "", "plain words", "a" * 50_000, "漢字" * 3000 + " " * 5000 + "x", "plain words", "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(2)
    path = bpe.vocabulary_path()
    rows = docs.withColumn("ids", bpe.encode(docs.text, path)).withColumn("back", bpe.decode("ids", path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.back == (r.text or "") and r.ids == library.encode(r.text or "", add_special_tokens=False).ids
    assert docs.limit(0).select(bpe.encode(docs.text, path)).count() == 0
