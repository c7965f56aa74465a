"""Cross-parsing against a plain parser, and accuracy on documents held out from learning."""

import random

from pyspark.sql import functions as F

from tripyard.llm import language
from tripyard.llm.jobs import language_predictions


def plain_phrases(text, samples):
    count = 0
    for begin in range(0, len(text), language.STRETCH):
        part, i = text[begin : begin + language.STRETCH], 0
        while i < len(part):
            n = 1
            while i + n < len(part) and any(part[i : i + n + 1] in s for s in samples):
                n += 1
            i, count = i + n, count + 1
    return count


def test_phrases_equal_a_plain_parser():
    rng = random.Random(1)
    samples = [bytes(rng.choice(b"abc ") for _ in range(n)) for n in (60, 1, 200)]
    automaton = language.build_automaton(samples)
    texts = [bytes(rng.choice(b"abc ") for _ in range(n)) for n in (1, 2, 30, 512, 513, 2000)]
    got = language.entropies(texts, automaton)
    for text, bits in zip(texts, got):
        assert round(bits * len(text) / automaton.bits) == plain_phrases(text, samples)


def test_held_out_accuracy(spark, data_root):
    found = language_predictions(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right, n = found.join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).head()
    assert n > 150 and right > 0.97


def test_odd_rows(spark):
    rows = [(1, "hello there my friend", "en"), (2, "guten tag mein freund", "de"), (2, "guten tag mein freund", "de"), (3, None, "en"), (None, "x", None), (5, "", "fr"), (6, "123 !!", "de"), (7, "ÜBER " * 9000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs)
    assert set(model) == {"en", "de"}
    got = [r.p for r in docs.select(language.predict(docs, model).alias("p")).collect()]
    assert [g.lang for g in got[:4]] == ["en", "de", "de", "und"] and [g.lang for g in got[5:7]] == ["und", "und"]
    assert all(0 <= g.score <= 1 for g in got)
    signs = spark.createDataFrame([("½ ²",), ("①",), ("½ the",)], "text string")
    assert [r.p.lang == "und" for r in signs.select(language.predict(signs, model).alias("p")).collect()] == [True, True, False]
    assert docs.select(language.predict(docs, {}).alias("p")).where("p.lang != 'und'").count() == 0
    assert language.fit(docs.limit(0)) == {}


def test_copies_take_one_place_of_the_sample(spark):
    rows = [(i, "aaa bbb", "x") for i in range(200)] + [(200 + i, f"{w} {w}", "x") for i, w in enumerate(["ccc", "ddd", "eee"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    plain = language.build_automaton([language.letters(t) for t in ("aaa bbb", "ccc ccc", "ddd ddd", "eee eee")])
    assert language.fit(docs, rows=4)["x"].bits == plain.bits
