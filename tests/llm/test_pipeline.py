"""The stages in a row: what goes, what stays, and that clean rows pass unchanged."""

from pyspark.sql import functions as F

import corpus_pipeline
from tripyard.llm import decontamination, quality_rules, secrets, simhash
from tripyard.llm.common import read_texts


def test_every_decision_takes_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_texts(spark, folder)
    out = corpus_pipeline.run(spark, folder).cache()
    assert out.columns[: len(docs.columns)] == docs.columns and 50 < out.count() < docs.count()
    assert out.where(~F.col("exact") | (F.col("n_chars") != F.length("text"))).count() == 0
    assert out.where(F.col("text").rlike(secrets.RULES[2].pattern)).count() == 0
    assert decontamination.remove_contaminated(out, read_texts(spark, folder, "benchmark")).count() == out.count()
    good = simhash.drop_near_duplicates(quality_rules.keep_good(docs))
    good = decontamination.remove_contaminated(good, read_texts(spark, folder, "benchmark"))
    assert {r.doc_id for r in good.collect()} == {r.doc_id for r in out.collect()}


def test_stages_take_empty_and_odd_tables(spark, data_root):
    folder = f"{data_root}/odd"
    odd = read_texts(spark, folder).where("text is null or doc_id % 10 = 0")
    odd = odd.unionByName(odd.limit(5)).withColumn("token_id", F.lit(1))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, folder).columns[:6] == odd.columns
        assert stage(spark, odd, folder).count() <= odd.count()
        assert stage(spark, odd.limit(0), folder).count() == 0


def test_encoding_replaces_columns_of_its_names(spark, data_root):
    docs = spark.createDataFrame([(1, "some words", "old", 5)], "doc_id long, text string, Token_ids string, exact int")
    out = corpus_pipeline.encoding(spark, docs, data_root).first()
    assert out["exact"] is True and all(isinstance(i, int) for i in out["token_ids"])
