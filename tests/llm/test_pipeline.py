"""The stages on columns of any name, and the whole pipeline on a small table."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bizmetrics.llm import decontaminate, line_dedup, near_dedup, packing, quality, queries, tokens

CLASHING = ["text_key", "_text_key", "_id", "gone_id", "rejected_id", "_found", "row_key", "removed_lines", "found", "kept", "n"]


@pytest.mark.parametrize("stage", [
    quality.accepted, line_dedup.deduplicated, near_dedup.deduplicated,
    lambda docs: decontaminate.decontaminated(docs, docs.sparkSession.createDataFrame([(1, "a b c")], "item_id int, text string"))])
def test_stages_keep_columns_of_any_name(odd_docs, stage):
    plain = odd_docs.where("doc_id < 11")
    wide = plain.select("*", *[F.lit(name).alias(name) for name in CLASHING])
    rows = stage(wide).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in stage(plain).collect())
    assert all(r[name] == name for r in rows for name in CLASHING)


def test_long_runs_of_blanks_are_encoded(spark, tokenizer):
    bpe = tokens.load(tokenizer)
    for blank in (" ", "\n"):
        text = "one" + blank * 1_200_000 + "two"
        ids = tokens.encode(bpe, text)
        assert bpe.decode(ids.tolist()) == text
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert packing.packed(docs, tokenizer, with_ids=False).agg(F.sum("length")).first()[0] == len(ids) + 1


def test_pipeline_packs_what_its_stages_keep(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = packed.select("doc_id").distinct()
    assert 0 < kept.count() < docs.count() and kept.join(docs, "doc_id", "left_anti").isEmpty()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
    leaked = queries.benchmark_leaks(spark, folder).select("doc_id").distinct()
    assert kept.join(leaked, "doc_id").isEmpty()


def test_language_model_learns_from_no_held_out_text(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = queries.document_likelihood(spark, folder).collect()
    assert any(r.held_out for r in rows)
    assert {r.train_tokens for r in rows} == {sum(r.n_tokens for r in rows if not r.held_out)}
