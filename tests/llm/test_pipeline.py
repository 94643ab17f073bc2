"""The corpus pipeline over small tables that each test writes."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size int, wanted string"
WORDS = [f"word{k}" for k in range(60)]
PASSAGE = " ".join(f"quiz{k}" for k in range(12))


def tables(spark, folder, docs):
    spark.createDataFrame([(*row, None, None, None, "x") for row in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    items = [("q1", PASSAGE), ("q2", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(spark, folder):
    return sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect())


@pytest.mark.parametrize("lang", ["en", None])
def test_each_stage_drops_its_own_and_keeps_the_rest(spark, scratch_dir, lang):
    docs = [
        (1, " ".join(WORDS), lang), (2, " ".join(WORDS).upper(), lang),  # equal but for case
        (3, " ".join([*WORDS[:-1], "edited"]), lang),  # a near copy
        (4, f"before {PASSAGE} after", lang), (5, None, lang), (6, "", lang), (7, "12 !?", lang),
        (8, "a clean text", lang), (8, "a clean text", lang), (9, "long text " * 20_000, lang),
    ]
    assert ids(spark, tables(spark, os.path.join(scratch_dir, "t"), docs)) == [1, 8, 9]


def test_texts_in_no_language_of_the_corpus_go(spark, scratch_dir):
    made_up = [(k, f"these are number {k} of the plain words that we all know and read here", "en") for k in range(60)]
    made_up = [(k, text.replace("number", f"{WORDS[k][4:]} things{'ly' * (k % 7)}"), lang) for k, text, lang in made_up]
    foreign = [(100, "это совсем другой язык, которого здесь никто не знает", None), (101, "漢字だけの文章はここでは読めません。" * 3, None)]
    short = [(200, "Hi", None), (201, "Zyx!", None), (202, "we know that", None)]
    docs = [*made_up[:1], *made_up, *foreign, *short]
    folder = tables(spark, os.path.join(scratch_dir, "t"), docs)
    kept = corpus_pipeline.known_language(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(60), 200, 201, 202]


def test_an_empty_table_gives_no_rows(spark, scratch_dir):
    assert ids(spark, tables(spark, os.path.join(scratch_dir, "t"), [])) == []
