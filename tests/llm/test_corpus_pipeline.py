"""The corpus pipeline on a small table.  All texts and secrets are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eodlake.llm.piece_encoding import decode_texts, load_pieces
from tests.llm.brute import ODD_TEXTS, documents

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def story(seed, n=60):
    rng = random.Random(seed)
    return [rng.choice(["river", "stone", "light", "winter", "garden", "letter", "silver"]) + str(rng.randrange(9**4)) for _ in range(n)]


@pytest.fixture()
def tables(spark, tmp_path):
    passage, copied = " ".join(story(1, 20)), story(2)
    rows = [
        (1, " ".join(copied), "en", "a", 1),
        (2, " ".join([*copied[:-1], "end"]), None, None, None),
        (3, "Quoted: " + passage, "en", "a", 1),
        (4, " ".join(story(3)) + " password=hunter2x9 ends", "en", "a", 1),
        (5, " ".join(story(4)), "de", None, None),
        (5, " ".join(story(4)), "de", None, None),
        (5, " ".join(story(5)), "de", None, None),
        (4, "Again: " + passage, "en", "a", 1),
        (None, " ".join(copied), "en", "a", 1),
        (6, None, "en", "a", 0),
        (7, "", "en", "a", 0),
        (8, "12 34", "en", "a", 5),
        (None, "no id here", "en", "a", 1),
    ]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_whole_pipeline(spark, tables):
    found = decode_texts(corpus_pipeline.run(spark, tables), load_pieces())
    got = {r.doc_id: r for r in found.collect()}
    # Both texts with id 5 stay; the quoted passage that shares id 4 goes alone.
    assert sorted(r.doc_id or 0 for r in found.collect()) == [0, 1, 4, 5, 5]
    assert got[None].text == "no id here"
    assert got[4].text == " ".join(story(3)) + " [SECRET] ends"
    assert got[4].n_chars == len(got[4].text) and got[1].n_chars == 1 and got[5].n_chars is None
    assert all(r.decoded == r.text for r in got.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_on_odd_rows(spark, tables, name, stage):
    docs = documents(spark, [*ODD_TEXTS, "plain words to keep"])
    kept = stage(spark, docs, tables)
    assert kept.columns[: len(docs.columns)] == docs.columns
    assert kept.filter("text = 'plain words to keep'").count() == 1
    wordless = docs.filter("text is null or trim(text) = ''").count()
    assert kept.count() >= docs.count() - (wordless + 1 if name == "language identification" else 0)
    assert stage(spark, docs.filter("false"), tables).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert stage(spark, unlabelled, tables).filter("text = 'plain words to keep'").count() == 1
