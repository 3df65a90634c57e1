"""The stages of the corpus pipeline on small documents made up for the test."""
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    long, other, passage, question = words(1, 80), words(2, 80), words(3, 30), words(4, 16)
    texts = [(0, long), (1, long + " more"), (1, other), (2, other + " again"), (3, long), (3, long), (None, words(5, 60)), (None, words(5, 60)),
             (4, f"{words(6, 40)} {passage}"), (5, f"{words(7, 40)} {passage} {words(8, 5)}"), (6, f"{words(9, 20)} {question} {words(10, 20)}"), (7, "123 456"), (8, None), (9, "")]
    spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in texts], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known, single, passages, clean, tokens = (stage for _, stage in corpus_pipeline.STAGES)
    left = known(spark, docs, folder)
    assert left.count() == 11 and left.columns == docs.columns
    left = single(spark, left, folder)
    # One of the four long texts, one of the two others (both ids 1 and 2 have one), one text without an id.
    assert left.count() == 6 and left.where("doc_id IS NULL").count() == 1 and left.columns == docs.columns
    cut = {r.doc_id: r for r in passages(spark, left, folder).collect()}
    assert len(cut) == 6 and len(cut[5].text.split()) == 45 == len(cut[4].text.split()) - 25 and cut[5].n_chars == len(cut[5].text)
    left = clean(spark, left, folder)
    assert left.count() == 5 and left.where("doc_id = 6").count() == 0
    assert all(r.ids for r in tokens(spark, left, folder).collect())


def test_the_whole_run(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "ids"] and out.count() == 5
