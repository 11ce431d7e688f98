"""Each stage of the corpus pipeline on what the stage before has kept, and the whole on odd tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root
from tidemark.llm import quality
from tidemark.llm.storage import load, stored
from tidemark.sources.tables import table_path

EXTRA = ["size", "taken", "first_slot", "source_target", "_id", "_version"]


@pytest.fixture(scope="module")
def kept(spark, small_dir):
    """The documents in front of the pipeline and behind each stage, with extra columns of clashing names."""
    docs = load(spark, small_dir, "documents").withColumns({c: F.lit("extra") for c in EXTRA})
    found = [docs]
    for name, stage in corpus_pipeline.STAGES:
        found.append(stored(stage(spark, found[-1], small_dir), "test-" + name.replace(" ", "-")))
    return found


def test_stages_keep_the_columns_and_drop_documents_only(kept):
    ids = [{r.doc_id for r in docs.select("doc_id").collect()} for docs in kept]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:])) and ids[-1]
    for docs in kept[:-1]:
        assert docs.columns == kept[0].columns
        assert docs.select(*EXTRA).distinct().collect() == [tuple(["extra"] * len(EXTRA))]
    assert kept[-1].where("taken <= 0 or taken > 2 * size").count() == 0


def test_quality_on_labels_it_has_not_seen(spark):
    """Some thousand labels are needed; with a hundred, as in the smallest tables, toxic documents pass."""
    tables = os.path.join(data_root(), "sf0.1")
    docs, labels = load(spark, tables, "documents"), load(spark, tables, "labels")
    model = quality.train_grades(quality.rated_documents(docs, labels.where("doc_id % 2 = 0")), "text", "grade", 3)
    stays = (quality.grade_chances(model)[1] >= 0.5).cast("int")
    share = {(r.quality, r.toxic): r.share for r in docs.join(labels.where("doc_id % 2 = 1"), "doc_id")
             .groupBy("quality", "toxic").agg(F.avg(stays).alias("share")).collect()}
    assert share[1, 0] > 0.98
    assert max(share[0, 1], share[1, 1]) < 0.1 and share[0, 0] < 0.15


def test_short_benchmark_items_count(spark, tmp_path):
    rng = random.Random(9)
    words = lambda n: " ".join(f"w{rng.randrange(10_000)}" for _ in range(n))       # made up for the test
    leak = words(40)
    docs = spark.createDataFrame([(1, words(30) + " three short words " + words(5)), (2, words(50)), (3, words(9) + " " + leak),
                                  (4, None), (5, "")], "doc_id long, text string")
    spark.createDataFrame([("a", "Three short words!"), ("b", leak), ("c", None)], "item_id string, text string") \
        .write.parquet(table_path(str(tmp_path), "benchmark"))
    left = corpus_pipeline.drop_benchmark_documents(spark, docs, str(tmp_path))
    assert {r.doc_id for r in left.collect()} == {2, 4, 5}


def test_odd_tables_pass_through(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
