"""Each stage of the corpus pipeline on made-up documents, some with equal, missing or clashing columns."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clinicflow.llm import toxicity

WORDS = [f"{a}{b}" for a in ("ma", "to", "ri", "sel", "ku") for b in ("len", "dor", "vi", "nas", "pe", "gro", "ti")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed, n=120):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)).capitalize() + "."


@pytest.fixture
def stage(spark, tmp_path):
    """Runs a stage on rows written as Parquet, as the pipeline does."""
    def run(function, rows):
        path = str(tmp_path / "docs")
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("overwrite").parquet(path)
        sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
        return function(spark, spark.read.parquet(path), sf_dir)

    return run


def test_near_copies_keep_every_different_text(stage):
    rows = [(1, text(1), "en", "a", 1), (2, text(2), "en", "a", 1), (2, text(1), "en", "b", 1), (3, text(3), "en", "a", 1),
            (3, text(3), "en", "a", 1), (None, text(4), None, None, None), (None, text(5), "en", "a", 1), (None, text(3), "en", "a", 1),
            (9, None, "en", "a", 1), (8, "", "en", "a", 1)]
    got = [(r.doc_id, r.text) for r in stage(corpus_pipeline.without_near_copies, rows).collect()]
    assert Counter(got) == Counter([(1, text(1)), (2, text(2)), (3, text(3)), (None, text(4)), (None, text(5)), (8, "")])
    assert stage(corpus_pipeline.without_near_copies, []).count() == 0


def test_mix_takes_rows_without_ids(stage):
    rows = [(None if i % 3 else i // 9, text(i, 20 + i % 7), "en", "ab"[i % 5 == 0], 1) for i in range(300)]
    got = stage(corpus_pipeline.mixed, rows)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    got = got.collect()
    size, taken = Counter(), Counter()
    for r in rows:
        size[r[3]] += len(r[1].split())
    for r in got:
        taken[r.source] += len(r.text.split())
    assert max(Counter(r.text for r in got).values()) <= 3
    assert abs(taken["a"] - 5 / 7 * size.total()) < 60 and abs(taken["b"] - 2 / 7 * size.total()) < 60
    assert sum(r.doc_id is None for r in got) > 100
    assert sorted(got, key=str) == sorted(stage(corpus_pipeline.mixed, rows).collect(), key=str)


def test_outliers_go_and_texts_stay_in_place(stage):
    rows = [(i % 50 or None, text(i), "en", "a", 1) for i in range(300)]
    bad = [(1, "short", "en", "a", 1), (2, "again and " * 100, "en", "a", 1), (3, " ".join("W!X?Y#Z;" * 9 for _ in range(60)) + text(7), "en", "a", 1),
           (4, None, None, None, 1)]
    got = stage(corpus_pipeline.without_outliers, rows + bad)
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(r[:2] for r in rows)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_toxic_texts_go(stage, monkeypatch):
    monkeypatch.setattr(toxicity, "toxicity", lambda column, machine: machine)
    monkeypatch.setattr(corpus_pipeline.jobs, "fitted_toxicity", lambda spark, root: F.coalesce(F.col("text").contains("toxic"), F.lit(False)).cast("int"))
    rows = [(1, "toxic", "en", "a", 1), (None, "clean", "en", "a", 1), (1, None, "en", "a", 1)]
    assert sorted(str(r.text) for r in stage(corpus_pipeline.without_toxic, rows).collect()) == ["None", "clean"]


def test_packing_keeps_ids(stage):
    rows = [(2**60 + 1, text(1), "en", "a", 1), (None, text(2), "en", "a", 1), (None, None, "en", "a", 1)]
    got = stage(corpus_pipeline.packed, rows).collect()
    assert Counter(r.doc_id for r in got) == {2**60 + 1: 1, None: 2} and min(r.length for r in got) == 1
