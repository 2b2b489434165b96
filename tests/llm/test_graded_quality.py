import os
import random
from zlib import crc32

import numpy as np

from abiflow.llm.graded_quality import document_quality, graded, learn


def test_thresholds_are_ordered_and_weights_shared():
    pick = np.random.default_rng(1)
    grade = pick.integers(0, 4, 2000)
    owner = np.repeat(np.arange(2000), 3)
    bucket = np.clip(grade[owner] + pick.integers(-1, 2, 6000), 0, 3)
    model = learn(owner, bucket, np.ones(6000, np.float32), grade)
    assert (np.diff(model.thresholds) > 0).all() and (np.diff(model.weight[:4]) > 0).all()


def test_grades_and_odd_rows(spark):
    pick = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    text = lambda g: " ".join(pick.choices(words, k=40) + [("bad", "fair", "good")[g]] * 2)
    rated = spark.createDataFrame([(i, text(i % 3), i % 3) for i in range(900)], "doc_id long, text string, grade int")
    rows = [(1, text(0), 1), (2, text(1), 1), (3, text(2), 1), (3, None, 1), (None, "", 1), (4, "…", None)]
    found = graded(spark.createDataFrame(rows, "doc_id long, text string, kept int"), rated, rated).collect()
    assert [r["kept"] for r in found] == [False, False, True, False, False, False]
    assert found[0]["expected_grade"] < found[1]["expected_grade"] < found[2]["expected_grade"]
    assert all(list(r["p_at_least"]) == sorted(r["p_at_least"], reverse=True) for r in found)
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    assert graded(frame.limit(0), rated, rated).collect() == []
    assert [r["kept"] for r in graded(frame, rated.limit(0), rated).collect()] == [True, True, True, False, False, False]


def test_held_out_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    found = {r["doc_id"]: r["kept"] for r in document_quality(spark, root).collect()}
    unseen = [d for d in labels if crc32(str(d).encode()) % 4 == 2]
    clean = [found[d] for d in unseen if labels[d]["quality"] and not labels[d]["toxic"]]
    toxic = [found[d] for d in unseen if labels[d]["toxic"]]
    poor = [found[d] for d in unseen if not labels[d]["quality"]]
    assert np.mean(clean) > 0.97 and np.mean(toxic) < 0.1 and np.mean(poor) < 0.1
