"""Held-out accuracy of the quality model on the labelled documents."""

import os

from ridematch.llm.queries import quality_scores
from ridematch.llm.quality_model import score_quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = quality_scores(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    good = [r.score for r in rows if r.quality == 1]
    bad = [r.score for r in rows if r.quality == 0]
    auc = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    print("auc", auc, len(rows))
    assert auc > 0.9


def test_without_labels_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, labels).collect()] == [0.5, 0.5]
