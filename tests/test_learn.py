"""Classifiers trained on the ledger's own labels beat the majority class on held-out rows."""

import os

import pandas as pd
from ledgerloom.operators import learn
from ledgerloom.sources.tables import Tables


def test_source_type_holdout_accuracy(spark, data_root):
    led = Tables(spark, os.path.join(data_root, "sf0.01")).ledger
    m = learn.holdout_accuracy(learn.learn_source_type(led)).first()
    assert m["n_test"] > 500 and m["accuracy"] > max(0.8, m["majority_rate"] + 0.2)


def test_learning_reads_the_rows_a_few_times_only(spark, data_root):
    led = Tables(spark, os.path.join(data_root, "sf0.001")).ledger
    spark.sparkContext.setJobGroup("learning", "learning")
    learn.learn_source_type(led).count()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("learning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 40


def test_text_features_are_runs_of_three_without_spaces_and_whole_words():
    rows, features, sizes = learn._text_features(pd.Series(["AB CD", "", "ABCD", "X\nY1"]))
    of = [features[rows == i].tolist() for i in range(4)]
    assert sizes.tolist() == [4, 0, 3, 3] and of[0][:2] == of[2][:2] and of[0][2:] != of[2][2:]
