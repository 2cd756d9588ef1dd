"""Customer scoring and classifier jobs over a folder of landed tables: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.plans import customers as cu
from citypulse.plans import models
from citypulse.plans.forests import save_forest
from citypulse.session import work_dir
from citypulse.sources.sinks import overwrite_table, write_delimited
from citypulse.sources.tables import read_table


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_customers")


def fuzzy_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.fuzzy_memberships(cu.distinct_customers(_customers(spark, data_dir)))


def fuzzy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.fuzzy_scores(cu.distinct_customers(_customers(spark, data_dir)))


def crisp_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.crisp_scores(cu.distinct_customers(_customers(spark, data_dir)))


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score per customer, also written as a delimited file with a header."""
    scored = cu.score_customers(_customers(spark, data_dir))
    path = os.path.join(work_dir(spark, "scored_customers"), "csv")
    write_delimited(scored, path)
    return spark.read.schema(scored.schema).option("header", True).csv(path)


def campaign_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.campaign_profit(_customers(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.top_customers(_customers(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.confusion_matrix(cu.distinct_customers(_customers(spark, data_dir)))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.accuracy(cu.distinct_customers(_customers(spark, data_dir)))


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.knn_classify(_customers(spark, data_dir))


def rebalance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.rebalance_classes(_customers(spark, data_dir))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save the model, write test predictions as a delimited file, return them."""
    model, pred = models.decision_tree(_customers(spark, data_dir))
    out = work_dir(spark, "decision_tree")
    models.save_model(model, os.path.join(out, "model"))
    path = os.path.join(out, "predictions")
    write_delimited(pred, path)
    return spark.read.schema(pred.schema).option("header", True).csv(path)


def decision_tree_rebalanced(spark: SparkSession, data_dir: str) -> DataFrame:
    model, pred = models.decision_tree_rebalanced(_customers(spark, data_dir))
    models.save_model(model, os.path.join(work_dir(spark, "decision_tree_rebalanced"), "model"))
    return pred


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    forest, coding, pred = models.random_forest(_customers(spark, data_dir))
    save_forest(spark, forest, coding, os.path.join(work_dir(spark, "random_forest"), "model"))
    return pred


def bagged_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.bagged_trees(_customers(spark, data_dir))[1]


def cross_validate_bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of bagged trees; the accuracy of each fold, and over all, is written beside them."""
    out = work_dir(spark, "cross_validate_bagging")
    overwrite_table(models.cross_validate_bagging(_customers(spark, data_dir)), os.path.join(out, "predictions"))
    found = spark.read.parquet(os.path.join(out, "predictions"))
    right = F.avg((F.col("decision") == F.col("predicted")).cast("double")).alias("accuracy")
    folds = found.groupBy("repeat", "fold").agg(right)
    overwrite_table(folds.unionByName(folds.agg(F.avg("accuracy").alias("accuracy")), allowMissingColumns=True),
                    os.path.join(out, "accuracy"))
    return found


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.tune_random_forest(_customers(spark, data_dir))


def model_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _customers(spark, data_dir)
    return models.model_accuracy_report({
        "decision_tree": models.decision_tree(c)[1],
        "random_forest": models.random_forest(c)[2],
        "bagged_trees": models.bagged_trees(c)[1],
        "knn_classify": models.knn_classify(c),
    })


def plan_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the next campaign, by decisions that a tree predicts; saves the tree and a profit report."""
    customers, out = _customers(spark, data_dir), work_dir(spark, "campaign")
    model, predictions = models.decision_tree(customers)
    models.save_model(model, os.path.join(out, "model"))
    overwrite_table(cu.rank_campaign(predictions, customers), os.path.join(out, "plan"))
    plan = spark.read.parquet(os.path.join(out, "plan"))
    overwrite_table(cu.campaign_outcome(plan, customers), os.path.join(out, "report"))
    return plan
