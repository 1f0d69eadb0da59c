"""Listing preparation, statistics, features, class metrics and models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sql_checks import assert_matches_sql
from tamis.functions import cleaning as C
from tamis.operators import ml as M
from tamis.operators import stats as S
from tamis.plans import listings as L

ORACLE = ["prepare_listings", "weekly_price_cutoff", "weekly_price_histogram",
          "weekly_price_density", "listing_correlations", "weekly_price_line",
          "listing_scores_long", "listing_amenity_vectors", "listing_term_counts",
          "listing_category_index", "score_confusion", "score_class_metrics"]


@pytest.mark.parametrize("query", ORACLE)
def test_against_sql(spark, sf001, query):
    assert_matches_sql(getattr(L, query)(spark, sf001), getattr(L, query.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("query", ["prepare_listings", "weekly_price_cutoff", "score_confusion",
                                   "listing_amenity_vectors"])
def test_odd_rows(spark, odd, query):
    assert_matches_sql(getattr(L, query)(spark, odd), getattr(L, query.upper() + "_SQL"), odd)


def test_score_class_edges(spark):
    df = spark.createDataFrame([(99.0,), (97.5,), (95.0,), (90.0,), (75.0,), (74.9,), (None,)], "s double")
    assert [r.c for r in df.select(C.score_class("s").alias("c")).collect()] == [0, 1, 2, 3, 4, 5, None]


def test_tag_lists(spark):
    df = spark.createDataFrame([('{TV,"Air conditioning",Wifi}',), ("{}",), (None,), ('{"Kids | toys",,x}',)],
                               "a string")
    got = [r.t for r in df.select(C.parse_tag_list("a").alias("t")).collect()]
    assert got == [["TV", "Air conditioning", "Wifi"], [], [], ["Kids | toys", "x"]]


def test_golden_class_metrics(spark):
    counts = [(0, 0, 770), (0, 3, 403), (1, 0, 437), (1, 3, 263), (2, 0, 513), (2, 3, 433),
              (3, 0, 540), (3, 3, 674), (4, 0, 223), (4, 3, 401), (4, 4, 1), (5, 0, 20), (5, 3, 61)]
    conf = spark.createDataFrame(counts, "label int, prediction int, n long")
    m = M.weighted_metrics(conf).first()
    assert round(m.weighted_f1, 6) == 0.204238
    assert round(m.weighted_recall, 6) == 0.304917
    assert round(m.weighted_precision, 6) == 0.285282


def test_metrics_agree_with_mllib(spark, sf001):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    pred = L.rule_predictions(spark, sf001).select(F.col("label").cast("double"),
                                                   F.col("prediction").cast("double"))
    mine = M.weighted_metrics(M.confusion_matrix(pred)).first()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert abs(ev.setMetricName("weightedRecall").evaluate(pred) - mine.weighted_recall) < 1e-9
    assert abs(ev.setMetricName("weightedPrecision").evaluate(pred) - mine.weighted_precision) < 1e-9
    assert abs(ev.setMetricName("f1").evaluate(pred) - mine.weighted_f1) < 1e-9


def test_split_is_keyed(spark, sf001):
    a = {r.listing_id: r.is_train for r in L.listing_split(spark, sf001).collect()}
    ids = spark.range(0, 20000).withColumnRenamed("id", "listing_id").repartition(7)
    b = {r.listing_id: r.is_train for r in M.keyed_split(ids, "listing_id", 0.9, 999).collect()}
    assert all(b[k] == v for k, v in a.items() if k in b)
    share = sum(b.values()) / len(b)
    assert abs(share - 0.9) <= 0.01


def test_approx_cutoff_rank(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    rows = L.reviewed(spark.read.parquet(f"{base}/listings.parquet")).select("weekly_price")
    values = sorted(r[0] for r in rows.collect())
    n = len(values)
    got = L.weekly_price_cutoff_approx(spark, base).first()
    assert got.n_before == n and got.q95_approx in values
    lo = values.index(got.q95_approx) + 1
    hi = n - values[::-1].index(got.q95_approx)
    assert any(abs(r - 0.95 * n) <= 0.01 * n for r in range(lo, hi + 1))


def test_exact_quantile_definition(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 3, 9, 7, 2, 8, 6, 4]], "v double")
    assert S.exact_quantile(df.repartition(3), "v", 0.95) == (10, 9.0)
    assert S.exact_quantile(df, "v", 0.5) == (10, 4.0)
    assert S.exact_quantile(df, "v", 0.3) == (10, 3.0)


@pytest.mark.parametrize("query", ["listing_price_model", "listing_score_model"])
def test_regression_beats_mean(spark, data_root, query):
    base = os.path.join(data_root, "sf0.1")
    pred = getattr(L, query)(spark, base)
    train, _ = L._split_prepared(spark, base)
    label = "weekly_price" if query == "listing_price_model" else "mean_score"
    mean = train.agg(F.avg(label)).first()[0]
    assert M.rmse(pred) < M.rmse(pred.withColumn("prediction", F.lit(mean)))
    if query == "listing_score_model":
        lo, hi = train.agg(F.min(label), F.max(label)).first()
        assert pred.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_classifier_beats_majority(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    pred = L.listing_class_model(spark, base)
    train, _ = L._split_prepared(spark, base)
    top = train.groupBy("score_class").count().orderBy(F.desc("count")).first()[0]
    acc = pred.where(F.col("label") == F.col("prediction")).count() / pred.count()
    base_acc = pred.where(F.col("label") == top).count() / pred.count()
    assert acc >= base_acc


def test_text_features_vocabulary(spark, sf001):
    rows = L.listing_text_features(spark, sf001)
    terms = {r.term for r in rows.select("term").distinct().collect()}
    assert 0 < len(terms) <= L.VOCAB_SIZE
    assert not terms & set(M.stop_words())


def test_tuned_price_model(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    pred = L.listing_price_model_tuned(spark, base)
    _, test = L._split_prepared(spark, base)
    assert pred.count() == test.count()
    train, _ = L._split_prepared(spark, base)
    mean = train.agg(F.avg("weekly_price")).first()[0]
    assert M.rmse(pred) < M.rmse(pred.withColumn("prediction", F.lit(mean)))


def test_tuned_score_model(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    pred = L.listing_score_model_tuned(spark, base)
    train, test = L._split_prepared(spark, base)
    assert pred.count() == test.count()
    mean = train.agg(F.avg("mean_score")).first()[0]
    assert M.rmse(pred) < M.rmse(pred.withColumn("prediction", F.lit(mean)))
    lo, hi = train.agg(F.min("mean_score"), F.max("mean_score")).first()
    assert pred.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_tuned_price_forest(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    pred = L.listing_price_forest_tuned(spark, base)
    train, test = L._split_prepared(spark, base)
    assert pred.count() == test.count()
    mean = train.agg(F.avg("weekly_price")).first()[0]
    assert M.rmse(pred) < M.rmse(pred.withColumn("prediction", F.lit(mean)))
