"""Linear score models, the rating forest and suggested prices on held-out listings."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tamis.functions import cleaning as C
from tamis.operators import ml as M
from tamis.plans import listings as L
from tamis.session import checkpoint_dir


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.1")


def beats_mean(pred, mean, prediction="prediction"):
    return M.rmse(pred, prediction=prediction) < M.rmse(pred.withColumn("mean", F.lit(mean)), prediction="mean")


def latest(spark, name):
    folder = checkpoint_dir(spark).removeprefix("file:")
    return max(glob.glob(f"{folder}/tamis-work/{name}-*"), key=os.path.getmtime)


def test_linear_score_models(spark, base):
    got = L.listing_score_linear(spark, base).cache()
    train, test = L._split_prepared(spark, base)
    assert got.count() == test.count() and got.dropna().count() == got.count()
    mean = train.agg(F.avg("mean_score")).first()[0]
    assert beats_mean(got, mean) and beats_mean(got, mean, "tuned_prediction")
    saved = latest(spark, "listing_score_linear")
    metrics = json.loads("".join(open(f).read() for f in glob.glob(f"{saved}/metrics/part-*")))
    assert metrics["tuned"]["test_rmse"] == pytest.approx(M.rmse(got, prediction="tuned_prediction"))
    assert metrics["tuned"]["vocabSize"] in (30, 45, 60, 75, 90) and metrics["tuned"]["regParam"] >= 0.1
    scored = PipelineModel.load(f"{saved}/tuned_model").transform(L.prepared_table(spark, base))
    assert scored.where("prediction is null or isnan(prediction)").count() == 0


def test_rating_forest(spark, base):
    got = L.listing_rating_model(spark, base).cache()
    rows = L.rated(L._listings(spark, base))
    split = M.keyed_split(rows, "listing_id", L.TRAIN_SHARE, L.SPLIT_SEED)
    low, high, mean = split.where("is_train").agg(F.min("label"), F.max("label"), F.avg("label")).first()
    assert got.count() == split.where("not is_train").count()
    assert got.where(~F.col("prediction").between(low, high)).count() == 0 and beats_mean(got, mean)


def test_suggested_prices_come_from_the_saved_model(spark, base):
    got = L.new_listing_prices(spark, base).cache()
    new = L.typed(L._listings(spark, base)).where("number_of_reviews is null or number_of_reviews = 0")
    assert got.count() == new.count() and got.where("suggested is null or isnan(suggested)").count() == 0
    path = spark.table(f"listing_price_model_{L.data_version(spark, base)}").first().path
    L.new_listing_prices(spark, base).count()
    assert spark.table(f"listing_price_model_{L.data_version(spark, base)}").first().path == path


@pytest.mark.parametrize("query", ["listing_score_linear", "listing_rating_model", "new_listing_prices", "listing_model_tuning"])
def test_odd_rows(spark, odd, query):
    assert getattr(L, query)(spark, odd).count() >= 0


def test_words_are_no_money(spark):
    df = spark.createDataFrame([("12d",), ("$nan",), ("Infinity",), ("$1,234.50",), ("7f",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(C.dollar_text("t")).collect()] == [None, None, None, 1234.5, None, None, None]
