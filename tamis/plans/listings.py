"""Jobs over scraped rental listings ``listings`` (every field as text).

``prepare`` types and defaults the fields, keeps reviewed listings with all
seven scores, trims weekly prices at the exact 95th percentile (taken before
the trim) and adds the mean score and its class. Statistics, text features,
category indexes and models all start from the prepared rows.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.functions import cleaning as C
from tamis.functions import text as T
from tamis.operators import aggregate as A
from tamis.operators import ml as M
from tamis.operators import ordering as O
from tamis.operators import relational as R
from tamis.operators import stats as S
from tamis.session import cut_lineage, read_table, work_dir
from tamis.sources import catalog, files

# Integer fields with the default used when the text is unreadable or missing.
INT_DEFAULTS = {"accommodates": 2, "bathrooms": 0, "bedrooms": 0, "beds": 0, "guests_included": 0}
RATING = "review_scores_rating"
SUB_SCORES = ["review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
              "review_scores_communication", "review_scores_location", "review_scores_value"]
SCORES = [RATING] + SUB_SCORES
TEXT_FIELDS = ["name", "summary", "description", "neighborhood_overview"]
CATEGORICAL = ["room_type", "property_type", "neighbourhood"]
PRICE_QUANTILE = 0.95
VOCAB_SIZE = 200
TERM_ROWS = 50  # training rows that must hold a term of the rating model
HIST_BINS = 20
DENSITY_POINTS = 50
MEASURES = ["accommodates", "bathrooms", "bedrooms", "beds", "guests_included", "price",
            "weekly_price", "cleaning_fee", "number_of_reviews", "mean_score"]
PREPARED_COLUMNS = ["listing_id", "accommodates", "bathrooms", "bedrooms", "beds",
                    "guests_included", "price", "weekly_price", "cleaning_fee",
                    "number_of_reviews", "text", "room_type", "property_type", "neighbourhood",
                    "amenities", "mean_score", "score_class"]
NUMERIC_FEATURES = ["accommodates", "bathrooms", "guests_included", "bedrooms", "beds",
                    "cleaning_fee"]
SPLIT_SEED = 999
TRAIN_SHARE = 0.9


def _listings(spark, base_dir):
    return read_table(spark, base_dir, "listings")


def typed(listings: DataFrame) -> DataFrame:
    """Typed and defaulted fields of every listing row."""
    price = C.dollar_text("price")
    return listings.select(
        "listing_id",
        *[C.to_int_part(c, d).alias(c) for c, d in INT_DEFAULTS.items()],
        price.alias("price"),
        F.coalesce(C.dollar_text("weekly_price"), price * F.lit(7.0)).alias("weekly_price"),
        F.coalesce(C.dollar_text("cleaning_fee"), F.lit(0.0)).alias("cleaning_fee"),
        C.to_int_part("number_of_reviews").alias("number_of_reviews"),
        C.join_text(*TEXT_FIELDS).alias("text"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        C.parse_tag_list("amenities").alias("amenities"),
        *[C.to_double(c).alias(c) for c in SCORES])


def reviewed(listings: DataFrame) -> DataFrame:
    """Typed rows with reviews, all seven scores and a weekly price (before the trim)."""
    cond = (F.col("number_of_reviews").isNotNull() & (F.col("number_of_reviews") != 0)
            & F.col("weekly_price").isNotNull())
    for s in SCORES:
        cond = cond & F.col(s).isNotNull()
    return typed(listings).where(cond)


def prepare(listings: DataFrame, exact: bool = True, keep_scores: bool = False) -> DataFrame:
    """Reviewed rows trimmed to ``0 < weekly_price < q95``, with mean score and class."""
    kept, _, _ = S.trim_upper_quantile(reviewed(listings), "weekly_price", PRICE_QUANTILE, exact)
    out = (kept.withColumn("mean_score", C.composite_score(RATING, SUB_SCORES))
           .withColumn("score_class", C.score_class("mean_score")))
    return out if keep_scores else out.select(*PREPARED_COLUMNS)


def prepare_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, reviewed, price-trimmed listings with mean score and class."""
    return prepare(_listings(spark, base_dir))


def data_version(spark: SparkSession, base_dir: str) -> str:
    """A name for the present state of the listings, from the files they are in."""
    files_now = _listings(spark, base_dir).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files_now.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)")), F.count(F.lit(1))).first()
    return f"{abs(int(state[0] or 0)) % 16**12:012x}_{state[1]}"


def prepared_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prepared listings, stored as a table once for all jobs that read them.

    The table belongs to the present state of the listings: once these change,
    the next job prepares and stores them anew.
    """
    name = f"prepared_listings_{data_version(spark, base_dir)}"
    if not spark.catalog.tableExists(name):
        catalog.create_table(spark, name, prepare(_listings(spark, base_dir)), not_null=["listing_id"])
    return spark.table(name)


def weekly_price_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 95th-percentile weekly price with counts before and after the trim."""
    rows = reviewed(_listings(spark, base_dir))
    n, cut = S.exact_quantile(rows, "weekly_price", PRICE_QUANTILE)
    kept = rows.where((F.col("weekly_price") > 0) & (F.col("weekly_price") < F.lit(cut))).count() \
        if cut is not None else 0
    return spark.createDataFrame([(n, cut, kept)], "n_before bigint, q95 double, n_kept bigint")


def weekly_price_cutoff_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate (fixed-memory) 95th-percentile weekly price and counts."""
    rows = reviewed(_listings(spark, base_dir))
    n, cut = S.approx_quantile(rows, "weekly_price", PRICE_QUANTILE)
    kept = rows.where((F.col("weekly_price") > 0) & (F.col("weekly_price") < F.lit(cut))).count() \
        if cut is not None else 0
    return spark.createDataFrame([(n, cut, kept)], "n_before bigint, q95_approx double, n_kept bigint")


def weekly_price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-bin histogram of log weekly price per room type."""
    return S.histogram(prepare_listings(spark, base_dir), F.log(F.col("weekly_price")),
                       ["room_type"], HIST_BINS)


def weekly_price_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of log weekly price on a 50-point grid."""
    return S.kernel_density(prepare_listings(spark, base_dir), F.log(F.col("weekly_price")),
                            DENSITY_POINTS)


def listing_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric listing measures."""
    return S.correlation_matrix(prepare_listings(spark, base_dir), MEASURES)


def weekly_price_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of weekly price against guests accommodated."""
    return S.fit_line(prepare_listings(spark, base_dir), "accommodates", "weekly_price")


def listing_scores_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven review scores of every listing row, one row per score."""
    df = _listings(spark, base_dir).select(
        "listing_id", "last_scraped",
        *[C.to_double(c).alias(c.removeprefix("review_scores_")) for c in SCORES])
    return A.unpivot(df, ["listing_id", "last_scraped"],
                     [c.removeprefix("review_scores_") for c in SCORES], "score_name", "value")


def listing_amenity_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amenity counts per listing over the sorted vocabulary, as sparse rows."""
    rows = prepare_listings(spark, base_dir).select("listing_id", "amenities")
    per_row = rows.select("listing_id", F.explode(F.transform(
        F.array_distinct("amenities"),
        lambda t: F.struct(t.alias("tag"),
                           F.size(F.filter("amenities", lambda x: x == t)).alias("n")))).alias("_e"))
    counts = per_row.groupBy("listing_id", F.col("_e.tag").alias("tag")).agg(
        F.max("_e.n").cast("int").alias("n"))
    vocab = O.assign_ids(counts.select("tag").distinct(), [F.col("tag")], out="tag_index", start=0)
    return (counts.join(vocab, "tag")
            .select("listing_id", "tag", F.col("tag_index").cast("int").alias("tag_index"), "n"))


def term_documents(prepared: DataFrame) -> DataFrame:
    """Distinct (listing_id, text) documents with their terms."""
    docs = prepared.select("listing_id", "text").distinct()
    return docs.withColumn("terms", T.terms("text"))


def listing_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and tf-idf of the 200 most frequent terms per document."""
    docs = term_documents(prepare_listings(spark, base_dir))
    docs = docs.withColumn("_doc", F.monotonically_increasing_id())
    docs = cut_lineage(docs)
    n_docs = docs.count()
    per_doc = (docs.select("_doc", "listing_id", F.explode("terms").alias("term"))
               .groupBy("_doc", "listing_id", "term").agg(F.count(F.lit(1)).cast("int").alias("n")))
    totals = per_doc.groupBy("term").agg(F.sum("n").alias("_total"),
                                         F.count(F.lit(1)).alias("_df"))
    vocab = totals.orderBy(F.col("_total").desc(), F.col("term").asc()).limit(VOCAB_SIZE)
    joined = per_doc.join(F.broadcast(vocab), "term")
    idf = F.log((F.lit(n_docs) + 1) / (F.col("_df") + 1))
    return joined.select("listing_id", "term", "n", (F.col("n") * idf).alias("tfidf"))


def listing_text_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """MLlib text features: tokens, English and French stop words removed, the
    200 most frequent terms counted and weighted by inverse document frequency.

    Returned as sparse rows ``(listing_id, term, n, tfidf)``.
    """
    from pyspark.ml.feature import IDF
    docs = prepare_listings(spark, base_dir).select("listing_id", "text").distinct()
    tokens = M.remove_stop_words(M.tokenize(docs, "text", "_tokens"), "_tokens", "_terms")
    vocab = M.top_terms(tokens, "_terms", VOCAB_SIZE)
    counted = M.term_count_model(vocab, "_terms", "_tf").transform(tokens)
    weighted = IDF(inputCol="_tf", outputCol="_tfidf").fit(counted).transform(counted)
    # Counts and weights are read from the same row, so no row id or self-join is needed.
    return M.sparse_pairs(weighted, "listing_id", "_tf", "_tfidf", vocab)


def listing_category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per categorical column and value: count and one-hot index."""
    return M.category_index(prepare_listings(spark, base_dir), CATEGORICAL)


def listing_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 90/10 split of listing ids (hash of id and seed 999)."""
    ids = _listings(spark, base_dir).select("listing_id").distinct()
    return M.keyed_split(ids, "listing_id", TRAIN_SHARE, SPLIT_SEED)


def rule_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score class of each prepared row against the class of its rating alone."""
    prepared = prepare(_listings(spark, base_dir), keep_scores=True)
    return prepared.select(F.col("score_class").alias("label"),
                           C.score_class(RATING).alias("prediction"))


def score_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of the score class against the rating-only rule."""
    return M.confusion_matrix(rule_predictions(spark, base_dir))


def score_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support-weighted precision, recall and F1, and accuracy of the rating rule."""
    return M.weighted_metrics(score_confusion(spark, base_dir))


# --- models ---------------------------------------------------------------

def _split_prepared(spark: SparkSession, base_dir: str):
    prepared = prepared_table(spark, base_dir)
    split = M.keyed_split(prepared, "listing_id", TRAIN_SHARE, SPLIT_SEED)
    return split.where("is_train"), split.where("NOT is_train")


def _save_outputs(spark: SparkSession, name: str, predictions: DataFrame, metrics: dict,
                  models: dict[str, PipelineModel] | None = None) -> str:
    """Write label and prediction as CSV, the metrics as JSON, and models that score prepared listings."""
    target = work_dir(spark, name)
    files.write_csv(predictions.select("label", "prediction"), f"{target}/predictions", header=False)
    spark.createDataFrame([(json.dumps(metrics),)], "value string").write.text(f"{target}/metrics")
    for part, model in (models or {}).items():
        model.write().overwrite().save(f"{target}/{part}")
    return target


def labelled(rows: DataFrame, label: str) -> DataFrame:
    return rows.withColumn("label", F.col(label).cast("double"))


def fit_model(train: DataFrame, numeric: list[str], estimator, params: dict | None = None, **features) -> PipelineModel:
    """Features and model in one, fitted on ``train``, so that it scores prepared listings as they are."""
    learned = M.fit_features(train, CATEGORICAL, numeric, **features)
    model = estimator.fit(M.spread_rows(learned.transform(train).select("features", "label")), params or {})
    return PipelineModel([learned, model])


def predictions(model: PipelineModel, rows: DataFrame, *kept: str) -> DataFrame:
    return model.transform(rows).select("listing_id", "label", *kept, "prediction")


def errors_against_mean(pred: DataFrame, train: DataFrame) -> dict:
    """The test error, and that of always predicting the training mean."""
    mean = train.agg(F.avg("label")).first()[0]
    return {"test_rmse": M.rmse(pred), "baseline_rmse": M.rmse(pred.withColumn("prediction", F.lit(mean)))}


def _fit_regression(spark, base_dir, name, label, numeric, estimator, save_model):
    train, test = (labelled(side, label) for side in _split_prepared(spark, base_dir))
    model = fit_model(train, numeric, estimator, vocab_size=VOCAB_SIZE)
    pred = cut_lineage(predictions(model, test))
    target = _save_outputs(spark, name, pred, errors_against_mean(pred, train), {"model": model} if save_model else None)
    return pred, target


def listing_price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net linear model of weekly price; predictions for held-out listings."""
    from pyspark.ml.regression import LinearRegression
    lr = LinearRegression(regParam=0.01, elasticNetParam=0.8, tol=1e-8, maxIter=1000)
    pred, target = _fit_regression(spark, base_dir, "listing_price_model", "weekly_price",
                                   NUMERIC_FEATURES, lr, save_model=True)
    saved = spark.createDataFrame([(f"{target}/model",)], "path string")
    catalog.create_table(spark, f"listing_price_model_{data_version(spark, base_dir)}", saved)
    return pred


def new_listing_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """A suggested weekly price for every listing without reviews, from the saved price model.

    The model is fitted first only if none has been saved for these listings.
    """
    name = f"listing_price_model_{data_version(spark, base_dir)}"
    if not spark.catalog.tableExists(name):
        listing_price_model(spark, base_dir)
    model = PipelineModel.load(spark.table(name).first().path)
    new = typed(_listings(spark, base_dir)).where(F.coalesce("number_of_reviews", F.lit(0)) == 0)
    return model.transform(new).select("listing_id", "weekly_price", F.col("prediction").alias("suggested"))


def listing_score_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest regression of the mean score; predictions for held-out listings."""
    from pyspark.ml.regression import RandomForestRegressor
    rf = RandomForestRegressor(seed=SPLIT_SEED)
    return _fit_regression(spark, base_dir, "listing_score_model", "mean_score",
                           NUMERIC_FEATURES + ["weekly_price"], rf, save_model=False)[0]


def listing_class_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest classifier of the score class, with confusion counts and
    weighted metrics written beside the predictions."""
    from pyspark.ml.classification import RandomForestClassifier
    train, test = _split_prepared(spark, base_dir)
    features = M.fit_features(train, CATEGORICAL, NUMERIC_FEATURES + ["weekly_price"], VOCAB_SIZE)
    tr = features.transform(train).withColumn("label", F.col("score_class").cast("double"))
    te = features.transform(test).withColumn("label", F.col("score_class").cast("double"))
    model = RandomForestClassifier(seed=SPLIT_SEED, featuresCol="features", labelCol="label").fit(tr)
    pred = cut_lineage(model.transform(te).select(
        "listing_id", F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction")))
    confusion = M.confusion_matrix(pred).collect()
    metrics = M.weighted_metrics(M.confusion_matrix(pred)).first().asDict()
    metrics["confusion"] = [list(r) for r in confusion]
    _save_outputs(spark, "listing_class_model", pred, metrics)
    return pred


def best_point(train: DataFrame, numeric: list[str], estimator, grid: list[dict],
               vocab_sizes: list[int]) -> tuple[dict, int]:
    """Parameters and vocabulary size with the lowest error on held-out training listings."""
    errors = {}
    for size in vocab_sizes:
        learn = partial(M.fit_features, categorical=CATEGORICAL, numeric=numeric, vocab_size=size)
        for at, error in enumerate(M.holdout_errors(estimator, grid, train, "listing_id", learn)):
            errors[error, size, at] = grid[at]
    _, size, at = best = min(errors)
    return errors[best], size


def _tuned(spark: SparkSession, base_dir: str, name: str, label: str, numeric: list[str],
           estimator, grid, save_model: bool) -> DataFrame:
    """The best point of a 70/30 search, refit on all training rows and scored
    on the held-out listings: ``(listing_id, label, prediction)``."""
    train, test = (labelled(side, label) for side in _split_prepared(spark, base_dir))
    params, size = best_point(train, numeric, estimator, grid, [VOCAB_SIZE])
    model = fit_model(train, numeric, estimator, params, vocab_size=size)
    pred = cut_lineage(predictions(model, test))
    metrics = errors_against_mean(pred, train) | {p.name: v for p, v in params.items()}
    _save_outputs(spark, name, pred, metrics, {"model": model} if save_model else None)
    return pred


def listing_score_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear models of the mean score, one with set and one with tuned
    parameters; both predictions for held-out listings.

    The search covers penalty, mixing and the size of the text vocabulary.
    """
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.tuning import ParamGridBuilder
    train, test = (labelled(side, "mean_score") for side in _split_prepared(spark, base_dir))
    numeric = NUMERIC_FEATURES + ["weekly_price"]
    lr = LinearRegression(regParam=0.01, elasticNetParam=0.8, tol=1e-8, maxIter=1000)
    plain = fit_model(train, numeric, lr, vocab_size=VOCAB_SIZE)
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.1, 0.15, 0.2, 0.25, 0.3])
            .addGrid(lr.elasticNetParam, [0.01, 0.1, 0.5, 0.8]).build())
    params, size = best_point(train, numeric, lr, grid, [30, 45, 60, 75, 90])
    tuned = fit_model(train, numeric, lr, params, vocab_size=size)
    both = plain.transform(test).select(*test.columns, F.col("prediction").alias("plain"))
    pred = cut_lineage(predictions(tuned, both, "plain"))
    metrics = {"tuned": errors_against_mean(pred, train) | {p.name: v for p, v in params.items()} | {"vocabSize": size},
               "plain": errors_against_mean(pred.select("label", F.col("plain").alias("prediction")), train)}
    _save_outputs(spark, "listing_score_linear", pred, metrics, {"tuned_model": tuned, "plain_model": plain})
    return pred.select("listing_id", "label", F.col("plain").alias("prediction"), F.col("prediction").alias("tuned_prediction"))


def rated(listings: DataFrame) -> DataFrame:
    """Every listing with a readable rating and price, typed and defaulted, with all its text."""
    text = listings.withColumn("name", C.join_text("name", "space"))
    return labelled(typed(text), RATING).where("label is not null and price is not null")


def listing_rating_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest of the raw review rating over all rated listings;
    predictions for held-out ones.

    Text counts over every term found in at least 50 training rows, which may be none.
    """
    from pyspark.ml.regression import RandomForestRegressor
    split = M.keyed_split(cut_lineage(rated(_listings(spark, base_dir))), "listing_id", TRAIN_SHARE, SPLIT_SEED)
    train, test = split.where("is_train"), split.where("NOT is_train")
    forest = RandomForestRegressor(seed=SPLIT_SEED, numTrees=20, maxDepth=5)
    model = fit_model(train, NUMERIC_FEATURES + ["price"], forest, min_rows=TERM_ROWS, stop=M.stop_words(("english",)))
    pred = cut_lineage(predictions(model, test))
    _save_outputs(spark, "listing_rating_model", pred, errors_against_mean(pred, train), {"model": model})
    return pred


def listing_price_model_tuned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly-price linear model with penalty and mixing chosen by the
    hold-out search, scored on the held-out listings."""
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.tuning import ParamGridBuilder
    lr = LinearRegression(tol=1e-8, maxIter=1000)
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 1.0])
            .addGrid(lr.elasticNetParam, [0.2, 0.8]).build())
    return _tuned(spark, base_dir, "listing_price_model_tuned", "weekly_price", NUMERIC_FEATURES,
                  lr, grid, save_model=True)


def listing_price_forest_tuned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly-price random forest with depth and tree count chosen by the
    hold-out search (and scored on its own predictions), held-out listings."""
    from pyspark.ml.regression import RandomForestRegressor
    from pyspark.ml.tuning import ParamGridBuilder
    rf = RandomForestRegressor(seed=SPLIT_SEED)
    grid = ParamGridBuilder().addGrid(rf.maxDepth, [3, 5]).addGrid(rf.numTrees, [10, 20]).build()
    return _tuned(spark, base_dir, "listing_price_forest_tuned", "weekly_price", NUMERIC_FEATURES,
                  rf, grid, save_model=False)


def listing_score_model_tuned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mean-score random forest with depth and tree count chosen by the
    hold-out search, scored on the held-out listings."""
    from pyspark.ml.regression import RandomForestRegressor
    from pyspark.ml.tuning import ParamGridBuilder
    rf = RandomForestRegressor(seed=SPLIT_SEED)
    grid = ParamGridBuilder().addGrid(rf.maxDepth, [3, 5]).addGrid(rf.numTrees, [10, 20]).build()
    return _tuned(spark, base_dir, "listing_score_model_tuned", "mean_score",
                  NUMERIC_FEATURES + ["weekly_price"], rf, grid, save_model=False)


def listing_model_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid search with a 70/30 hold-out for the price models; one row per
    model and parameter point with its validation RMSE and the best marked.

    The linear model is searched over penalty, mixing and vocabulary size,
    the forest over depth and number of trees.
    """
    from pyspark.ml.regression import LinearRegression, RandomForestRegressor
    from pyspark.ml.tuning import ParamGridBuilder
    train = labelled(_split_prepared(spark, base_dir)[0], "weekly_price")
    lr, rf = LinearRegression(tol=1e-8, maxIter=1000), RandomForestRegressor(seed=SPLIT_SEED)
    linear = ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 1.0]).addGrid(lr.elasticNetParam, [0.2, 0.8]).build()
    forest = ParamGridBuilder().addGrid(rf.maxDepth, [3, 5]).addGrid(rf.numTrees, [10, 20]).build()
    rows = []
    for name, estimator, grid, size in (("linear", lr, linear, 100), ("linear", lr, linear, 200), ("forest", rf, forest, 200)):
        learn = partial(M.fit_features, categorical=CATEGORICAL, numeric=NUMERIC_FEATURES, vocab_size=size)
        for params, error in zip(grid, M.holdout_errors(estimator, grid, train, "listing_id", learn)):
            rows.append((name, {p.name: str(v) for p, v in params.items()} | {"vocabSize": str(size)}, float(error)))
    best = {}
    for m, p, v in rows:
        if m not in best or v < best[m]:
            best[m] = v
    out = [(m, p, v, v == best[m]) for m, p, v in rows]
    return spark.createDataFrame(out, "model string, params map<string,string>, "
                                      "validation_rmse double, is_best boolean")


# --- the same results stated in SQL (DuckDB) ---------------------------

def _int_part_sql(c, default=None):
    core = (f"CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL "
            f"ELSE TRY_CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS INTEGER) END")
    return f"coalesce({core}, {default})" if default is not None else core


def _dollar_sql(c):
    return f"TRY_CAST(translate({c}, '$,', '') AS DOUBLE)"


_TYPED_SQL = f"""
SELECT listing_id,
       {', '.join(f'{_int_part_sql(c, d)} AS {c}' for c, d in INT_DEFAULTS.items())},
       {_dollar_sql('price')} AS price,
       coalesce({_dollar_sql('weekly_price')}, {_dollar_sql('price')} * 7.0) AS weekly_price,
       coalesce({_dollar_sql('cleaning_fee')}, 0.0) AS cleaning_fee,
       {_int_part_sql('number_of_reviews')} AS number_of_reviews,
       concat_ws(' ', {', '.join(f"coalesce({c}, '')" for c in TEXT_FIELDS)}) AS text,
       {', '.join(f"coalesce({c}, 'unknown') AS {c}" for c in CATEGORICAL)},
       coalesce(list_filter(string_split(translate(amenities, '{{}}"', ''), ','), lambda t: t <> ''),
                []::VARCHAR[]) AS amenities,
       {', '.join(f'TRY_CAST({c} AS DOUBLE) AS {c}' for c in SCORES)}
FROM listings
"""

_REVIEWED_SQL = (f"SELECT * FROM ({_TYPED_SQL}) WHERE number_of_reviews IS NOT NULL "
                 f"AND number_of_reviews <> 0 AND weekly_price IS NOT NULL AND "
                 + " AND ".join(f"{c} IS NOT NULL" for c in SCORES))

_Q95_SQL = f"""
(SELECT min(weekly_price) FROM (
   SELECT weekly_price, count(*) OVER (ORDER BY weekly_price RANGE BETWEEN UNBOUNDED PRECEDING
                                       AND CURRENT ROW) AS le,
          count(*) OVER () AS n
   FROM ({_REVIEWED_SQL})) WHERE 100 * le >= 95 * n)
"""

_MEAN_SQL = ("((" + f"{RATING} / 10.0 + " + " + ".join(SUB_SCORES) + ") * 10.0) / 7.0")


def _class_sql(x):
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN 100.0 - {x} <= 1.0 THEN 0 WHEN 100.0 - {x} <= 2.5 THEN 1 "
            f"WHEN 100.0 - {x} <= 5.0 THEN 2 WHEN 100.0 - {x} <= 10.0 THEN 3 "
            f"WHEN 100.0 - {x} <= 25.0 THEN 4 ELSE 5 END")


_PREPARED_FULL_SQL = f"""
SELECT *, {_MEAN_SQL} AS mean_score, ({_class_sql(_MEAN_SQL)})::INTEGER AS score_class
FROM ({_REVIEWED_SQL}) WHERE weekly_price > 0 AND weekly_price < {_Q95_SQL}
"""

PREPARE_LISTINGS_SQL = f"SELECT {', '.join(PREPARED_COLUMNS)} FROM ({_PREPARED_FULL_SQL})"

WEEKLY_PRICE_CUTOFF_SQL = f"""
SELECT (SELECT count(*) FROM ({_REVIEWED_SQL}))::BIGINT AS n_before, {_Q95_SQL} AS q95,
       (SELECT count(*) FROM ({_REVIEWED_SQL}) WHERE weekly_price > 0
          AND weekly_price < {_Q95_SQL})::BIGINT AS n_kept
"""

WEEKLY_PRICE_HISTOGRAM_SQL = f"""
WITH d AS (SELECT room_type, ln(weekly_price) AS x FROM ({PREPARE_LISTINGS_SQL})),
s AS (SELECT room_type, min(x) AS lo, max(x) AS hi, count(*) AS rows,
             (max(x) - min(x)) / {float(HIST_BINS)} AS w FROM d GROUP BY room_type),
b AS (SELECT d.room_type, CASE WHEN s.w = 0 THEN 1
             ELSE least(floor((d.x - s.lo) / s.w)::INTEGER + 1, {HIST_BINS}) END AS bin
      FROM d JOIN s USING (room_type)),
c AS (SELECT room_type, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT s.*, unnest(range(1, {HIST_BINS + 1}))::INTEGER AS bin FROM s)
SELECT g.room_type, g.bin, g.lo + (g.bin - 1) * g.w AS bin_lo, g.lo + g.bin * g.w AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS n,
       CASE WHEN g.w = 0 THEN NULL ELSE coalesce(c.n, 0) / (g.rows * g.w) END AS density
FROM g LEFT JOIN c USING (room_type, bin)
"""

WEEKLY_PRICE_DENSITY_SQL = f"""
WITH d AS (SELECT ln(weekly_price) AS x FROM ({PREPARE_LISTINGS_SQL})),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM d),
g AS (SELECT unnest(range(1, {DENSITY_POINTS + 1}))::INTEGER AS point FROM s),
gx AS (SELECT point, lo + (point - 1) * ((hi - lo) / {DENSITY_POINTS - 1}) AS gx, n, sd,
              sd * pow(n, -0.2) AS h FROM g, s)
SELECT point, gx AS x,
       CASE WHEN sd = 0 OR sd IS NULL THEN NULL ELSE
         (SELECT sum(exp(-pow((gx.gx - d.x) / gx.h, 2) / 2)) FROM d) / (gx.n * gx.h * sqrt(2 * pi()))
       END AS density
FROM gx
"""


def _corr_sql(a, b):
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND var_pop({a}::DOUBLE) FILTER (WHERE {both}) > 0 "
            f"AND var_pop({b}::DOUBLE) FILTER (WHERE {both}) > 0 "
            f"THEN corr({a}::DOUBLE, {b}::DOUBLE) FILTER (WHERE {both}) END AS r FROM p")


LISTING_CORRELATIONS_SQL = (f"WITH p AS ({PREPARE_LISTINGS_SQL})\n"
                            + "\nUNION ALL\n".join(_corr_sql(a, b) for a in MEASURES for b in MEASURES))

WEEKLY_PRICE_LINE_SQL = f"""
SELECT count(*)::BIGINT AS n, regr_slope(weekly_price, accommodates::DOUBLE) AS slope,
       regr_intercept(weekly_price, accommodates::DOUBLE) AS intercept,
       CASE WHEN var_pop(accommodates::DOUBLE) > 0 AND var_pop(weekly_price) > 0
            THEN pow(corr(accommodates::DOUBLE, weekly_price), 2) END AS r2
FROM ({PREPARE_LISTINGS_SQL})
"""

LISTING_SCORES_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT listing_id, last_scraped, '{c.removeprefix('review_scores_')}' AS score_name, "
    f"TRY_CAST({c} AS DOUBLE) AS value FROM listings" for c in SCORES)

LISTING_AMENITY_VECTORS_SQL = f"""
WITH p AS (SELECT listing_id, amenities, row_number() OVER () AS rid FROM ({PREPARE_LISTINGS_SQL})),
e AS (SELECT listing_id, rid, unnest(amenities) AS tag FROM p),
c AS (SELECT listing_id, tag, max(k)::INTEGER AS n FROM
        (SELECT listing_id, rid, tag, count(*) AS k FROM e GROUP BY ALL) GROUP BY ALL),
v AS (SELECT tag, (row_number() OVER (ORDER BY tag) - 1)::INTEGER AS tag_index
      FROM (SELECT DISTINCT tag FROM e))
SELECT c.listing_id, c.tag, v.tag_index, c.n FROM c JOIN v USING (tag)
"""

LISTING_TERM_COUNTS_SQL = f"""
WITH docs AS (SELECT DISTINCT listing_id, text FROM ({PREPARE_LISTINGS_SQL})),
dn AS (SELECT *, row_number() OVER () AS doc FROM docs),
t AS (SELECT doc, listing_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{M}}\\p{{Nd}}_]+')) AS term
      FROM dn),
pd AS (SELECT doc, listing_id, term, count(*)::INTEGER AS n FROM t GROUP BY ALL),
tot AS (SELECT term, sum(n) AS total, count(*) AS df FROM pd GROUP BY term),
voc AS (SELECT * FROM tot ORDER BY total DESC, term LIMIT {VOCAB_SIZE})
SELECT pd.listing_id, pd.term, pd.n, pd.n * ln(((SELECT count(*) FROM docs) + 1.0) / (voc.df + 1.0)) AS tfidf
FROM pd JOIN voc USING (term)
"""

LISTING_CATEGORY_INDEX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS n, "
    f"(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1)::INTEGER AS idx "
    f"FROM ({PREPARE_LISTINGS_SQL}) GROUP BY {c}" for c in CATEGORICAL)

SCORE_CONFUSION_SQL = f"""
SELECT score_class AS label, ({_class_sql(RATING)})::INTEGER AS prediction, count(*)::BIGINT AS n
FROM ({_PREPARED_FULL_SQL}) GROUP BY ALL
"""

SCORE_CLASS_METRICS_SQL = f"""
WITH c AS ({SCORE_CONFUSION_SQL}),
per AS (SELECT l.label AS k, l.support,
               coalesce((SELECT sum(n) FROM c WHERE prediction = l.label), 0) AS predicted,
               coalesce((SELECT sum(n) FROM c WHERE prediction = l.label AND label = l.label), 0) AS correct
        FROM (SELECT label, sum(n) AS support FROM c GROUP BY label) l),
m AS (SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS p,
             correct / support AS r FROM per)
SELECT sum(support * p) / sum(support) AS weighted_precision,
       sum(support * r) / sum(support) AS weighted_recall,
       sum(support * CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END) / sum(support)
         AS weighted_f1,
       sum(correct) / sum(support) AS accuracy
FROM m
"""
