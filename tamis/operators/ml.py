"""Features, models and evaluation on MLlib.

Vocabularies and category indexes are learned from training rows only, and
term vocabularies are fixed by a deterministic ranking (count descending,
then term) before they reach MLlib, so results do not depend on
partitioning. The train/test split is a hash of the key and a seed, so a
listing always lands on the same side.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (IDF, CountVectorizerModel, OneHotEncoder, RegexTokenizer,
                                StopWordsRemover, StringIndexer, VectorAssembler)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamis.functions.text import TERM_PATTERN
from tamis.session import cut_lineage


def keyed_split(df: DataFrame, key: str, ratio: float = 0.9, seed: int = 999,
                out: str = "is_train") -> DataFrame:
    """Adds ``is_train``: a deterministic function of the key and the seed."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10_000))
    return df.withColumn(out, bucket < F.lit(int(round(ratio * 10_000))))


def top_terms(tokens: DataFrame, col: str, size: int, min_df: int = 1,
              doc_key: str | None = None) -> list[str]:
    """The ``size`` most frequent terms (ties by term); bounded list for the driver."""
    exploded = tokens.select(*([doc_key] if doc_key else []), F.explode(col).alias("_t"))
    counts = exploded.groupBy("_t").agg(F.count(F.lit(1)).alias("_n"),
                                        *([F.count_distinct(doc_key).alias("_df")] if doc_key else []))
    if doc_key and min_df > 1:
        counts = counts.where(F.col("_df") >= min_df)
    rows = counts.orderBy(F.col("_n").desc(), F.col("_t").asc()).limit(size).collect()
    return [r["_t"] for r in rows]


def sorted_vocabulary(df: DataFrame, col: str) -> list[str]:
    """Every distinct element of an array column, sorted by code point."""
    rows = df.select(F.explode(col).alias("_t")).distinct().orderBy("_t").collect()
    return [r["_t"] for r in rows]


def common_terms(tokens: DataFrame, col: str, min_rows: int) -> list[str]:
    """Every term found in at least ``min_rows`` rows, sorted; possibly none."""
    counts = tokens.select(F.explode(F.array_distinct(col)).alias("_t")).groupBy("_t").count()
    return [r["_t"] for r in counts.where(F.col("count") >= min_rows).orderBy("_t").collect()]


def stop_words(languages: tuple[str, ...] = ("english", "french")) -> list[str]:
    """Stop words of MLlib's default lists."""
    return sorted({word for name in languages for word in StopWordsRemover.loadDefaultStopWords(name)})


def tokenize(df: DataFrame, col: str, out: str, pattern: str = TERM_PATTERN) -> DataFrame:
    """Lower-cased runs of Unicode letters, marks, digits and underscore."""
    return RegexTokenizer(inputCol=col, outputCol=out, pattern=pattern, gaps=False,
                          toLowercase=True).transform(df)


def remove_stop_words(df: DataFrame, col: str, out: str, stop: list[str] | None = None) -> DataFrame:
    return StopWordsRemover(inputCol=col, outputCol=out, stopWords=stop or stop_words()).transform(df)


def term_count_model(vocabulary: list[str], col: str, out: str) -> CountVectorizerModel:
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol=col, outputCol=out)


def category_index(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column and value: count and 0-based index by count descending, then value.

    This is the order of ``StringIndexer(stringOrderType='frequencyDesc')``;
    the one-hot vector of a column has one slot per value.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("_e"))
    counts = (stacked.select("_e.*").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def feature_pipeline(text_vocab: list[str], amenity_vocab: list[str], categorical: list[str],
                     numeric: list[str], text_col: str = "text", amenities_col: str = "amenities",
                     out: str = "features", stop: list[str] | None = None) -> Pipeline:
    """Tokens, stop words, term counts (fixed vocabulary), IDF, one-hot
    categories (unseen values ignored), amenity counts and numeric columns.

    Without any term or amenity to count, these features are left out."""
    stages, vectors = [], []
    if text_vocab:
        stages += [
            RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=TERM_PATTERN, gaps=False,
                           toLowercase=True),
            StopWordsRemover(inputCol="_tokens", outputCol="_terms", stopWords=stop or stop_words()),
            term_count_model(text_vocab, "_terms", "_tf"),
            IDF(inputCol="_tf", outputCol="_tfidf")]
        vectors.append("_tfidf")
    if amenity_vocab:
        stages.append(term_count_model(amenity_vocab, amenities_col, "_amenity_counts"))
        vectors.append("_amenity_counts")
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCol=f"_{c}_idx", outputCol=f"_{c}_vec",
                                    handleInvalid="keep", dropLast=True))
        vectors.append(f"_{c}_vec")
    stages.append(VectorAssembler(inputCols=[*vectors, *numeric], outputCol=out, handleInvalid="keep"))
    return Pipeline(stages=stages)


def fit_features(train: DataFrame, categorical: list[str], numeric: list[str],
                 vocab_size: int = 200, text_col: str = "text", amenities_col: str = "amenities",
                 min_rows: int | None = None, stop: list[str] | None = None) -> PipelineModel:
    """Fit the feature pipeline on training rows only.

    Text counts over its ``vocab_size`` most frequent terms, or, with
    ``min_rows``, over all terms found in so many rows.
    """
    stop = stop or stop_words()
    tokens = remove_stop_words(tokenize(train, text_col, "_tokens"), "_tokens", "_terms", stop)
    text_vocab = top_terms(tokens, "_terms", vocab_size) if min_rows is None else common_terms(tokens, "_terms", min_rows)
    amenity_vocab = sorted_vocabulary(train, amenities_col)
    return feature_pipeline(text_vocab, amenity_vocab, categorical, numeric, text_col,
                            amenities_col, stop=stop).fit(train)


def rmse(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Root mean squared error."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return df.agg(F.sqrt(F.avg(err * err))).first()[0]


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction"
                     ) -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return (df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def weighted_metrics(confusion: DataFrame) -> DataFrame:
    """Support-weighted precision, recall and F1, and accuracy, from confusion
    counts ``(label, prediction, n)``. A class never predicted has precision 0."""
    support = confusion.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("support"))
    predicted = confusion.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("predicted"))
    correct = (confusion.where(F.col("label") == F.col("prediction"))
               .groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("correct")))
    per = (support.join(predicted, "c", "left").join(correct, "c", "left")
           .fillna(0, ["predicted", "correct"]))
    p = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.col("correct") / F.col("support")
    per = per.withColumn("_p", p).withColumn("_r", r).withColumn(
        "_f1", F.when(F.col("_p") + F.col("_r") > 0,
                      2 * F.col("_p") * F.col("_r") / (F.col("_p") + F.col("_r"))).otherwise(F.lit(0.0)))
    total = F.sum("support")
    return per.agg(
        (F.sum(F.col("support") * F.col("_p")) / total).alias("weighted_precision"),
        (F.sum(F.col("support") * F.col("_r")) / total).alias("weighted_recall"),
        (F.sum(F.col("support") * F.col("_f1")) / total).alias("weighted_f1"),
        (F.sum("correct") / total).alias("accuracy"))


def sparse_pairs(df: DataFrame, key: str, counts: str, weights: str, vocabulary: list[str],
                 term: str = "term", n: str = "n", weight: str = "tfidf") -> DataFrame:
    """Two aligned vectors (term counts and their weights) as
    ``(key, term, n, weight)`` rows for the terms present in each row."""
    from pyspark.ml.functions import vector_to_array
    vocab = F.array(*[F.lit(t) for t in vocabulary])
    zipped = F.arrays_zip(vector_to_array(F.col(counts)).alias("c"),
                          vector_to_array(F.col(weights)).alias("w"))
    return (df.select(key, F.posexplode(zipped).alias("_i", "_z"))
            .where(F.col("_z.c") != 0)
            .select(key, F.element_at(vocab, F.col("_i") + 1).alias(term),
                    F.col("_z.c").cast("int").alias(n), F.col("_z.w").alias(weight)))


def index_categories(df: DataFrame, cols: list[str], keep_unseen: bool = False) -> DataFrame:
    """Index each column by descending frequency (ties by value) into
    ``<col>_idx``; rows with values unseen at fit time are dropped unless
    ``keep_unseen``, which gives them the extra last index."""
    from pyspark.ml.feature import StringIndexer
    indexer = StringIndexer(inputCols=cols, outputCols=[f"{c}_idx" for c in cols],
                            handleInvalid="keep" if keep_unseen else "skip",
                            stringOrderType="frequencyDesc")
    return indexer.fit(df).transform(df)


def one_hot(df: DataFrame, cols: list[str]) -> DataFrame:
    """Indicator vectors ``<col>_vec`` for indexed columns, last category kept."""
    enc = OneHotEncoder(inputCols=cols, outputCols=[f"{c}_vec" for c in cols], dropLast=False)
    return enc.fit(df).transform(df)


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Join vector and numeric columns into one feature vector."""
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


def spread_rows(data: DataFrame, megabytes: int = 100, col: str = "features") -> DataFrame:
    """Training rows in partitions of bounded size.

    A forest keeps four bytes per row and feature and reads them again for every
    level of its trees, so a partition that is small as a file may be large there.
    """
    first = data.select(col).first()
    parts = -(-data.count() * first[0].size * 4 // (megabytes * 1_000_000)) if first else 0
    return data.repartition(parts) if parts > data.rdd.getNumPartitions() else data


def holdout_errors(estimator, grid: list[dict], train: DataFrame, key: str,
                   learn: Callable[[DataFrame], PipelineModel] | None = None,
                   ratio: float = 0.7, seed: int = 7, threads: int = 4) -> list[float]:
    """The error of every parameter point on training rows held out from its fit.

    All rows of a key are on the same side, so repeats of a row can't be
    recognized, and ``learn`` fits the features on the fitting side alone.
    A side without rows leaves every error at infinity.
    """
    sides = keyed_split(train, key, ratio, seed, out="_fit")
    fit, held = sides.where("_fit"), sides.where("NOT _fit")
    if fit.isEmpty() or held.isEmpty():
        return [math.inf] * len(grid)
    if learn:
        features = learn(fit)
        fit, held = (cut_lineage(spread_rows(features.transform(side).select("features", "label"))) for side in (fit, held))
    models = estimator.fitMultiple(fit, grid)

    def error(_) -> tuple[int, float]:
        at, model = next(models)
        return at, rmse(model.transform(held))

    with ThreadPool(threads) as pool:
        return [value for _, value in sorted(pool.map(error, grid))]
