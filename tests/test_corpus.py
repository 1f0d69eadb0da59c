"""Word counts and other corpus jobs, against DuckDB and small built lines."""

from __future__ import annotations

from pyspark.sql import Row

from sql_checks import assert_matches_sql
from tamis.operators import text as X
from tamis.plans import corpus


def _lines(spark, texts):
    return spark.createDataFrame([Row(line=t) for t in texts], "line string")


def test_word_count_small(spark):
    df = _lines(spark, ["Deer Beer River", "Car Car River", "Deer Car Beer", "", None,
                        "L'été, l'été!"])
    got = {r.word: r.n for r in X.word_count(df).collect()}
    assert got == {"Car": 3, "Beer": 2, "Deer": 2, "River": 2, "été": 2, "L": 1, "l": 1}
    top = X.top_words(X.word_count(df), 4).collect()
    assert [(r.rank, r.word, r.n) for r in top] == [
        (1, "Car", 3), (2, "Beer", 2), (3, "Deer", 2), (4, "River", 2)]


def test_word_count_whitespace_mode(spark):
    df = _lines(spark, ["L'été, l'été!", "A a\u000bA"])
    got = {r.word: r.n for r in X.word_count(df, mode="whitespace").collect()}
    assert got == {"l'été,": 1, "l'été!": 1, "a": 3}


def test_word_count_partition_independent(spark, sf001):
    counts = corpus.word_counts(spark, sf001)
    a = sorted(counts.collect())
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").repartition(3)
    b = sorted(X.word_count(lines).collect())
    assert a == b


def test_word_count_sum_equals_token_total(spark, sf001):
    from pyspark.sql import functions as F
    from tamis.functions.text import words
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    total = lines.select(F.sum(F.size(words("line")))).first()[0]
    assert corpus.word_counts(spark, sf001).agg(F.sum("n")).first()[0] == total


def test_word_count_published(spark, sf001):
    assert_matches_sql(corpus.word_count(spark, sf001), corpus.WORD_COUNT_SQL, sf001)


def test_top_words(spark, sf001):
    assert_matches_sql(corpus.top_words(spark, sf001), corpus.TOP_WORDS_SQL, sf001)


def test_word_count_lower(spark, sf001):
    assert_matches_sql(corpus.word_count_lower(spark, sf001), corpus.WORD_COUNT_LOWER_SQL, sf001)
    assert_matches_sql(corpus.top_words_lower(spark, sf001), corpus.TOP_WORDS_LOWER_SQL, sf001)


def test_char_frequency(spark, sf001):
    assert_matches_sql(corpus.char_frequency(spark, sf001), corpus.CHAR_FREQUENCY_SQL, sf001)


def test_char_frequency_code_points(spark):
    df = spark.createDataFrame([("f", "é \f\U0001F600")], "file_name string, line string")
    got = {r.ch: r.n for r in X.char_frequency(df, by=["file_name"]).collect()}
    assert got == {"e": 1, "́": 1, " ": 1, "\f": 1, "\U0001F600": 1}


def test_line_token_profile(spark, sf001):
    assert_matches_sql(corpus.line_token_profile(spark, sf001),
                       corpus.LINE_TOKEN_PROFILE_SQL, sf001)


def test_line_profile_small(spark):
    df = spark.createDataFrame([(1, "aba Aa de x"), (2, ",,"), (3, "x y z w de")],
                               "line_id long, line string")
    got = {r.line_id: r for r in X.line_profile(df, "line_id").collect()}
    assert got[1].word_lengths == [3, 2, 2, 1] and got[1].n_same_ends == 1
    assert got[1].front_has_de is True
    assert got[2].n_words == 0 and got[2].word_lengths == []
    assert got[3].front_has_de is False


def test_distinct_words_approx(spark, sf001):
    from pyspark.sql import functions as F
    from tamis.functions.text import words
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    exact = {r.file_name: r.c for r in lines.select("file_name", F.explode(words("line")).alias("w"))
             .groupBy("file_name").agg(F.countDistinct("w").alias("c")).collect()}
    approx = {r.file_name: r.distinct_words
              for r in corpus.distinct_words_approx(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for f, c in exact.items():
        assert abs(approx[f] - c) <= 0.05 * c


def test_corpus_round_trip(spark, sf001):
    assert_matches_sql(corpus.corpus_round_trip(spark, sf001), corpus.CORPUS_ROUND_TRIP_SQL, sf001)
