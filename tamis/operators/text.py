"""Text aggregation: word counts, top words, character counts, line profiles.

Counting is one ``explode`` followed by a ``groupBy``; Spark's partial
aggregation combines counts inside each task before the shuffle, so a corpus
whose single file holds a third of all lines still shuffles one row per
distinct word and task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamis.functions import text as T
from tamis.operators.ordering import top_k_per_group
from tamis.session import stored


def word_count(df: DataFrame, col: str = "line", mode: str = "delimiters",
               by: list[str] | None = None) -> DataFrame:
    """Occurrences of each word: ``(*by, word, n)``.

    ``mode='delimiters'`` splits on white space and ``,;.:!?"'`` and keeps case;
    ``mode='whitespace'`` lower-cases and splits on white space only.
    Null text contributes nothing.
    """
    by = by or []
    tokens = T.words(col) if mode == "delimiters" else T.whitespace_words(col)
    exploded = df.select(*by, F.explode(tokens).alias("word"))
    return exploded.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int, word: str = "word", n: str = "n") -> DataFrame:
    """The k most frequent words, ties by word, with a 1-based ``rank``.

    The global window over an ordering runs after ``limit``-style pruning:
    Spark plans ``orderBy().limit(k)`` as a top-k per task, so only k rows per
    partition reach the single final task.
    """
    top = counts.orderBy(F.col(n).desc(), F.col(word).asc()).limit(k)
    w = Window.orderBy(F.col(n).desc(), F.col(word).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), word, n)


def keywords(df: DataFrame, by: str, k: int, col: str = "line") -> DataFrame:
    """The k words that set each value of ``by`` apart: ``rank``, ``word``, ``n``, ``weight``.

    A word weighs its occurrences times the log of how few groups have it; one
    that all have is left out. Words are counted once, and both the number of
    groups and the number of those with a word come from these counts, so the
    vocabulary may be of any size.
    """
    counts = stored(word_count(df, col, by=[by]), "word_counts")
    total = counts.select(by).distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df")).where(F.col("_df") < total)
    weighed = counts.join(spread, "word").select(
        by, "word", "n", (F.col("n") * F.log((total + 1.0) / (F.col("_df") + 1.0))).alias("weight"))
    ranked = top_k_per_group(weighed, [by], [F.round("weight", 6).desc(), F.col("word").asc()], k)
    return ranked.select(by, "rank", "word", "n", "weight")


def char_frequency(df: DataFrame, col: str = "line", by: list[str] | None = None) -> DataFrame:
    """Occurrences of each code point, spaces and punctuation included."""
    by = by or []
    exploded = df.where(F.col(col).isNotNull()).select(
        *by, F.explode(T.code_points(col)).alias("ch"))
    return exploded.groupBy(*by, "ch").agg(F.count(F.lit(1)).alias("n"))


def distinct_words_approx(df: DataFrame, col: str = "line", by: list[str] | None = None,
                          rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words per group (HyperLogLog++).

    Each task keeps a fixed-size sketch per group, so memory does not grow
    with the vocabulary.
    """
    by = by or []
    exploded = df.select(*by, F.explode(T.words(col)).alias("word"))
    return exploded.groupBy(*by).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def line_profile(df: DataFrame, key: str, col: str = "line", front: int = 4,
                 front_word: str = "de") -> DataFrame:
    """Per line: word count, word lengths in order, words with equal first and
    last code point, and whether ``front_word`` is among the first words."""
    toks = T.words(col)
    return df.where(F.col(col).isNotNull()).select(
        key,
        F.size(toks).cast("int").alias("n_words"),
        T.token_lengths(toks).alias("word_lengths"),
        T.count_matching(toks, T.same_ends).alias("n_same_ends"),
        (T.count_matching(toks, lambda t: t == F.lit(front_word), first_n=front) > 0)
        .alias("front_has_de"),
    )


def counts_as_lines(counts: DataFrame, word: str = "word", n: str = "n",
                    sep: str = " ") -> Column:
    """The ``word n`` text line of a count row."""
    return F.concat_ws(sep, F.col(word), F.col(n).cast("string")).alias("value")


def term_flags(df: DataFrame, col: str, keep: list[str], vocabulary: list[str],
               prefix: str = "") -> DataFrame:
    """One boolean column per term of ``vocabulary``: true when the row's array holds it."""
    return df.select(*keep, *[F.coalesce(F.array_contains(F.col(col), F.lit(t)), F.lit(False)).alias(prefix + t)
                              for t in vocabulary])


def term_rows(df: DataFrame, col: str, keep: list[str], term: str = "term") -> DataFrame:
    """One row per distinct term of an array column, for any number of terms.

    A row without terms is kept once, with a null term.
    """
    return df.select(*keep, F.explode_outer(F.array_distinct(col)).alias(term))
