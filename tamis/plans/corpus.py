"""Jobs over the line corpus ``text_lines`` (file_name, line_no, line, ...).

Every job reads the whole table; a file that holds a large share of all lines
is handled by Spark's partial aggregation, since counts are combined per task
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.operators import text as X
from tamis.session import read_table, work_dir
from tamis.sources import files

TOP_WORDS_K = 50
TOP_WORDS_LOWER_K = 20
KEYWORDS_PER_FILE = 10


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def word_count(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Case-sensitive counts of every word, published as ``word n`` text lines.

    The lines are written to ``out_dir`` (a fresh folder in the shared
    checkpoint space by default) and the result is read back from there, so the
    returned rows are exactly what was published.
    """
    counts = X.word_count(_lines(spark, base_dir).select("line"), "line")
    target = out_dir or work_dir(spark, "word_count")
    files.write_lines(counts.select(X.counts_as_lines(counts)), target)
    published = files.read_lines(spark, target)
    parts = F.split(F.col("line"), " ")
    # A word never holds a space, so the last space separates word and count.
    return published.select(
        F.regexp_extract("line", "(?s)^(.*) [0-9]+$", 1).alias("word"),
        F.element_at(parts, -1).cast("bigint").alias("n"))


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive word counts without publishing them."""
    return X.word_count(_lines(spark, base_dir).select("line"), "line")


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 most frequent case-sensitive words, ties by word."""
    return X.top_words(word_counts(spark, base_dir), TOP_WORDS_K)


def word_count_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased counts of white-space separated words."""
    return X.word_count(_lines(spark, base_dir).select("line"), "line", mode="whitespace")


def top_words_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent lower-cased white-space words."""
    return X.top_words(word_count_lower(spark, base_dir), TOP_WORDS_LOWER_K)


def file_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words of every file that set it apart from the others."""
    return X.keywords(_lines(spark, base_dir), "file_name", KEYWORDS_PER_FILE)


def char_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each code point per source file."""
    return X.char_frequency(_lines(spark, base_dir).select("file_name", "line"),
                            "line", by=["file_name"])


def distinct_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct case-sensitive words per source file (1% standard error)."""
    return X.distinct_words_approx(_lines(spark, base_dir).select("file_name", "line"),
                                   "line", by=["file_name"])


def line_token_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line: word lengths, words with equal ends, and a leading ``de``."""
    return X.line_profile(_lines(spark, base_dir).select("line_id", "line"), "line_id")


def corpus_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write single-line texts as UTF-8 text files and read the folder back."""
    lines = _lines(spark, base_dir).where(
        F.col("line").isNotNull() & ~F.col("line").rlike("[\\n\\r]")).select("line")
    target = out_dir or work_dir(spark, "corpus_round_trip")
    files.write_lines(lines, target)
    return files.read_lines(spark, target, glob="*.txt")


# SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their names.
WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \\t\\n\\r\\f,;.:!?"'']+')) AS word
      FROM text_lines WHERE line IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT {TOP_WORDS_K}
"""

WORD_COUNT_LOWER_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_split_to_array(lower(line), '[ \\t\\n\\x0B\\f\\r]+')) AS word
      FROM text_lines WHERE line IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""

TOP_WORDS_LOWER_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
FROM ({WORD_COUNT_LOWER_SQL}) ORDER BY n DESC, word LIMIT {TOP_WORDS_LOWER_K}
"""

CHAR_FREQUENCY_SQL = """
SELECT file_name, ch, count(*)::BIGINT AS n
FROM (SELECT file_name, unnest(regexp_extract_all(line, '(?s).')) AS ch
      FROM text_lines WHERE line IS NOT NULL)
GROUP BY file_name, ch
"""

LINE_TOKEN_PROFILE_SQL = """
WITH t AS (
  SELECT line_id,
         list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f,;.:!?"'']+'), lambda x: x <> '') AS w
  FROM text_lines WHERE line IS NOT NULL)
SELECT line_id,
       len(w)::INTEGER AS n_words,
       list_transform(w, lambda x: length(x)::INTEGER) AS word_lengths,
       len(list_filter(w, lambda x: length(x) >= 2 AND substring(x, 1, 1) = substring(x, length(x), 1)))::INTEGER AS n_same_ends,
       len(list_filter(w[1:4], lambda x: x = 'de')) > 0 AS front_has_de
FROM t
"""

CORPUS_ROUND_TRIP_SQL = """
SELECT line FROM text_lines
WHERE line IS NOT NULL AND NOT regexp_matches(line, '[\\n\\r]')
"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS (
  SELECT file_name, word, count(*) AS n
  FROM (SELECT file_name, unnest(regexp_split_to_array(line, '[ \\t\\n\\r\\f,;.:!?"'']+')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY ALL),
weighed AS (
  SELECT file_name, word, n,
         n * ln(((SELECT count(DISTINCT file_name) FROM counts) + 1) / (count(*) OVER (PARTITION BY word) + 1)) AS weight
  FROM counts)
SELECT file_name, rank, word, n, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY round(weight, 6) DESC, word)::INTEGER AS rank
  FROM weighed WHERE weight > 0)
WHERE rank <= {KEYWORDS_PER_FILE}
"""
