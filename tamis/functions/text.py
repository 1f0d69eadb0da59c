"""Column expressions that turn text into tokens.

All of them are native Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters of the case-sensitive word count: space, tab, line feed,
# carriage return, form feed and the punctuation , ; . : ! ? " '
WORD_DELIMITERS = " \t\n\r\f,;.:!?\"'"
WORD_SPLIT_PATTERN = "[ \\t\\n\\r\\f,;.:!?\"']+"

# White space of the lower-cased word count: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE_SPLIT_PATTERN = "[ \\t\\n\\u000B\\f\\r]+"

# A term: a maximal run of Unicode letters, combining marks, digits and underscore.
TERM_PATTERN = "[\\p{L}\\p{M}\\p{Nd}_]+"

# One Unicode code point, line terminators included.
CODE_POINT_PATTERN = "(?s)."


def _non_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def words(col: Column | str) -> Column:
    """Case-sensitive words in order; null text gives null, no empty words."""
    c = F.col(col) if isinstance(col, str) else col
    return _non_empty(F.split(c, WORD_SPLIT_PATTERN))


def whitespace_words(col: Column | str, lower: bool = True) -> Column:
    """Words split on white space only, optionally lower-cased first."""
    c = F.col(col) if isinstance(col, str) else col
    if lower:
        c = F.lower(c)
    return _non_empty(F.split(c, WHITESPACE_SPLIT_PATTERN))


def terms(col: Column | str) -> Column:
    """Lower-cased Unicode terms (letters, marks, digits, underscore)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(TERM_PATTERN), 0)


def code_points(col: Column | str) -> Column:
    """Every code point of the text as a one-character string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(CODE_POINT_PATTERN), 0)


def token_lengths(tokens: Column) -> Column:
    """Length of each token in code points."""
    return F.transform(tokens, lambda t: F.length(t).cast("int"))


def count_matching(tokens: Column, pred, first_n: int | None = None) -> Column:
    """Number of tokens satisfying ``pred``, optionally among the first n only.

    Lists shorter than ``first_n`` check the elements that exist.
    """
    arr = F.slice(tokens, 1, first_n) if first_n else tokens
    return F.size(F.filter(arr, pred)).cast("int")


def same_ends(t: Column) -> Column:
    """A token of two or more code points whose first and last are equal."""
    return (F.length(t) >= 2) & (F.substring(t, 1, 1) == F.substring(t, -1, 1))


def strip_terms(col: Column | str, remove_chars: str = ",:",
                stop_terms: tuple[str, ...] = ()) -> Column:
    """Lower-case, delete the given characters, split on white space and
    drop the listed whole words; order is kept."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.translate(F.lower(c), remove_chars, "")
    toks = _non_empty(F.split(cleaned, WHITESPACE_SPLIT_PATTERN))
    if stop_terms:
        stop = F.array(*[F.lit(s) for s in stop_terms])
        toks = F.filter(toks, lambda t: ~F.array_contains(stop, t))
    return toks
