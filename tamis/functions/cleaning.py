"""Column expressions that clean text fields: numbers, money, dates, names,
emails, phones, codes and lists.

Spark runs in ANSI mode, where a bad cast raises; every parse here goes
through ``try_cast`` / ``try_to_*`` so a dirty value becomes null instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email validity test and canonical form (the +alias part is dropped).
EMAIL_VALID_PATTERN = r".+@[0-9a-zA-Z._-]+\.\w{2,}"
EMAIL_PARTS_PATTERN = r"([0-9a-zA-Z._-]+)(\+[0-9a-zA-Z._-]+)?(@[0-9a-zA-Z._-]+\.\w{2,})"
# A phone: ASCII digits only, at least eight of them; mobiles start 06 or 07.
PHONE_PATTERN = r"^[0-9]{8,}\z"
MOBILE_PREFIXES = ("06", "07")
# Gender spellings folded to one letter; other values pass through.
GENDER_CODES = {"Female": "F", "Male": "M"}
EURO_TO_DOLLAR = 1.10


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


NUMBER = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Epoch seconds of the years 1 to 9999, the range of a timestamp.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def to_double(col: Column | str) -> Column:
    """Text read as a number, null when unreadable.

    Only decimal digits with a sign, a point and an exponent count: a type
    suffix (``12d``) or a word (``nan``, ``infinity``) is no number.
    """
    c = _c(col)
    return F.when(c.cast("string").rlike(NUMBER), c.try_cast("double"))


def to_int_part(col: Column | str, default: int | None = None) -> Column:
    """Integer part of the text read as a number (``"1.5"`` -> 1); else ``default``."""
    v = to_double(col)
    v = F.when(F.isnan(v), F.lit(None)).otherwise(v)
    out = v.try_cast("long").try_cast("int")
    return F.coalesce(out, F.lit(default)) if default is not None else out


def clean_number(col: Column | str, sentinels: tuple[str, ...] = ("nc", "-", "nan")) -> Column:
    """Digit-group spaces and padding removed; sentinels such as ``nc`` become null."""
    c = F.trim(_c(col))
    stripped = F.regexp_replace(c, r"[\s  ]", "")
    is_sentinel = F.lower(c).isin([s.lower() for s in sentinels])
    return F.when(is_sentinel, F.lit(None)).otherwise(to_double(stripped))


def parse_dollars(col: Column | str) -> Column:
    """Dollar amount of ``$55.18`` or of ``€32,99`` (comma as decimal mark, x 1.10)."""
    c = _c(col)
    dollars = F.when(c.startswith("$"), to_double(F.substring(c, 2, 1 << 30)))
    euros = F.when(c.startswith("€"),
                   to_double(F.regexp_replace(F.substring(c, 2, 1 << 30), ",", "."))
                   * F.lit(EURO_TO_DOLLAR))
    return F.coalesce(dollars, euros)


def money_amount(col: Column | str, decimal_mark: str = ".") -> Column:
    """Amount of a price with a currency sign or code (``$1,200.00``, ``€ 2,29``,
    ``12.5 USD``): signs, codes, spaces and group separators removed."""
    c = _c(col)
    digits = F.regexp_replace(c, r"[^0-9,.\-]", "")
    if decimal_mark == ",":
        digits = F.regexp_replace(F.regexp_replace(digits, r"\.", ""), ",", ".")
    else:
        digits = F.regexp_replace(digits, ",", "")
    return to_double(digits)


def dollar_text(col: Column | str) -> Column:
    """``$1,234.00`` -> 1234.0: ``$`` and ``,`` removed, null when unreadable."""
    return to_double(F.translate(_c(col), "$,", ""))


def piece(col: Column | str, sep: str, index: int) -> Column:
    """The index-th (0-based) piece of the text split on a literal separator, null if absent."""
    return F.get(F.split(_c(col), _literal_regex(sep)), index)


def _literal_regex(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def before_first(col: Column | str, sep: str = " ") -> Column:
    """Text before the first separator (the whole text when there is none)."""
    return F.substring_index(_c(col), sep, 1)


def after_first(col: Column | str, sep: str = " ") -> Column:
    """Text after the first separator; null when there is none."""
    c = _c(col)
    pos = F.instr(c, sep)
    return F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.length(c)))


def stated_code(col: Column | str) -> Column:
    """Upper-cased text after the first space; null when empty or absent."""
    return F.nullif(F.upper(F.trim(after_first(col, " "))), F.lit(""))


def recode(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Listed values replaced; every other value passes through."""
    c = _c(col)
    out = c
    for src, dst in mapping.items():
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def gender_code(col: Column | str) -> Column:
    return recode(col, GENDER_CODES)


def join_names(*cols: Column | str, sep: str = " ") -> Column:
    """Parts joined by ``sep``; null when any part is null."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_c(c))
    return F.concat(*parts)


def join_text(*cols: Column | str, sep: str = " ") -> Column:
    """Parts joined by ``sep`` with nulls read as empty text."""
    return F.concat_ws(sep, *[F.coalesce(_c(c), F.lit("")) for c in cols])


def email_is_valid(col: Column | str) -> Column:
    return _c(col).isNotNull() & _c(col).rlike(EMAIL_VALID_PATTERN)


def canonical_email(col: Column | str) -> Column:
    """The first address-looking match without its ``+alias``; case kept."""
    c = _c(col)
    return F.when(c.rlike(EMAIL_PARTS_PATTERN),
                  F.concat(F.regexp_extract(c, EMAIL_PARTS_PATTERN, 1),
                           F.regexp_extract(c, EMAIL_PARTS_PATTERN, 3)))


def phone_is_valid(col: Column | str) -> Column:
    return _c(col).isNotNull() & _c(col).rlike(PHONE_PATTERN)


def is_mobile(col: Column | str) -> Column:
    c = _c(col)
    cond = None
    for p in MOBILE_PREFIXES:
        cond = c.startswith(p) if cond is None else cond | c.startswith(p)
    return cond


def parse_date(col: Column | str, fmt: str = "yyyy/MM/dd") -> Column:
    return F.try_to_date(_c(col), fmt)


def epoch_seconds(col: Column | str) -> Column:
    """Epoch seconds (text) as a UTC timestamp; null when not an integer or beyond year 9999."""
    secs = _c(col).try_cast("long")
    return F.timestamp_seconds(F.when(secs.between(FIRST_SECOND, LAST_SECOND), secs))


def inactive_since(last_seen: Column | str, as_of, days: int = 365) -> Column:
    """Not seen within ``days`` before ``as_of`` (null when never seen)."""
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS")
    return _c(last_seen) < cutoff


def parse_tag_list(col: Column | str) -> Column:
    """``{a,"b c"}`` -> ``["a", "b c"]``: braces and double quotes removed,
    split on commas, empty items dropped, order kept; null gives []."""
    inner = F.translate(_c(col), '{}"', "")
    items = F.filter(F.split(inner, ","), lambda t: t != F.lit(""))
    return F.coalesce(items, F.array().cast("array<string>"))


def composite_score(rating: Column | str, subscores: list[Column | str]) -> Column:
    """``(rating/10 + sub-scores) x 10/7`` for a 0-100 rating and six 0-10 scores."""
    total = _c(rating) / F.lit(10.0)
    for s in subscores:
        total = total + _c(s)
    return total * F.lit(10.0) / F.lit(7.0)


# Upper bounds of 100 - score for classes 0 to 4; anything above is class 5.
SCORE_CLASS_CUTS = (1.0, 2.5, 5.0, 10.0, 25.0)


def score_class(score: Column | str, cuts: tuple[float, ...] = SCORE_CLASS_CUTS) -> Column:
    """First class whose cut bounds ``100 - score``; the last class otherwise."""
    gap = F.lit(100.0) - _c(score)
    out = F.lit(len(cuts))
    for i in reversed(range(len(cuts))):
        out = F.when(gap <= F.lit(cuts[i]), F.lit(i)).otherwise(out)
    return F.when(_c(score).isNull(), F.lit(None)).otherwise(out).cast("int")


def fill_defaults(df, defaults: Mapping[str, object]):
    """Per-column defaults for nulls (2, 0, empty text, ``unknown`` ...)."""
    return df.fillna(dict(defaults))


def money_currency(col: Column | str) -> Column:
    """Currency of a price text: a leading sign (``$``, ``€``, ``£``) or a
    trailing three-letter code (``12.5 USD``), upper-cased; null when absent."""
    c = _c(col)
    sign = F.regexp_extract(c, r"^\s*([$€£¥])", 1)
    code = F.upper(F.regexp_extract(c, r"([A-Za-z]{3})\s*$", 1))
    by_sign = (F.when(sign == "$", F.lit("USD")).when(sign == "€", F.lit("EUR"))
               .when(sign == "£", F.lit("GBP")).when(sign == "¥", F.lit("JPY")))
    return F.coalesce(by_sign, F.nullif(code, F.lit("")))


def strip_pattern(col: Column | str, pattern: str) -> Column:
    """Delete every match of a regular expression, then trim
    (``11- `` code prefixes, ``[note]`` suffixes)."""
    return F.trim(F.regexp_replace(_c(col), pattern, ""))


def split_handle(col: Column | str) -> tuple[Column, Column]:
    """``login (Full Name)`` split by position: the text before the first
    `` (`` and the text between it and the last ``)`` (null when absent)."""
    c = _c(col)
    pos = F.instr(c, " (")
    login = F.when(pos > 0, c.substr(F.lit(1), pos - 1)).otherwise(c)
    close = F.length(c) - F.instr(F.reverse(c), ")") + 1
    name = F.when((pos > 0) & (F.instr(c, ")") > 0) & (close >= pos + 2),
                  c.substr(pos + 2, close - pos - 2))
    return login, name


def parse_time(col: Column | str, fmt: str | None = "yyyy/MM/dd") -> Column:
    """Text in ``fmt`` as a timestamp, or epoch seconds when ``fmt`` is None;
    null when unreadable."""
    c = _c(col)
    if fmt is None:
        return epoch_seconds(c)
    return F.try_to_timestamp(c, F.lit(fmt))


def map_array(col: Column | str, fn) -> Column:
    """Apply ``fn`` to every element (token lengths, square roots ...)."""
    return F.transform(_c(col), fn)


def row_total(*cols: Column | str) -> Column:
    """Sum across columns; null if any part is null."""
    total = None
    for c in cols:
        total = _c(c) if total is None else total + _c(c)
    return total


def rate(numerator: Column | str, denominator: Column | str, per: float = 1.0) -> Column:
    """``numerator / denominator * per`` (per 100,000 inhabitants, per km2 ...);
    null when the denominator is zero or null."""
    return F.try_divide(_c(numerator).cast("double") * F.lit(per), _c(denominator).cast("double"))
