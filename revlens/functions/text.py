"""Scalar expressions on review text, scores and class codes.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class code -> class name used by every stored table.
CLASS_NAMES: Mapping[int, str] = {0: "negatif", 1: "neutre", 2: "positif"}
UNKNOWN_CLASS = "unknown"

# Star strings that count as a valid review score (exact match, no trimming).
VALID_STARS = ("1", "2", "3", "4", "5")

# Everything that is neither a lower-case ASCII letter nor white space.
# White space is the set Python's ``\s`` matches: tab, line feed, vertical
# tab, form feed, carriage return, U+001C-U+001F, U+0085 and every Unicode
# separator (\p{Z}: space separators plus U+2028 and U+2029).  Java's own
# ``\s`` is narrower, so the class is spelled out.
NON_LETTER_OR_SPACE = r"[^a-z\t-\r\x1c-\x1f\x85\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Null -> ""; lower-case; delete all but a-z and white space; no trim.

    Idempotent: cleaning clean text changes nothing.
    """
    return F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))),
                            NON_LETTER_OR_SPACE, "")


def clean_text_sql(column: str) -> str:
    """The same rule as a SQL expression, for a saved ``SQLTransformer``."""
    return (f"regexp_replace(lower(coalesce(`{column}`, '')), "
            f"r'{NON_LETTER_OR_SPACE}', '')")


def valid_score(c: Column | str) -> Column:
    """True when the score is exactly one of the strings "1" to "5"."""
    return F.coalesce(_col(c).isin(*VALID_STARS), F.lit(False))


def star_label(c: Column | str) -> Column:
    """Stars -> class code as a double: 1-2 -> 0.0, 3 -> 1.0, 4-5 -> 2.0."""
    stars = _col(c).try_cast("int")
    return (F.when(stars > 3, F.lit(2.0))
            .when(stars == 3, F.lit(1.0))
            .otherwise(F.lit(0.0)))


def binary_label(c: Column | str) -> Column:
    """2.0 when the string is greater than "3" in code-point order, else 0.0.

    Null gives 0.0.  This mirrors a flag the stream scorer derives from the
    message score; it is not a ground-truth label.
    """
    return F.when(F.coalesce(_col(c) > F.lit("3"), F.lit(False)),
                  F.lit(2.0)).otherwise(F.lit(0.0))


def class_name(c: Column | str, names: Mapping[int, str] = CLASS_NAMES,
               unknown: str = UNKNOWN_CLASS) -> Column:
    """Class code (any numeric type) -> name; anything else -> ``unknown``."""
    code = _col(c).cast("double")
    expr = None
    for value, name in names.items():
        expr = (F.when(code == float(value), F.lit(name)) if expr is None
                else expr.when(code == float(value), F.lit(name)))
    return expr.otherwise(F.lit(unknown))


def text_prefix(c: Column | str, n: int, null_as_empty: bool = True) -> Column:
    """The first ``n`` code points of the text ("" for null when asked)."""
    value = F.coalesce(_col(c), F.lit("")) if null_as_empty else _col(c)
    return F.substring(value, 1, n)


def int_or_zero(c: Column | str) -> Column:
    """An optionally signed decimal integer within 64 bits, else 0.

    Surrounding white space (the cleaning rule's set: ASCII controls,
    U+001C-U+001F, U+0085 and Unicode separators) is allowed; null, "",
    fractions, words and values beyond 64 bits give 0.
    """
    space = r"[\t-\r\x1c-\x1f\x85\p{Z}]*"
    digits = F.regexp_extract(_col(c).cast("string"), f"^{space}([+-]?[0-9]+){space}\\z", 1)
    parsed = F.when(digits != "", digits.try_cast("bigint"))
    return F.coalesce(parsed, F.lit(0).cast("bigint"))


def epoch_seconds_or_null(c: Column | str) -> Column:
    """A Time string of 1 to 10 decimal digits as epoch seconds, else null."""
    text = _col(c)
    # \z, unlike $, does not match before a final line break.
    return F.when(text.rlike(r"^[0-9]{1,10}\z"), text.try_cast("bigint"))


def code_to_string(c: Column | str, default: int = 0) -> Column:
    """A class code double truncated to an integer string (2.0 -> "2")."""
    return F.coalesce(_col(c).cast("int"), F.lit(default)).cast("string")


def format_percent(c: Column | str) -> Column:
    """A fraction as a percentage with two decimals, half up: 0.8541 -> "85.41%".

    The value is rounded in decimal arithmetic so that 0.00125 gives 0.13%.
    """
    scaled = F.round(_col(c).cast("decimal(38,18)") * F.lit(100), 2).cast("decimal(38,2)")
    return F.when(_col(c).isNotNull(), F.concat(scaled.cast("string"), F.lit("%")))


def sentiment_badge(c: Column | str) -> Column:
    """Prefix a class name with a face: positive, neutral, anything else."""
    name = _col(c)
    face = (F.when(name == "positif", F.lit("\U0001F60A"))
            .when(name == "neutre", F.lit("\U0001F610"))
            .otherwise(F.lit("\U0001F620")))
    return F.concat(face, F.lit(" "), F.coalesce(name, F.lit("")))
