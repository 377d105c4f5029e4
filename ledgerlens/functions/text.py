"""Text expressions over the description column; all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (no-break space included).
WS = r"(?U)\s"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def display_text(desc: Column | str, unknown: str = "Unknown Transaction") -> Column:
    return F.coalesce(_c(desc), F.lit(unknown))


def is_valid_text(desc: Column | str) -> Column:
    """Not NULL, not blank after trimming, and not 'nan' in any case."""
    return F.coalesce(~_c(desc).rlike(r"(?U)^\s*+(?:[nN][aA][nN]\s*+)?\z"), F.lit(False))


def normalized_text(desc: Column | str) -> Column:
    """Lower-cased; anything but ASCII letters, digits and white space becomes a
    space; white space runs collapse to one space; trimmed; NULL gives ''."""
    return F.coalesce(F.trim(F.regexp_replace(F.lower(_c(desc)), "[^a-z0-9]+", " ")), F.lit(""))


def words(desc: Column | str) -> Column:
    """Runs of non-white-space characters; NULL gives an empty array."""
    return F.coalesce(F.regexp_extract_all(_c(desc), F.lit(r"(?U)\S+"), F.lit(0)),
                      F.array().cast("array<string>"))


def word_count(desc: Column | str) -> Column:
    return F.size(words(desc))


def first_word(desc: Column | str, unknown: str = "Unknown") -> Column:
    w = words(desc)
    return F.when(F.size(w) > 0, w[0]).otherwise(F.lit(unknown))


def lower_tokens(desc: Column | str) -> Column:
    """Lower-cased white-space-separated tokens; punctuation stays in the token."""
    return words(F.lower(_c(desc)))


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover
    return StopWordsRemover.loadDefaultStopWords("english")
