"""Date cells of many styles -> TIMESTAMP_NTZ.

Formats are tried in order and the whole (trimmed) text must match; the first
valid calendar date wins. Failing all of them, the first ``d-d-d`` run in the
text (separators ``/ - .``) is read by position. The clock is never used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.rules import DATE_FORMATS

_RUN = r"(\d+)[/.\-](\d+)[/.\-](\d+)"

# A cheap necessary condition on the text's shape for each pattern letter group, so
# that a pattern is only tried on text it could match; parse attempts that fail
# are far costlier than a regular-expression test.
_SHAPE_PARTS = [("yyyy", r"\d{4,}"), ("MMMM", r"[^\W\d_]+"), ("MMM", r"[^\W\d_]+"), ("MM", r"\d{1,2}"),
                ("dd", r"\d{1,2}"), ("M", r"\d{1,2}"), ("d", r"\d{1,2}"), ("H", r"\d{1,2}"),
                ("mm", r"\d{2}"), ("ss", r"\d{2}"), ("SSSSSS", r"\d{1,9}")]


def format_shape(fmt: str) -> str:
    """A regular expression that every text matching the pattern ``fmt`` matches."""
    out, i = [], 0
    while i < len(fmt):
        if fmt[i] == "'":
            j = fmt.index("'", i + 1)
            out.append(re.escape(fmt[i + 1:j]))
            i = j + 1
            continue
        for token, rx in _SHAPE_PARTS:
            if fmt.startswith(token, i):
                out.append(rx)
                i += len(token)
                break
        else:
            out.append(r"\s+" if fmt[i] == " " else re.escape(fmt[i]))
            i += 1
    return "(?U)^" + "".join(out) + "$"


def _try(text: Column, fmt: str, guard: bool = False) -> Column:
    parsed = F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(text.rlike(format_shape(fmt)), parsed) if guard else parsed


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y.cast("string"), m.cast("string"), d.cast("string"))
    return _try(text, "yyyy-M-d")


def fallback_date(text: Column) -> Column:
    """Read the first digits-sep-digits-sep-digits run by position.

    A 4-digit first part is the year (year-month-day). Otherwise the last part is
    the year (two digits: below 50 -> 20xx, else 19xx) and the first two parts are
    month then day, unless the first exceeds 12.
    """
    a_s = F.regexp_extract(text, _RUN, 1)
    b_s = F.regexp_extract(text, _RUN, 2)
    c_s = F.regexp_extract(text, _RUN, 3)
    found = a_s != ""
    a, b, c = (s.try_cast("int") for s in (a_s, b_s, c_s))
    year_first = F.length(a_s) == 4
    year_last = F.when(F.length(c_s) == 4, c).when(
        F.length(c_s) <= 2, F.when(c < 50, c + 2000).otherwise(c + 1900))
    month_first = a <= 12
    m = F.when(month_first, a).otherwise(b)
    d = F.when(month_first, b).otherwise(a)
    parsed = F.when(year_first, _ymd(a, b, c)).otherwise(_ymd(year_last, m, d))
    return F.when(found, parsed)


def parse_date(cell: Column | str, formats: Sequence[str] = DATE_FORMATS,
               fallback: bool = True) -> Column:
    """TIMESTAMP_NTZ of a date cell, or NULL when it cannot be read."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    text = F.trim(cell)
    tries = [_try(text, f, guard=True) for f in formats]
    if fallback:
        tries.append(fallback_date(text))
    return F.when(text.isNull() | (text == ""), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(*tries))
