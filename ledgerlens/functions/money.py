"""Money cells as written in statements -> DECIMAL(18,2), with a parse flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
BALANCE = "decimal(28,2)"

# Characters dropped before parsing: currency symbols and white space.
_DROP = r"(?U)[\s$€£]"


def _parse(cleaned: Column, out_type: str) -> Column:
    wide = cleaned.try_cast("decimal(38,10)")
    return F.round(wide, 2).try_cast(out_type)


def _is_blank(cell: Column) -> Column:
    return cell.isNull() | (F.regexp_replace(cell, r"(?U)\s", "") == "")


def money_cleaned(cell: Column | str, decimal_comma: Column | bool = False) -> Column:
    """The cell with symbols, spaces and thousands separators removed.

    With ``decimal_comma`` the dot groups thousands and the comma marks decimals.
    """
    cell = F.col(cell) if isinstance(cell, str) else cell
    base = F.regexp_replace(cell, _DROP, "")
    comma_style = F.regexp_replace(F.regexp_replace(base, r"\.", ""), ",", ".")
    dot_style = F.regexp_replace(base, ",", "")
    if isinstance(decimal_comma, bool):
        return comma_style if decimal_comma else dot_style
    return F.when(decimal_comma, comma_style).otherwise(dot_style)


def clean_money(cell: Column | str, decimal_comma: Column | bool = False,
                out_type: str = MONEY) -> tuple[Column, Column]:
    """(value, flagged): blank or NULL gives 0 unflagged; a non-blank cell that
    does not parse gives 0 flagged; values are rounded half up to cents."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    parsed = _parse(money_cleaned(cell, decimal_comma), out_type)
    zero = F.lit(0).cast(out_type)
    blank = _is_blank(cell)
    value = F.when(blank, zero).otherwise(F.coalesce(parsed, zero))
    flagged = ~blank & parsed.isNull()
    return value, flagged


def clean_balance(cell: Column | str, decimal_comma: Column | bool = False) -> tuple[Column, Column]:
    """Like ``clean_money`` but a NULL cell stays NULL (blank still gives 0)."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    value, flagged = clean_money(cell, decimal_comma, BALANCE)
    return F.when(cell.isNull(), F.lit(None).cast(BALANCE)).otherwise(value), flagged


def split_signed(amount: Column) -> tuple[Column, Column]:
    """(deposit, withdrawal) from one signed amount; NULL gives (0, 0)."""
    zero = F.lit(0).cast(MONEY)
    dep = F.when(amount > 0, amount).otherwise(zero).cast(MONEY)
    wd = F.when(amount < 0, -amount).otherwise(zero).cast(MONEY)
    return dep, wd


def stated_balance(cell: Column | str, decimal_comma: Column | bool = False) -> Column:
    """The balance a cell states, or NULL if it is missing, blank or unreadable."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    value, flagged = clean_money(cell, decimal_comma, BALANCE)
    return F.when(~_is_blank(cell) & ~flagged, value)
