"""Monthly sums of the rows that saved filters keep, without comparing every row with every filter.

Rows of one month are sorted by amount within each category and day. A filter's amount
range is then one run of such a list, whose count and sum are differences of running totals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What :func:`month_sums` returns beside the filter's own columns.
SUMS = {"category": pa.string(), "income": pa.int64(), "expenses": pa.int64(), "n_rows": pa.int64(),
        "first_day": pa.int32(), "last_day": pa.int32()}


def _with_sums(filters: pa.Table, values: dict) -> pa.Table:
    for name, kind in SUMS.items():
        filters = filters.append_column(name, pa.array(values.get(name, []), kind))
    return filters


def _wanted_categories(lists: pa.Array, names: pa.Array) -> np.ndarray:
    """Per filter and name, whether the filter's list holds it; an empty list holds all, even the
    missing name, which comes last."""
    size = pc.fill_null(pc.list_value_length(lists), -1).to_numpy(zero_copy_only=False)
    wanted = np.repeat((size == 0)[:, None], len(names) + 1, axis=1)
    code = pc.index_in(pc.list_flatten(lists), names)
    known = pc.is_valid(code)
    wanted[pc.list_parent_indices(lists).filter(known).to_numpy(), code.filter(known).to_numpy()] = True
    return wanted


def month_sums(rows: pa.Table, filters: pa.Table, keep: list[str], block: int = 2_000_000) -> pa.Table:
    """Count, sums and first and last day of the ``rows`` that each filter keeps, per category.

    ``rows``: category, day, weekend, is_income and amount. ``filters``: the columns to ``keep``,
    first_day, last_day, weekend (1 or 0; -1: all days), categories, and the least and greatest
    withdrawal and deposit. Amounts are whole cents, days are numbers.
    """
    made = [_with_sums(filters.select(keep).slice(0, 0), {})]
    if not rows.num_rows:
        return made[0]
    category = rows["category"].combine_chunks().dictionary_encode()
    names = category.dictionary
    code = pc.fill_null(category.indices, len(names)).to_numpy(zero_copy_only=False)
    day, weekend, income, amount = (rows[c].to_numpy() for c in ("day", "weekend", "is_income", "amount"))
    order = np.lexsort((amount, income, day, code))
    code, day, weekend, income, amount = (x[order] for x in (code, day, weekend, income, amount))
    # A list holds the rows of one category, day and kind.
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(code) != 0) | (np.diff(day) != 0) | (income[1:] != income[:-1])
    firsts = np.flatnonzero(new)
    amounts, rank = np.unique(amount, return_inverse=True)
    width = len(amounts) + 1
    place = (np.cumsum(new) - 1) * width + rank
    running = np.concatenate(([0], np.cumsum(amount)))
    code, day, weekend, income = (x[firsts] for x in (code, day, weekend, income))

    step = max(1, block // len(firsts))
    for start in range(0, filters.num_rows, step):
        some = filters.slice(start, step).combine_chunks()
        bound = {c: some[c].to_numpy() for c in (
            "first_day", "last_day", "weekend", "withdrawal_min", "withdrawal_max", "deposit_min", "deposit_max")}
        wanted = _wanted_categories(some["categories"].combine_chunks(), names)[:, code]
        wanted &= (day >= bound["first_day"][:, None]) & (day <= bound["last_day"][:, None])
        wanted &= (bound["weekend"][:, None] < 0) | (bound["weekend"][:, None] == weekend)
        low, high = [], []
        for own, other in (("withdrawal", "deposit"), ("deposit", "withdrawal")):
            low.append(np.searchsorted(amounts, bound[f"{own}_min"], "left"))
            above = np.searchsorted(amounts, bound[f"{own}_max"], "right")
            # The other amount of such a row is 0.
            zero = (bound[f"{other}_min"] <= 0) & (bound[f"{other}_max"] >= 0)
            high.append(np.where(zero, np.maximum(above, low[-1]), low[-1]))
        who, part = np.nonzero(wanted)
        kind = income[part].astype(int)
        begin = np.searchsorted(place, part * width + np.array(low)[kind, who])
        end = np.searchsorted(place, part * width + np.array(high)[kind, who])
        some_rows = end > begin
        who, part, kind, begin, end = (x[some_rows] for x in (who, part, kind, begin, end))
        if not len(who):
            continue
        key = who * (len(names) + 1) + code[part]
        groups = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        total = running[end] - running[begin]
        named = pa.array(code[part[groups]], mask=code[part[groups]] == len(names))
        made.append(_with_sums(some.select(keep).take(pa.array(who[groups])), {
            "category": names.take(named), "n_rows": np.add.reduceat(end - begin, groups),
            "income": np.add.reduceat(total * kind, groups), "expenses": np.add.reduceat(total * (1 - kind), groups),
            "first_day": np.minimum.reduceat(day[part], groups), "last_day": np.maximum.reduceat(day[part], groups)}))
    return pa.concat_tables(made)
