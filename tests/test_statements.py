"""Statement ingestion on files built here, in several dialects, checked against
the rows they were made from. All statement content is made up for the tests."""

import datetime as dt
from decimal import Decimal
from ledgerlens.operators.reconcile import balance_gaps

ROWS = [  # date, description, deposit, withdrawal
    (dt.date(2024, 1, 15), "Salary, January", Decimal("1200.50"), Decimal("0")),
    (dt.date(2024, 1, 16), 'Café "Zürich"', Decimal("0"), Decimal("4.20")),
    (dt.date(2024, 1, 23), "Gas Station", Decimal("0"), Decimal("1234.56")),
]


def _csv(sep, header, date_fmt, dec_comma, bom=False, crlf=False, encoding="utf-8", symbol="$"):
    def money(v):
        s = f"{v:.2f}"
        if dec_comma:
            s = s.replace(".", ",")
        return f"{symbol}{s}" if v else "0"

    def cell(s):
        return f'"{s.replace(chr(34), chr(34) * 2)}"' if (sep in s or '"' in s) else s
    nl = "\r\n" if crlf else "\n"
    lines = [sep.join(header)]
    for d, desc, dep, wd in ROWS:
        lines.append(sep.join([d.strftime(date_fmt), cell(desc), money(dep), money(wd)]))
    text = nl.join(lines) + nl + nl  # a trailing blank line
    data = text.encode(encoding)
    return (b"\xef\xbb\xbf" + data) if bom else data


def test_balances_that_do_not_follow_are_listed(spark):
    # made-up lines: (file, line, deposit, withdrawal, balance)
    lines = [(1, 1, 100, 0, 100), (1, 2, 0, 30, None), (1, 3, 0, 20, 50), (1, 5, 5, 0, 60), (1, 2_000_000, 0, 10, 50), (2, 1, 9, 0, 1)]
    df = spark.createDataFrame([("x", *r) for r in lines], "source string, file_id long, line long, deposit int, withdrawal int, balance int")
    df = df.selectExpr("source", "file_id", "line", *[f"cast({c} as decimal(18,2)) {c}" for c in ("deposit", "withdrawal", "balance")])
    assert [(r.file_id, r.line, int(r.expected), int(r.difference)) for r in balance_gaps(df).collect()] == [(1, 5, 55, 5)]
