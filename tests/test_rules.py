"""Hand-computed cases for the rule-based operators, on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_date
from ledgerlens.functions.keywords import keyword_counts
from ledgerlens.functions.money import clean_balance, clean_money, split_signed
from ledgerlens.functions.text import is_valid_text, normalized_text
from ledgerlens.operators import cashflow as cf
from ledgerlens.operators import forecast as fc
from ledgerlens.operators.budget import budget_vs_actual
from ledgerlens.operators.categorize import first_match_category, scored_category, with_categories
from ledgerlens.operators.filters import category_predicate, date_range_predicate


CATEGORY_CASES = [
    # description, first match, scored, scored confidence, ensemble, ledger category
    ("Salary Deposit", "other", "other", 0.1, "other", "other"),
    ("Grocery Store", "shopping", "shopping", 0.1, "other", "shopping"),
    ("coffee", "food_dining", "finance", 0.125, "finance", "food_dining"),
    ("Hotel booking in Paris", "education", "travel", 0.25, "travel", "education"),
    ("Airline flight booking", "education", "travel", 0.375, "travel", "travel"),
    ("Walmart retail store lunch", "food_dining", "shopping", 0.3, "shopping", "food_dining"),
    ("Walmart retail store purchase with coffee", "food_dining", "shopping", 0.4, "shopping", "shopping"),
    ("gas_bill autopay", "transportation", "transportation", 0.1, "other", "transportation"),
    (None, "other", "other", 0.1, "other", "other"),
    ("   ", "other", "other", 0.1, "other", "other"),
]


def test_categorization_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CATEGORY_CASES)], "id int, description string")
    out = with_categories(df.withColumn("fm", first_match_category("description"))
                          .withColumn("__n", normalized_text("description"))
                          .withColumn("sc", scored_category("__n")))
    got = {r.id: r for r in out.collect()}
    for i, (_, fm, sc, conf, ens, led) in enumerate(CATEGORY_CASES):
        r = got[i]
        assert r.fm == fm, CATEGORY_CASES[i]
        assert (r.sc.category, r.sc.confidence) == (sc, pytest.approx(conf)), CATEGORY_CASES[i]
        assert r.ensemble.category == ens, CATEGORY_CASES[i]
        assert r.ledger_category == led, CATEGORY_CASES[i]


def test_normalized_text(spark):
    df = spark.createDataFrame([("Café Zürich",), ("gas_bill",), ("  A  b\t",), (None,)], "d string")
    assert [r[0] for r in df.select(normalized_text("d")).collect()] == ["caf z rich", "gas bill", "a b", ""]


@pytest.fixture()
def gap_months(spark):
    rows = [(1, dt.date(2024, 1, 1), Decimal("100")), (1, dt.date(2024, 2, 1), Decimal("-300")),
            (1, dt.date(2024, 4, 1), Decimal("200")), (1, dt.date(2024, 5, 1), Decimal("400"))]
    return spark.createDataFrame(rows, "user_id long, month date, net_flow decimal(29,2)")


def test_series_with_gap(gap_months):
    cum = [float(r.cum_net_flow) for r in cf.cumulative_net_flow(gap_months).orderBy("month").collect()]
    assert cum == [100, -200, 0, 400]
    vol = [r.volatility for r in cf.rolling_volatility(gap_months).orderBy("month").collect()]
    assert vol[0] is None
    assert vol[1:] == pytest.approx([282.8427, 264.5751, 360.5551], abs=1e-4)
    risk = cf.risk_metrics(gap_months).first()
    assert (risk.volatility, risk.max_drawdown, risk.risk_level) == (pytest.approx(294.3920, abs=1e-4), 300, "Low")
    trend = fc.net_flow_trend(gap_months).first()
    assert (trend.slope, trend.intercept) == (pytest.approx(140), pytest.approx(-110))
    fcast = fc.net_flow_forecast(gap_months, horizon=2).orderBy("step").collect()
    assert [r.month for r in fcast] == [dt.date(2024, 6, 1), dt.date(2024, 7, 1)]
    assert [r.forecast for r in fcast] == pytest.approx([450, 590])
    assert fcast[0].upper - fcast[0].forecast == pytest.approx(394.4424, abs=1e-4)
    ins = fc.forecast_insights(gap_months, horizon=2).first()
    assert (ins.mean_forecast, ins.recent_mean, ins.change_pct) == (
        pytest.approx(520), pytest.approx(100), pytest.approx(420))
    assert (ins.outlook, ins.trend) == ("Positive", "Improving")


def test_dates(spark):
    cells = ["01/02/2023", "01-02-2023", "01.02.2023", "13/02/2023", "1/2/75", "paid on 2023-01-05",
             "2023-02-30", "junk", "", None, "Apr 5, 2023", "2023-04-05 13:07:00"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "d string")
           .select(parse_date("d")).collect()]
    assert got[:6] == [dt.datetime(2023, 1, 2)] * 3 + [dt.datetime(2023, 2, 13), dt.datetime(1975, 1, 2),
                                                        dt.datetime(2023, 1, 5)]
    assert got[6:10] == [None] * 4
    assert got[10:] == [dt.datetime(2023, 4, 5), dt.datetime(2023, 4, 5, 13, 7)]


def test_money(spark):
    cells = ["$1,234.50", "1.2E+3", "(12.5)", "n/a", "--", "1.234,56", "", None, "-4.005", "€ 7"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    v, f = clean_money("c")
    b, _ = clean_balance("c")
    got = [(r.v, r.f, r.b) for r in df.select(v.alias("v"), f.alias("f"), b.alias("b")).collect()]
    assert [x[0] for x in got] == [Decimal(s) for s in
                                   ["1234.50", "1200.00", "0.00", "0.00", "0.00", "1.23", "0.00", "0.00",
                                    "-4.01", "7.00"]]
    assert [x[1] for x in got] == [False, False, True, True, True, False, False, False, False, False]
    assert got[7][2] is None and got[6][2] == Decimal("0.00")
    amt = spark.createDataFrame([(Decimal("10"),), (Decimal("-4"),), (None,)], "a decimal(18,2)")
    dep, wd = split_signed(F.col("a"))
    assert [(float(r[0]), float(r[1])) for r in amt.select(dep, wd).collect()] == [(10, 0), (0, 4), (0, 0)]


def test_filters(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 31, 18, 0), None), (2, dt.datetime(2024, 4, 1), "x")],
                               "id int, date timestamp_ntz, category string")
    assert [r.id for r in df.filter(date_range_predicate("2024-03-01", "2024-03-31")).collect()] == [1]
    assert df.filter(category_predicate([])).count() == 2
    assert [r.id for r in df.filter(category_predicate(["x"])).collect()] == [2]


def test_budget_bands(spark):
    led = spark.createDataFrame(
        [(1, "a", Decimal("80")), (1, "b", Decimal("100")), (1, "c", Decimal("101")), (1, "d", Decimal("5")),
         (1, None, Decimal("1"))], "user_id long, category string, withdrawal decimal(18,2)")
    budgets = spark.createDataFrame(
        [(1, 1, "a", Decimal("100")), (2, 1, "b", Decimal("100")), (3, 1, "c", Decimal("100")),
         (4, 1, "c", Decimal("1000")), (5, 1, "c", Decimal("100"))],
        "budget_id long, user_id long, category string, budget_limit decimal(18,2)")
    got = {r.category: r for r in budget_vs_actual(led, budgets).collect()}
    assert (got["a"].band, got["b"].band, got["c"].band) == ("green", "orange", "red")
    assert got["c"].over and not got["b"].over
    assert got["d"].budget_limit is None and got["d"].usage_pct is None and got["d"].over is False
    assert got[None].over is False


def test_vector_prototypes(spark):
    from ledgerlens.operators.categorize import vector_prototype_category
    protos = [("a", [1.0, 0.0]), ("b", [0.0, 1.0])]
    df = spark.createDataFrame([(1, [0.9, 0.1]), (2, [0.1, 0.9]), (3, [0.0, 0.0]), (4, [1.0, 0.0, 0.0]),
                                (5, None)], "id int, v array<float>")
    got = {r.id: (r.c.category, r.c.confidence)
           for r in df.select("id", vector_prototype_category("v", protos).alias("c")).collect()}
    assert got[1][0] == "a" and got[2][0] == "b"
    assert got[1][1] == pytest.approx(0.9 / (0.82 ** 0.5), rel=1e-6)
    assert got[3] == ("other", 0.1) and got[4] == ("other", 0.1) and got[5] == ("other", 0.1)


def test_vectors_are_compared_with_each_prototype_once(spark):
    from ledgerlens.operators.categorize import vector_prototype_category
    protos = [(str(i), [float(i == j) for j in range(12)]) for i in range(12)]
    df = spark.createDataFrame([([0.0] * 11 + [2.0],)], "v array<double>").select(vector_prototype_category("v", protos).alias("c"))
    assert df._jdf.queryExecution().analyzed().toString().count("v#") < 5
    assert df.first().c == ("11", 1.0)


def test_keywords_are_counted_per_category(spark):
    counts = keyword_counts([["bus", "taxi"], ["bus", "café"], []])
    texts = spark.createDataFrame([(0, "bus bus taxi"), (1, "a café"), (2, ""), (3, None), (4, "minibus")], "id int, t string")
    found = {r.id: r.n for r in texts.select("id", counts("t").alias("n")).collect()}
    assert found == {0: [2, 1, 0], 1: [0, 1, 0], 2: [0, 0, 0], 3: [0, 0, 0], 4: [1, 1, 0]}


def test_blank_and_nan_texts_are_not_valid(spark):
    texts = ["", " \t\n", " ", "nan", " NaN\n", " nAn", None, "nano", "a nan", "nan nan", "x\n", "-"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    assert [r.id for r in rows.where(is_valid_text("t")).orderBy("id").collect()] == [7, 8, 9, 10, 11]
