import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from costline.functions.codes import fold_ascii_text, stable_code
from costline.functions.dates import cyyddd_to_date, date_to_cyyddd, is_configured_period
from costline.functions.numbers import parse_decimal, parse_year, ratio
from costline.functions.text import currency_code, strip


def test_cyyddd_round_trip_and_edges(spark):
    assert date_to_cyyddd(dt.date(2025, 6, 24)) == 125175
    df = spark.createDataFrame([(125175,), (118001,), (120366,), (0,), (-5,), (None,)], "n int")
    got = [r[0] for r in df.select(cyyddd_to_date("n")).collect()]
    assert got == [dt.date(2025, 6, 24), dt.date(2018, 1, 1), dt.date(2020, 12, 31), None, None, None]


def test_strip_removes_any_white_space(spark):
    df = spark.createDataFrame([("  ab \t",), ("  ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip("s")).collect()] == ["ab", "", None]


def test_currency_default_for_blank(spark):
    df = spark.createDataFrame([(" eur ",), ("",), (None,), ("usd",)], "c string")
    assert [r[0] for r in df.select(currency_code("c", "GBP")).collect()] == ["EUR", "GBP", "GBP", "USD"]


def test_lenient_year_and_amount(spark):
    df = spark.createDataFrame([("2021.0", " 1.5E3 "), (" 2021 ", "12 345,00"), ("n/a", ""), ("", "0.00005")],
                               "y string, a string")
    rows = df.select(parse_year("y"), parse_decimal("a")).collect()
    assert [r[0] for r in rows] == [2021, 2021, None, None]
    assert [r[1] for r in rows] == [Decimal("1500.0000"), None, None, Decimal("0.0001")]


def test_ratio_is_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 4.0)], "n double, d double")
    assert [r[0] for r in df.select(ratio("n", "d", 100.0)).collect()] == [None, None, 75.0]


def test_period_window(spark):
    df = spark.createDataFrame([("2018-01",), ("2025-12",), ("2024-1",), ("2026-01",), ("",), (None,)], "p string")
    got = [r[0] for r in df.select(is_configured_period("p", "2018-01", "2025-12")).collect()]
    assert got == [True, True, False, False, False, False]


def test_stable_code(spark):
    long = "Terminaux-PF-Quai Conteneurs Frigorifiques"
    df = spark.createDataFrame([("Accès  Nautique!",), ("---",), (long,)], "label string")
    got = [r[0] for r in df.select(stable_code("label")).collect()]
    assert got[0] == "ACCES-NAUTIQUE"
    assert got[1] == "UNMAPPED"
    import hashlib
    assert got[2] == "TERMINAUX-PF-QUAI-C-" + hashlib.sha1(long.encode()).hexdigest()[:6].upper()
    assert fold_ascii_text("Énergie") == "Energie"


def test_times_rate_rounds_once(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from costline.functions.numbers import times_rate

    pairs = [("123456.7891", "1.1634567891"), ("-0.0001", "0.5"), ("100000000000000.1234", "762.0345678912"), ("0.0003", "0.1666666666")]
    rows = spark.createDataFrame(pairs, "a string, r string").selectExpr("cast(a as decimal(28,4)) a", "cast(r as decimal(18,10)) r")
    for row in rows.select("a", "r", times_rate("a", "r").alias("x")).collect():
        assert row.x == (row.a * row.r).quantize(Decimal("0.0001"), ROUND_HALF_UP)
