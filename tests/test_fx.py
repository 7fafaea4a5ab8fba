import datetime as dt
from decimal import Decimal

from builders import FX_SCHEMA, quotes
from costline.plans import fx as X

D = dt.date
TS = dt.datetime(2020, 1, 1)


def test_rate_load_latest_wins_and_defaults(spark):
    rows = {(r.from_currency, r.provider): r for r in X.fx_rate_load(quotes(spark)).collect()}
    assert rows[("USD", "MANUAL_CSV")].rate == Decimal("0.6000000000")
    assert rows[("USD", "MANUAL_CSV")].is_estimated is True
    assert rows[("EUR", "DESK")].is_estimated is False


def _rates(spark):
    rows = [(D(2020, 1, 1), "EUR", "GBP", Decimal("0.8"), "A", "0", TS),
            (D(2020, 1, 1), "USD", "GBP", Decimal("0.5"), "B", "0", TS),
            (D(2019, 1, 1), "XOF", "GBP", Decimal("0.001"), "C", "0", TS)]
    return X.fx_rate_load(spark.createDataFrame(rows, FX_SCHEMA))


def test_four_conversion_cases(spark):
    rates = _rates(spark)
    lines = spark.createDataFrame([("1", "EUR", D(2020, 6, 1), Decimal("10")), ("2", "GBP", D(2020, 6, 1), Decimal("10")),
                                   ("3", "USD", D(2020, 6, 1), Decimal("10")), ("4", "XOF", D(2020, 6, 1), Decimal("10"))],
                                  "id string, cur string, d date, amt decimal(18,4)")
    got = {r.id: r for r in X.convert_frame(lines, rates, "amt", "cur", "d", "USD").collect()}
    assert (got["3"].rate, got["3"].provider) == (Decimal("1.0000000000"), "IDENTITY")
    assert (got["2"].rate, got["2"].provider, got["2"].amount_target) == (Decimal("2.0000000000"), "B",
                                                                          Decimal("20.0000"))
    assert (got["1"].rate, got["1"].provider) == (Decimal("1.6000000000"), "A|B")
    assert got["4"].status == "FX_RATE_MISSING" and got["4"].rate is None  # XOF rate is 517 days old


def test_asof_status(spark):
    rates = _rates(spark)
    # The XOF rate is dated 2019-01-01: exactly 400 days old on 2020-02-05 is still accepted.
    probes = spark.createDataFrame([("XOF", D(2020, 2, 5)), ("XOF", D(2020, 2, 6)), ("JPY", D(2020, 1, 1))],
                                   "currency string, probe_date date")
    got = {(r.currency, r.probe_date): r.status for r in X.fx_asof(probes, rates).collect()}
    assert got == {("XOF", D(2020, 2, 5)): "OK", ("XOF", D(2020, 2, 6)): "STALE", ("JPY", D(2020, 1, 1)): "MISSING"}


def test_annual_average_and_policy(spark):
    rows = [(D(2020, 1, 1), "EUR", "GBP", Decimal("0.8"), "A", "0", TS),
            (D(2020, 6, 1), "EUR", "GBP", Decimal("0.9"), "B", "1", TS)]
    rates = X.fx_rate_load(spark.createDataFrame(rows, FX_SCHEMA))
    avg = X.fx_annual_average(rates).collect()[0]
    assert (avg.average_rate, avg.observations, avg.is_estimated, avg.providers) == (
        Decimal("0.8500000000"), 2, True, "A,B")
    probes = spark.createDataFrame([(2020, "EUR"), (2020, "GBP"), (2021, "EUR")], "reporting_year int, source_currency string")
    got = {(r.reporting_year, r.source_currency): (r.rate, r.provider, r.status)
           for r in X.annual_rates(probes, rates).collect()}
    assert got[(2020, "EUR")] == (Decimal("0.8500000000"), "ANNUAL_AVERAGE[A,B]", "OK")
    assert got[(2020, "GBP")][1] == "IDENTITY"
    assert got[(2021, "EUR")][2] == "FX_RATE_MISSING"
    ye = {(r.reporting_year, r.source_currency): r.rate for r in X.annual_rates(probes, rates, "YEAR_END").collect()}
    assert ye[(2020, "EUR")] == Decimal("0.9000000000")


def test_ecb_parse_and_rebase(spark):
    # A made-up reference-rate document with a namespace prefix and attributes in either order.
    xml = ('<g:Envelope xmlns:g="urn:x"><Cube><Cube time="2020-01-02"><Cube currency="USD" rate="1.25"/>'
           '<Cube rate="0.8" currency="GBP"/></Cube><Cube time="2020-01-03"><Cube currency="USD" rate="1.2"/>'
           '</Cube></Cube></g:Envelope>')
    feeds = spark.createDataFrame([(1, dt.datetime(2020, 1, 4), "DAILY", xml)],
                                  "feed_id bigint, fetched_at timestamp, feed_kind string, xml string")
    q = {(r.rate_date, r.currency): r.units_per_eur for r in X.ecb_rate_load(feeds).collect()}
    assert q[(D(2020, 1, 2), "EUR")] == Decimal("1.0000000000") and q[(D(2020, 1, 2), "GBP")] == Decimal("0.8")
    reb = {(r.rate_date, r.currency): (r.rate, r.status) for r in X.ecb_rebase(X.ecb_rate_load(feeds)).collect()}
    assert reb[(D(2020, 1, 2), "USD")] == (Decimal("0.6400000000"), "OK")
    assert reb[(D(2020, 1, 2), "EUR")] == (Decimal("0.8000000000"), "OK")
    assert reb[(D(2020, 1, 3), None)] == (None, "BASE_MISSING")


def test_ecb_documents_in_other_spellings(spark):
    """Closing tags, prefixes, attribute order and a date without quotes; the document is made up for the test."""
    xml = ('<a:Envelope xmlns:a="urn:a" xmlns:b="urn:b"><b:Cube><b:Cube time="2020-01-02">'
           '<b:Cube rate="1.25" currency="usd"></b:Cube><b:Cube currency="GBP" rate="0.5"/></b:Cube>'
           "<b:Cube time='2020-01-03'></b:Cube></b:Cube></a:Envelope>")
    feeds = spark.createDataFrame([(1, dt.datetime(2020, 1, 4), "DAILY", xml), (2, dt.datetime(2020, 1, 5), "DAILY", "broken")],
                                  "feed_id bigint, fetched_at timestamp, feed_kind string, xml string")
    got = {(str(r.rate_date), r.currency): float(r.units_per_eur) for r in X.ecb_rate_load(feeds).collect()}
    assert got == {("2020-01-02", "USD"): 1.25, ("2020-01-02", "GBP"): 0.5, ("2020-01-02", "EUR"): 1.0, ("2020-01-03", "EUR"): 1.0}
