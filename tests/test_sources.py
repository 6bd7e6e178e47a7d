"""Landed response files, universe filters and frame unions."""

import datetime as dt
import os

from pyspark.sql import functions as F

from barflow.operators.canonical import combine, in_universe
from barflow.sources import payloads
from barflow.sources.payloads import as_responses, ingest_payloads, read_payload_files
from barflow.sources.tables import QUOTE_PAYLOADS_SCHEMA


def test_landed_json_files_ingest_like_stored_responses(spark, scratch):
    # Made-up response bodies for the test, one file per symbol.
    bodies = {
        "ABC.json": '{"Meta Data": {"2. Symbol": "XYZ"}, "Time Series (Daily)": {"2024-01-03": '
                    '{"1. open": "10.0000", "2. high": "11.0000", "3. low": "9.5000", '
                    '"4. close": "10.5000", "5. volume": "1200"}, "2024-01-02": {"1. open": 9.5, '
                    '"2. high": 10.25, "3. low": 9.0, "4. close": 10.0, "5. volume": 900}}}',
        "def.json": '{"Note": "Call frequency exceeded; retry later."}',
    }
    for name, body in bodies.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(body)
    files = read_payload_files(spark, scratch)
    assert sorted(r.symbol for r in files.collect()) == ["ABC", "DEF"]
    bars = ingest_payloads(as_responses(files, dt.datetime(2024, 1, 4))).orderBy("trade_date")
    rows = bars.collect()
    assert [(r.symbol, r.trade_date, r.close, r.volume) for r in rows] == [
        ("ABC", dt.date(2024, 1, 2), 10.0, 900), ("ABC", dt.date(2024, 1, 3), 10.5, 1200)]
    only = read_payload_files(spark, scratch, symbols=["def"])
    assert [r.symbol for r in only.collect()] == ["DEF"]


def test_universe_filters_and_combine(spark):
    a = spark.createDataFrame([("A", 1), ("B", 2)], "symbol string, v int")
    b = spark.createDataFrame([("C", 3.0)], "symbol string, w double")
    both = combine(a, b)
    assert both.count() == 3 and set(both.columns) == {"symbol", "v", "w"}
    assert [r.symbol for r in in_universe(both, ["A", "C"]).orderBy("symbol").collect()] == ["A", "C"]
    universe = spark.createDataFrame([("B",)], "symbol string")
    assert [r.symbol for r in in_universe(both, universe).collect()] == ["B"]
    assert in_universe(both.where(F.col("symbol") == "Z"), ["Z"]).count() == 0


def test_only_whole_json_bodies_count(spark):
    """Bodies made up to break the parser: text after the end, and repeated keys."""
    day = '{"1. open": "1", "2. high": "3", "3. low": "1", "4. close": "2", "5. volume": "7"}'
    good = '{"Time Series (Daily)": {"2024-01-02": %s}}'
    bodies = {
        good % day: None, " " + good % day + "\n": None, good % day + "] x": "invalid_json", good % day + " x": "invalid_json", good % day + ", 1": "invalid_json",
        good % day + ',"#end"': "invalid_json", (good % day)[:-1]: "invalid_json", "{}": "no_series", '{"a": 1, "a": 2}': "no_series", '{"Note": "x", "Note": "y"}': "provider_message",
        '{"Time Series (Daily)": {}, "Time Series (Daily)": {"2024-01-02": {"4. close": "9", "4. close": "2"}, "2024-01-02": %s}}' % day: None,
        '{"Time Series (Daily)": {"2024-01-02": %s, "2024-01-02": %s}} x' % (day, day): "invalid_json", "[1, 2]": "no_series", "1": "no_series", "": "empty",
    }
    rows = [(i, "ABC", None, "full", 1, 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, QUOTE_PAYLOADS_SCHEMA)
    failed = {r.payload_id: r.reason for r in payloads.payload_failures(df).collect()}
    assert [failed.get(i) for i in range(len(bodies))] == list(bodies.values())
    parsed = payloads.parse_daily_series(df).select("payload_id", "open", "close", "volume").collect()
    assert sorted(map(tuple, parsed)) == [(0, 1.0, 2.0, 7), (1, 1.0, 2.0, 7), (10, 1.0, 2.0, 7)]
