"""Edge cases of parsing, pricing and trace cleaning, on rows built in the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellarbook import jobs
from cellarbook.functions.calendar import iso_week_window, iso_year
from cellarbook.functions.money import signed_amount, to_double
from cellarbook.functions.parsing import nanos_to_timestamp, order_fields, parse_log_time, parse_units, quote_code
from cellarbook.operators import prices, restatements, traces
from cellarbook.session import prepare_session
from cellarbook.sources.catalog import parse_catalog_lines
from cellarbook.sources.logs import parse_log_lines
from tests.conftest import bag, write_tables
from tests.golden import nanos


def test_units_parse_without_ansi_errors(spark):
    texts = ["12", "12.7", "+5", "-3", "1e3", "3000000000", "七", "", "12.", ".5", "007", None, "2147483647"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.u for r in df.select(parse_units(F.col("t")).alias("u")).collect()]
    assert got == [12, 12, 5, -3, None, None, None, None, 12, None, 7, None, 2147483647]


def test_log_times_need_their_exact_shape(spark):
    texts = ["2023-01-01 00:00:00", "+12023-01-01 00:00:00", "2023-01-01 00:00:00\n", "2023-1-1 0:0:0", "2023-02-30 00:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.ok for r in df.select(parse_log_time(F.col("t")).isNotNull().alias("ok")).collect()] == [True] + [False] * 5


def test_huge_price_does_not_stop_a_report(spark):
    df = spark.createDataFrame([("sell", 2, 1e13), ("sell", 1, 1e30), ("buy", 1, 0.5)], "side string, units int, price double")
    got = df.select(to_double(signed_amount(F.col("side"), F.col("units"), F.col("price"))).alias("a")).collect()
    assert [r.a for r in got] == [2e13, None, -0.5]


def test_catalog_line_must_be_one_object(spark):
    lines = ['{"code":"A"}', '{"code":"B"}{"code":"C"}', '{"code":"D"} junk }', '{"code":"E"},{"code":"F"}', '{"code":"G","code":"H"}', ' {"code":"I"} ']
    prepare_session(spark)
    rows = parse_catalog_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [r.code for r in rows] == ["A", None, None, None, "H", "I"]


def test_order_details_keep_empty_tokens(spark):
    df = spark.createDataFrame([("buy  WINE-AAA-001 5",), ("sell X 3 extra",), ("buy",), (None,)], "d string")
    side, code, units = order_fields(F.col("d"))
    got = [tuple(r) for r in df.select(side, code, units).collect()]
    assert got == [("buy", "", None), ("sell", "X", 3), ("buy", None, None), (None, None, None)]


def test_quote_codes(spark):
    ids = ["WINE-AAA-001-17", "bad-17", "WINE-AAA-001", "wine-aaa-001-1", None, "WINE-AAA-0011-1", "WINE-AAA-001-1\n"]
    df = spark.createDataFrame([(i,) for i in ids], "q string")
    got = [r.c for r in df.select(quote_code(F.col("q")).alias("c")).collect()]
    assert got == ["WINE-AAA-001", None, None, None, None, None, None]


def test_last_nanosecond_of_a_day_stays_on_it(spark):
    df = spark.createDataFrame([(1704153599999999999,), (1704153600000000000,)], "n bigint")
    days = [r.d for r in df.select(F.to_date(nanos_to_timestamp("n")).alias("d")).collect()]
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_log_line_pieces(spark):
    lines = [
        ("f", 1, "2024-01-02 09:00:00 | ORDER | t1 | buy A-B-001 1 | extra"),
        ("f", 2, " | STATUS | t1 | COMPLETED"),
        ("f", 3, "2024-02-30 10:00:00 | STATUS | t1 | COMPLETED"),
        ("f", 4, "2024-01-0"),
        ("f", 5, "N/A | order | T1 | "),
    ]
    typed = parse_log_lines(spark.createDataFrame(lines, "source_file string, line_no bigint, line string"))
    got = [tuple(r)[2:] for r in typed.orderBy("line_no").collect()]
    assert got[0] == (dt.datetime(2024, 1, 2, 9), "ORDER", "t1", "buy A-B-001 1")
    assert got[1] == (None, "STATUS", "t1", "COMPLETED")
    assert got[2][0] is None
    assert got[3] == (None, None, None, None)
    assert got[4] == (None, "order", "T1", None)


def test_catalog_types_are_strict(spark):
    # Made-up catalog lines with mistyped, broken and out-of-range fields.
    lines = [
        '{"id":"X1042","code":"A-B-001","attribute_json":{"abv":"13.5%","bottle_ml":750,"year":"NV","age":3}}',
        '{"id":3000000000,"code":123,"brand":"oops"}',
        '{"id":5,"code":"A-B-005","region":{"id":1',
        '{"id":6,"code":"A-B-006"} trailing',
        '{"code":"A-B-007","brand":{"id":1,"name":"Ch\\u00e2teau"},"extra":{"deep":[1]}}',
    ]
    rows = parse_catalog_lines(spark.createDataFrame([(l,) for l in lines], "line string")).collect()
    assert rows[0].id is None and rows[0].code == "A-B-001"
    assert rows[0].attribute_json.abv is None and rows[0].attribute_json.bottle_ml == 750.0
    assert rows[0].attribute_json.year is None and rows[0].attribute_json.age == 3
    assert rows[1].id is None and rows[1].code is None and rows[1].brand is None
    assert all(v is None for v in rows[2]) and all(v is None for v in rows[3])
    assert rows[4].brand.name == "Château"


def test_two_quotes_on_one_day_and_gaps(spark, tmp_path):
    quotes = [
        (nanos("2024-01-01"), "WINE-AAA-001-1", 10.0, 0),
        (nanos("2024-01-03", 5), "WINE-AAA-001-2", 11.0, 1),
        (nanos("2024-01-03", 9), "WINE-AAA-001-3", 12.0, 2),
        (nanos("2024-01-05"), "WINE-AAA-001-4", None, 3),
        (nanos("2024-01-07"), "WINE-AAA-001-5", 13.0, 4),
        (nanos("2024-01-07"), "WINE-AAA-001-5", None, 5),
        (nanos("2024-02-01"), "GINS-BBB-002-1", 5.0, 6),
    ]
    folder = write_tables(spark, str(tmp_path), quotes=quotes)
    daily = {(r.code, r.date.isoformat()): r.price_usd for r in jobs.build_daily_prices(spark, folder).collect()}
    assert daily[("WINE-AAA-001", "2024-01-02")] == 10.0
    assert daily[("WINE-AAA-001", "2024-01-03")] == 12.0
    assert daily[("WINE-AAA-001", "2024-01-06")] is None
    assert daily[("WINE-AAA-001", "2024-01-07")] == 13.0
    assert ("WINE-AAA-001", "2024-01-08") not in daily
    assert daily[("GINS-BBB-002", "2024-02-01")] == 5.0 and len(daily) == 8
    through = jobs.daily_prices_through(spark, folder, through=dt.date(2024, 1, 10)).collect()
    assert {r.date.isoformat() for r in through if r.code == "WINE-AAA-001"} >= {"2024-01-10"}


def test_restore_gap_loses_last_quotes_on_covered_days(spark, tmp_path):
    quotes = [
        (nanos("2024-01-01"), "WINE-AAA-001-1", 10.0, 0),
        (nanos("2024-01-05"), "WINE-AAA-001-2", 11.0, 1),
        (nanos("2024-01-03"), "GINS-BBB-002-1", 5.0, 2),
    ]
    folder = write_tables(spark, str(tmp_path), quotes=quotes)
    gap = {(r.code, r.date.isoformat()) for r in jobs.daily_prices_restore_gap(spark, folder).collect()}
    full = {(r.code, r.date.isoformat()) for r in jobs.build_daily_prices(spark, folder).collect()}
    assert ("GINS-BBB-002", "2024-01-03") in full and ("GINS-BBB-002", "2024-01-03") not in gap
    assert gap == full - {("GINS-BBB-002", "2024-01-03")}


def test_trace_with_two_orders_and_null_times(spark):
    lines = [
        ("f", 1, " | ORDER | t1 | buy A-B-001 1"),
        ("f", 2, " | ORDER | t1 | sell A-B-002 2"),
        ("f", 3, " | STATUS | t1 | COMPLETED"),
        ("f", 4, "2024-01-01 10:00:00 | ORDER | t2 | buy A-B-001 3"),
        ("f", 5, "2024-01-01 10:00:00 | ORDER | t2 | buy A-B-001 3.0"),
        ("f", 6, "2024-01-01 10:05:00 | STATUS | t2 | COMPLETED"),
    ]
    typed = parse_log_lines(spark.createDataFrame(lines, "source_file string, line_no bigint, line string"))
    clean = traces.clean_logs(typed)
    t1 = clean.where("trace_id = 't1'").collect()
    assert len(t1) == 6 and all(r.timestamp is None and r.date is None for r in t1)
    t2 = clean.where("trace_id = 't2'").collect()
    assert len(t2) == 3 and {r.timestamp for r in t2} == {dt.datetime(2024, 1, 1, 10, 5)}


def test_iso_windows():
    assert iso_week_window(2024, 21) == (dt.date(2024, 1, 1), dt.date(2024, 5, 26))
    assert iso_week_window(2026, 1) == (dt.date(2025, 12, 29), dt.date(2026, 1, 4))


def test_iso_year_at_year_ends(spark):
    days = [dt.date(2024, 12, 30), dt.date(2021, 1, 3), dt.date(2024, 6, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r.y for r in df.select(iso_year(F.col("d")).alias("y")).collect()] == [2025, 2020, 2024]


def test_latest_quote_is_last_day(spark, tmp_path):
    quotes = [(nanos("2024-01-05"), "WINE-AAA-001-2", None, 0), (nanos("2024-01-01"), "WINE-AAA-001-1", 9.0, 1)]
    folder = write_tables(spark, str(tmp_path), quotes=quotes)
    kept = prices.kept_quotes(jobs.ingest_price_quotes(spark, folder))
    latest = prices.latest_quotes(kept).collect()
    assert [(r.date, r.price_usd) for r in latest] == [(dt.date(2024, 1, 5), None)]


def test_log_folder_paths_and_line_numbers(spark, tmp_path):
    from cellarbook.sources.text import read_log_folder

    # Made-up log files under a folder that is itself inside a "logs" directory. The line separator is the
    # line feed alone.
    day = tmp_path / "logs" / "archive" / "logs" / "2024" / "01" / "02"
    day.mkdir(parents=True)
    (day / "collector-00-n1.log").write_text("a | b\r\nc | d\r\n", newline="")
    (day / "collector-00-n2.log").write_text("e | f")
    rows = sorted(tuple(r) for r in read_log_folder(spark, str(tmp_path / "logs" / "archive")).collect())
    assert rows == [
        ("logs/2024/01/02/collector-00-n1.log", 1, "a | b\r"),
        ("logs/2024/01/02/collector-00-n1.log", 2, "c | d\r"),
        ("logs/2024/01/02/collector-00-n2.log", 1, "e | f"),
    ]


def test_large_log_files_are_read_in_parts(spark, tmp_path):
    from cellarbook.sources.text import read_log_folder

    # Made-up files; the limits make Spark cut them into ranges of about a kilobyte.
    files = {
        "logs/2024/01/02/one é.log": "\ufeffa\r\n\n b \"q\"\n" + "".join(f"line {i}\n" for i in range(900)) + "end",
        "x=1/two+%20.log": "\n\n", "long.log": "".join(f"{'z' * (i % 50)}\n" for i in range(2000)), "empty.log": "",
    }
    want = []
    for name, text in files.items():
        (tmp_path / "in b+c" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in b+c" / name).write_text(text, newline="")
        lines = text.split("\n")
        want += [(name, i, line) for i, line in enumerate(lines if lines[-1] else lines[:-1], 1)]
    limits = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "10"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        assert spark.read.option("recursiveFileLookup", "true").text(str(tmp_path)).rdd.getNumPartitions() > 10
        got = read_log_folder(spark, str(tmp_path / "in b+c")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert bag(got) == bag(want)


def test_units_followed_by_white_space_are_unreadable(spark):
    from cellarbook.operators.traces import with_order_fields

    rows = [("buy A 12\r",), ("buy A 7\t",), ("buy A 5",), ("buy A 12.5\n",)]
    assert [r.units for r in with_order_fields(spark.createDataFrame(rows, "details string")).collect()] == [None, None, 5, None]


def test_trade_that_moves_through_months_was_reported_in_each(spark):
    # Made up for the test: a later status moves the trade on, and a second order lands after the first month.
    lines = [("01/10", "2024-01-10 09:00:00 | ORDER | aa | buy WINE-AAA-001 5"), ("01/10", "2024-01-10 10:00:00 | STATUS | aa | COMPLETED"),
             ("02/05", "2024-02-05 09:00:00 | STATUS | aa | SETTLED"), ("03/05", "2024-02-05 08:00:00 | ORDER | aa | buy WINE-AAA-001 6")]
    rows = [(f"logs/2024/{day}/c.log", number, line) for number, (day, line) in enumerate(lines)]
    log = parse_log_lines(spark.createDataFrame(rows, "source_file string, line_no bigint, line string"))
    trades = restatements.first_and_final_trades(restatements.landed_by_month(log)).collect()
    assert sorted((str(r.date), r.units, r.first, r.final) for r in trades) == [("2024-01-10", 5, 1, 0), ("2024-02-05", 5, 1, 1), ("2024-02-05", 6, 0, 1)]
