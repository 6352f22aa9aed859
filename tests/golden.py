"""A small hand-built ledger with known results, including odd rows.

All trace ids, codes, brands and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

LOG_TEXT = """\
2024-01-02 09:00:00 | ORDER | t01 | buy WINE-AAA-001 10
2024-01-02 09:05:00 | STATUS | t01 | COMPLETED
2024-01-02 09:06:00 | STATUS | t01 | COMPLETED
2024-01-03 23:59:00 | ORDER | t02 | sell WINE-AAA-001 4
2024-01-04 00:01:00 | STATUS | t02 | COMPLETED
2024-01-03 10:00:00 | ORDER | t03 | sell WHKY-BBB-002 3
 | STATUS | t03 | COMPLETED
2024-01-03 11:00:00 | ORDER | t04 | buy WHKY-BBB-002 9
2024-01-03 11:01:00 | STATUS | t04 | FAILED
2024-01-03 12:00:00 | STATUS | t05 | COMPLETED
2024-01-03 13:00:00 | ORDER | t06xxxxxxxxxxxxxx | buy WINE-AAA-001 1
2024-01-03 13:01:00 | STATUS | t06xxxxxxxxxxxxxx | COMPLETED
2024-01-03 14:00:00 | ORDER | t07 | buy WINE-AAA-001 many
2024-01-03 14:01:00 | STATUS | t07 | COMPLETED
2024-01-09 09:00:00 | ORDER | t08 | sell WHKY-BBB-002 2
2024-01-09 09:01:00 | STATUS | t08 | COMPLETED
2024-01-03 15:00:00 | ORDER | t09 | buy RUMS-ZZZ-999 5
2024-01-03 15:01:00 | STATUS | t09 | COMPLETED
2024-01-03 16:00:00 | ORDER |  | buy WINE-AAA-001 7
2024-05-26 09:00:00 | ORDER | t10 | sell BRBN-CCC-003 2
2024-05-26 09:01:00 | STATUS | t10 | COMPLETED
2024-05-27 09:00:00 | ORDER | t11 | sell BRBN-CCC-003 5
2024-05-27 09:01:00 | STATUS | t11 | COMPLETED
2024-12-30 09:00:00 | ORDER | t12 | sell BRBN-CCC-003 7
2024-12-30 09:01:00 | STATUS | t12 | COMPLETED"""


def log_rows() -> list[tuple[str, int, str]]:
    """Lines as (source_file, line_no, line), each file dated by the line's own day.

    The time-less line and the t02 status land a day late, as late lines do.
    """
    rows = []
    for i, line in enumerate(LOG_TEXT.splitlines(), start=1):
        day = line[:10] if line[:4] == "2024" else "2024-01-04"
        if "t02 | COMPLETED" in line:
            day = "2024-01-05"
        y, m, d = day.split("-")
        rows.append((f"logs/{y}/{m}/{d}/collector-00-n0.log", i, line))
    return rows


SKU_LINES = [
    '{"id":1,"code":"WINE-AAA-001","product_category":{"id":1,"name":"Wine"},"region":{"id":1,"name":"North",'
    '"country":{"id":1,"name":"Arcadia"}},"sub_varietal":{"id":1,"name":"Red"},"brand":{"id":1,"name":"Alpha"},'
    '"attribute_json":{"abv":13.5,"bottle_ml":750.0,"year":2015,"grape_variety":"Merlot"}}',
    '{"id":2,"code":"WHKY-BBB-002","region":{"id":1,"name":"North"},"brand":{"id":2,"name":"Beta"},'
    '"attribute_json":{"abv":43.0,"bottle_ml":700.0,"age":12}}',
    '{"id":3,"code":"BRBN-CCC-003","region":{"id":1,"name":"North"},"brand":{"id":3,"name":"Gamma"}}',
    '{"id":4,"code":"WINE-DDD-004"}',
]


def nanos(day: str, extra_ns: int = 0) -> int:
    midnight = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return int(midnight.timestamp()) * 1_000_000_000 + extra_ns


QUOTES = [
    (nanos("2024-01-01"), "WINE-AAA-001-1", 100.0, 0),
    (nanos("2024-01-04"), "WINE-AAA-001-2", 110.0, 1),
    (nanos("2024-01-01"), "WHKY-BBB-002-1", 50.0, 2),
    (nanos("2024-01-06"), "WHKY-BBB-002-2", 55.0, 3),
    (nanos("2024-05-01"), "BRBN-CCC-003-1", 20.0, 4),
    (nanos("2024-12-31"), "BRBN-CCC-003-2", 25.0, 5),
    (nanos("2024-01-02"), "bad-id", 1.0, 6),
]

STOCK = [("WINE-AAA-001", 0), ("WHKY-BBB-002", 3), ("BRBN-CCC-003", 10), ("WINE-DDD-004", 5)]

# (trace_id, code, side, units, price, date) of every expected fact row.
EXPECTED_FACT = {
    ("t01", "WINE-AAA-001", "buy", 10, 100.0, "2024-01-02"),
    ("t02", "WINE-AAA-001", "sell", 4, 110.0, "2024-01-04"),
    ("t03", "WHKY-BBB-002", "sell", 3, 50.0, "2024-01-03"),
    ("t07", "WINE-AAA-001", "buy", None, 100.0, "2024-01-03"),
    ("t10", "BRBN-CCC-003", "sell", 2, 20.0, "2024-05-26"),
    ("t11", "BRBN-CCC-003", "sell", 5, 20.0, "2024-05-27"),
    ("t12", "BRBN-CCC-003", "sell", 7, 20.0, "2024-12-30"),
}
