"""Parsing of log lines, order details, unit counts, quote ids and epoch nanoseconds.

Every function returns a Column built from Spark built-ins, so parsing stays inside whole-stage
code generation. All of them tolerate bad input without relying on non-ANSI casts: malformed
text gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A log line holds `time | message_type | trace_id | details`, separated by space, pipe, space.
LOG_FIELD_SEPARATOR = r" \| "
# A log time, `yyyy-MM-dd HH:mm:ss`.
LOG_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Message types the trade log is known to carry.
KNOWN_MESSAGE_TYPES = ("ORDER", "STATUS", "HEARTBEAT", "ERROR")
# A unit count: optional sign, ASCII digits, then an optional dot and digits that are dropped. Nothing may
# follow, a carriage return included.
UNITS_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# A quote id is a product code (letters-letters-three digits) followed by a hyphen and a number.
QUOTE_ID_PATTERN = r"^([A-Z]+-[A-Z]+-[0-9]{3})-[0-9]+\z"
# Log files are stored as logs/YYYY/MM/DD/<collector>.log, dated by the day they landed.
LANDING_DAY_PATTERN = r"(^|/)logs/([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def with_log_pieces(lines: DataFrame) -> DataFrame:
    """``lines`` with ``pieces``: the line split at every space-pipe-space; trailing empty pieces are kept.

    The split is the one element of an exploded array, so it is made once for each line. As a plain column,
    it would be made again for every piece and every filter that reads one.
    """
    return lines.select("*", F.explode(F.array(F.split("line", LOG_FIELD_SEPARATOR, -1))).alias("pieces"))


def piece(pieces: Column, index: int) -> Column:
    """Piece ``index`` (0-based) of a split line; a missing or empty piece is null."""
    return F.nullif(F.get(pieces, index), F.lit(""))


def parse_log_time(text: Column) -> Column:
    """A `yyyy-MM-dd HH:mm:ss` text read as a UTC time; anything else, or an impossible date, is null."""
    return F.when(text.rlike(LOG_TIME_PATTERN), text).try_cast("timestamp")


def detail_tokens(details: Column) -> Column:
    """Order details split on single spaces; doubled spaces leave empty tokens in place."""
    return F.split(details, " ", -1)


def token(tokens: Column, index: int) -> Column:
    """Token ``index`` trimmed of spaces; null when the token is missing."""
    return F.trim(F.get(tokens, index))


def parse_units(text: Column) -> Column:
    """Whole units from text such as `12`, `+5` or `12.7` (gives 12); null unless it fits 32 bits."""
    integer_part = F.regexp_extract(text, UNITS_PATTERN, 1)
    return F.when(integer_part != "", integer_part).try_cast("int")


def order_fields(details: Column) -> tuple[Column, Column, Column]:
    """(transaction_type, code, units) parsed from ORDER details `side code units`."""
    tokens = detail_tokens(details)
    return token(tokens, 0), token(tokens, 1), parse_units(token(tokens, 2))


def quote_code(quote_id: Column) -> Column:
    """The product code of a well-formed quote id such as `WINE-AAA-001-17`; null otherwise."""
    return F.when(
        quote_id.rlike(QUOTE_ID_PATTERN), F.regexp_extract(quote_id, QUOTE_ID_PATTERN, 1)
    )


def nanos_to_timestamp(column: str) -> Column:
    """Epoch nanoseconds in ``column`` floored to microseconds, as a timestamp.

    Integer division keeps the last nanosecond of a day on that day; a double would round it
    into the next one.
    """
    name = f"`{column}`"
    return F.expr(f"timestamp_micros(({name} - pmod({name}, 1000)) div 1000)")


def landing_day(source_file: Column) -> Column:
    """The day a log file landed, taken from its logs/YYYY/MM/DD/ path; null if absent."""
    day_text = F.concat_ws(
        "-",
        F.regexp_extract(source_file, LANDING_DAY_PATTERN, 2),
        F.regexp_extract(source_file, LANDING_DAY_PATTERN, 3),
        F.regexp_extract(source_file, LANDING_DAY_PATTERN, 4),
    )
    return F.try_to_date(day_text, "yyyy-MM-dd")
