"""Parse dates, times and numbers from logger sheet cells.

A cell is a struct of `kind` (number, text, bool, datetime, time or error) and `text`. Unparseable
cells return null instead of raising an error, so a malformed cell does not affect the others.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch (day 0) for spreadsheet serial dates.
SERIAL_EPOCH = date(1899, 12, 30)

MILLISECONDS_PER_DAY = 86_400_000

# (regex, replacement) pairs that normalize yyyy-M-d, yyyy/M/d, yyyyMMdd and M/d/yyyy to y-M-d.
DATE_PATTERNS = (
    (r"(\d{4})-(\d\d?)-(\d\d?)", "$1-$2-$3"),
    (r"(\d{4})/(\d\d?)/(\d\d?)", "$1-$2-$3"),
    (r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
    (r"(\d\d?)/(\d\d?)/(\d{4})", "$3-$1-$2"),
)

# H[:M[:S]] up to 23:59:59, allowing spaces around fields. Anything after a third colon is ignored.
_HOURS_PATTERN = r" *+0*(?:1?\d|2[0-3]) *+"
_MINUTES_SECONDS_PATTERN = r" *+0*[1-5]?\d *+"
TIME_PATTERN = rf"^{_HOURS_PATTERN}(?:\z|:{_MINUTES_SECONDS_PATTERN}(?:\z|:{_MINUTES_SECONDS_PATTERN}(?:\z|:)))"

# Quantifiers are possessive so that a very long cell cannot overflow the regex engine's stack.
_DIGITS_PATTERN = "[0-9０-９]++(?:_[0-9０-９]++)*+"
_DECIMAL_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
NUMBER_PATTERN = rf"(?i)^{_WHITESPACE_PATTERN}([+-]?(?:{_DECIMAL_PATTERN}|inf(?:inity)?)){_WHITESPACE_PATTERN}\z"
NAN_PATTERN = rf"(?i)^{_WHITESPACE_PATTERN}[+-]?nan{_WHITESPACE_PATTERN}\z"
PLAIN_NUMBER_PATTERN = r"^-?\d++\.?\d*+\z"


def cell_at(column_index: int) -> Column:
    """Return the cell at the 1-based `column_index`, or null if the row is too short."""
    return F.get("cells", column_index - 1)


def is_non_empty(cell: Column) -> Column:
    return cell["text"].isNotNull() & (cell["text"] != "")


def is_zero(cell: Column) -> Column:
    """Check whether the cell is numeric 0, which a formula returns for a blank source cell."""
    return F.when(cell["kind"] == "number", cell["text"].try_cast("double")).eqNullSafe(
        0.0
    )


def is_false(cell: Column) -> Column:
    return cell["kind"].eqNullSafe("bool") & cell["text"].eqNullSafe("false")


def normalize_tag_code(code: Column | str) -> Column:
    """Convert full-width characters to ASCII, remove whitespace and uppercase the tag code."""
    ascii_range = range(ord("!"), ord("~") + 1)
    full_width_chars = "".join(
        chr(codepoint + ord("！") - ord("!")) for codepoint in ascii_range
    )
    half_width_code = F.translate(
        code, full_width_chars, "".join(map(chr, ascii_range))
    )
    return F.upper(F.regexp_replace(half_width_code, r"\p{IsWhite_Space}", ""))


def cell_date(cell: Column, date_format: str = "") -> Column:
    """Parse a date in years 1 to 9999 from a serial number or a string that starts with a date."""
    serial = cell["text"].try_cast("double").try_cast("int")
    is_in_range = serial.between(
        (date.min - SERIAL_EPOCH).days, (date.max - SERIAL_EPOCH).days
    )
    from_serial = F.when(is_in_range, F.date_add(F.lit(SERIAL_EPOCH), serial))

    normalized = F
    for date_pattern, replacement in DATE_PATTERNS:
        pattern = rf"(?s)^ *+{date_pattern}(?:[ T].*+)?\z"
        normalized = normalized.when(
            cell["text"].rlike(pattern),
            F.regexp_replace(cell["text"], pattern, replacement),
        )
    # Spark accepts year 0, so replace it with an invalid string to make the cast return null.
    from_text = F.replace(normalized, F.lit("0000-"), F.lit("?")).try_cast("date")
    if date_format:
        from_text = F.coalesce(
            F.try_to_date(F.trim(cell["text"]), date_format), from_text
        )
    return F.when(cell["kind"] == "number", from_serial).otherwise(from_text)


def cell_second_of_day(cell: Column) -> Column:
    """Parse seconds since midnight from a day fraction, a datetime or a time string."""
    # Day fractions often fall just below a whole second, so round to milliseconds before flooring.
    millis = F.rint(cell["text"].try_cast("double") * MILLISECONDS_PER_DAY)
    from_fraction = F.when(
        millis.between(0, MILLISECONDS_PER_DAY - 1), F.floor(millis / 1000)
    )

    time_text = F.when(
        cell["kind"] == "datetime", F.substring_index(cell["text"], " ", -1)
    )
    time_text = time_text.otherwise(cell["text"])
    time_parts = F.split(F.concat(time_text, F.lit(":0:0")), ":", 4)
    hour, minute, second = (F.get(time_parts, i).try_cast("long") for i in range(3))
    from_text = F.when(
        time_text.rlike(TIME_PATTERN), hour * 3600 + minute * 60 + second
    )
    return F.when(cell["kind"] == "number", from_fraction).otherwise(from_text)


def cell_timestamp(
    date_cell: Column, time_cell: Column, date_format: str = ""
) -> Column:
    """Combine date and time cells into a `timestamp_ntz` in the logger's local time."""
    midnight = cell_date(date_cell, date_format).cast("timestamp_ntz")
    return midnight + cell_second_of_day(time_cell) * F.lit(timedelta(seconds=1))


def to_utc(local_time: Column | str, time_zone: str) -> Column:
    return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), local_time)


def cell_number(cell: Column) -> Column:
    """Parse the cell as a double (possibly NaN or infinite), or return null if it is not numeric.

    Booleans map to 1 and 0. Text may be padded and may use full-width digits, an exponent and
    single underscores between digits. Spark's built-in cast rejects some of these and accepts "2d".
    """
    kind, text = cell["kind"], cell["text"]
    ascii_text = F.translate(
        F.regexp_extract(text, NUMBER_PATTERN, 1), "０１２３４５６７８９_", "0123456789"
    )
    numeric_text = (
        F.when(text.rlike(PLAIN_NUMBER_PATTERN), text)
        .when(text.rlike(NAN_PATTERN), "NaN")
        .otherwise(ascii_text)
    )
    from_bool = F.when(text == "true", 1.0).when(text == "false", 0.0)
    return F.when(kind.isin("number", "text"), numeric_text.try_cast("double")).when(
        kind == "bool", from_bool
    )
