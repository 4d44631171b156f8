"""Reading and validating spreadsheet cells.

Cells are addressed from 0.  A cell past the end of a row reads as the empty
string, which is how a spreadsheet export shows a blank cell.  All patterns
are anchored with ``\\z`` (absolute end of text) so that a trailing line break
never slips through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII digits and nothing else.
DIGITS = r"^[0-9]+\z"
# Optional sign, ASCII digits, optional '.' and fraction digits, nothing else.
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A day.month.year date with one- or two-digit day and month.
DAY_MONTH_YEAR = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"
# A day/month/year hour:minute:second form time, leading zeros optional.
FORM_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once per row however often ``use`` names it.

    Spark writes an expression out at each place that names it.  Long ones then repeat their work, and grow into
    methods that the JVM refuses to compile and interprets instead.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def cell(cells, index) -> Column:
    """Cell ``index`` (0-based, int or column) of an array of cell texts, '' when missing."""
    idx = F.lit(index) if isinstance(index, int) else index
    return F.coalesce(F.get(_col(cells), idx), F.lit(""))


def is_digits(c) -> Column:
    """True when the text is one or more ASCII digits (NULL counts as false)."""
    return F.coalesce(_col(c).rlike(DIGITS), F.lit(False))


def is_number_text(c) -> Column:
    """True when the text is a plain signed decimal number."""
    return F.coalesce(_col(c).rlike(NUMBER), F.lit(False))


def digits_to_long(c) -> Column:
    """A digits-only text as BIGINT; NULL for any other text or when out of range.

    The cast runs only on texts already known to be digits: a failing
    ``try_cast`` costs an exception per row, which dominates a scan of
    untidy cells.
    """
    text = _col(c)
    return F.when(is_digits(text), text.try_cast("bigint"))


def number_to_double(c) -> Column:
    """A plain signed decimal text as DOUBLE; NULL for any other text (checked before casting)."""
    text = _col(c)
    return F.when(is_number_text(text), text.try_cast("double"))


def trailing_number(c) -> Column:
    """The number formed by the trailing ASCII digits of a text, NULL if it ends in no digit."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)\z", 1)
    return computed_once(digits, lambda x: F.when(x != "", x.try_cast("bigint")))


def parse_day_month_year(c) -> Column:
    """A strictly written ``d.M.yyyy`` date as DATE; NULL if malformed or not a real day.

    One pattern test checks the shape; the fields then come from a plain
    split, so the text is scanned by the regular expression engine once.
    """
    text = _col(c)
    parts = F.split(text, r"\.")
    ts = F.try_make_timestamp_ntz(
        years=F.get(parts, 2).try_cast("int"),
        months=F.get(parts, 1).try_cast("int"),
        days=F.get(parts, 0).try_cast("int"),
        hours=F.lit(0),
        mins=F.lit(0),
        secs=F.lit(0),
    )
    return F.when(F.coalesce(text.rlike(DAY_MONTH_YEAR), F.lit(False)), ts.cast("date"))


def parse_form_time(c) -> Column:
    """A ``d/M/yyyy H:m:s`` form time as TIMESTAMP_NTZ; NULL unless a real date and time.

    The shape is tested once with a pattern; the fields are then its runs of
    digits.  Hour, minute and second are range-checked because
    ``make_timestamp`` would roll a second of 60 over into the next minute.
    """

    def time(fields: Column) -> Column:
        day, month, year, hour, minute, second = [F.get(fields, i) for i in range(6)]
        ts = F.try_make_timestamp_ntz(years=year, months=month, days=day, hours=hour, mins=minute, secs=second)
        return F.when((hour < 24) & (minute < 60) & (second < 60), ts)

    text = _col(c)
    ok = F.coalesce(text.rlike(FORM_TIME), F.lit(False))
    return F.when(ok, computed_once(F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0)).try_cast("array<int>"), time))


def cell_count_until_last_filled(cells) -> Column:
    """How many cells a row has up to and including its last non-empty one.

    Spreadsheet readers drop trailing blank cells while a CSV export pads every
    row to the sheet width; counting to the last filled cell gives the same
    width either way.
    """
    arr = F.coalesce(_col(cells), F.array().cast("array<string>"))
    flags = F.transform(arr, lambda x, i: F.when(F.coalesce(x, F.lit("")) != "", i + 1).otherwise(0))
    return F.coalesce(F.array_max(flags), F.lit(0)).cast("bigint")
