"""Column expressions shared by the jobs; all run inside the JVM."""

from gradeflow.functions.cells import (
    cell,
    cell_count_until_last_filled,
    computed_once,
    digits_to_long,
    is_digits,
    is_number_text,
    number_to_double,
    parse_day_month_year,
    parse_form_time,
    trailing_number,
)

__all__ = [
    "cell",
    "cell_count_until_last_filled",
    "computed_once",
    "digits_to_long",
    "number_to_double",
    "is_digits",
    "is_number_text",
    "parse_day_month_year",
    "parse_form_time",
    "trailing_number",
]
