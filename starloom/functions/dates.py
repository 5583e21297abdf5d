"""Date, academic term and wall-clock duration expressions, independent of time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    floor,
    hour,
    lit,
    make_dt_interval,
    month,
    raise_error,
    regexp_extract,
    to_date,
    trunc,
    weekday,
    when,
    year,
)

from starloom.functions.text import strip

# Valid calendar range. Dates outside it are placeholders or typos.
MIN_DATE = date(1900, 1, 1)
MAX_DATE = date(2262, 4, 11)

# Semester names for the first and second half of the calendar year.
FIRST_HALF_SEMESTER = "Genap"
SECOND_HALF_SEMESTER = "Ganjil"

# The columns that identify a term.
TERM_COLUMNS = ("tahun", "semester_akademik")

_TIME_PATTERN = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?"
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
_MONTHS = (
    "January February March April May June July August September October November December"
).split()


def in_calendar_range(day: Column | str) -> Column:
    """Return whether the date is within the valid calendar range, or null for null input."""
    return (col(day) if isinstance(day, str) else day).between(MIN_DATE, MAX_DATE)


def parse_moment(text: Column | str, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time (default midnight) as ``timestamp_ntz``.

    The time follows a space or ``T``, as ``HH:mm:ss`` with up to six fractional digits. Both date
    and time must be valid. Surrounding whitespace is ignored. Invalid input returns null; with
    ``strict``, invalid non-blank input fails the job instead.
    """
    matched = regexp_extract(strip(text), rf"\A\d{{4}}-\d\d-\d\d{_TIME_PATTERN}\z", 0)
    return _raise_if_unparsed(matched.try_cast("timestamp_ntz"), text, strict)


def parse_day(text: Column | str, strict: bool = False) -> Column:
    """Parse a date from the ``parse_moment`` formats, also allowing signed or longer years."""
    matched = regexp_extract(
        strip(text), rf"\A([+-]?\d{{4,}}-\d\d-\d\d){_TIME_PATTERN}\z", 1
    )
    return _raise_if_unparsed(matched.try_cast("date"), text, strict)


def _raise_if_unparsed(parsed: Column, text: Column | str, strict: bool) -> Column:
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("not a date: "), text))
    return when((strip(text) != "") & parsed.isNull(), parse_error).otherwise(parsed)


def half_year(day: Column | str) -> Column:
    """Return the semester name for a date."""
    return when(month(day) <= 6, FIRST_HALF_SEMESTER).when(
        month(day) > 6, SECOND_HALF_SEMESTER
    )


def term_columns(day: Column | str) -> list[Column]:
    """Derive the ``TERM_COLUMNS`` from a date."""
    return [year(day).alias("tahun"), half_year(day).alias("semester_akademik")]


def term_number(day: Column | str) -> Column:
    """Return the term index in half-years since year 0, so consecutive terms differ by one."""
    return year(day) * 2 + (month(day) > 6).cast("int")


def term_start(day: Column | str) -> Column:
    """Return the first day of the half-year term containing the date."""
    return add_months(trunc(day, "year"), 6 * (month(day) > 6).cast("int"))


def calendar_attributes(day: Column | str) -> list[Column]:
    """Return the full English weekday and month names and the term columns for a date."""
    return [
        lit(_WEEKDAYS)[weekday(day)].alias("hari"),
        lit(_MONTHS)[month(day) - 1].alias("bulan"),
        *term_columns(day),
    ]


def start_of_hour(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, avoiding ``date_trunc``'s time zone conversion."""
    return to_date(moment).cast("timestamp_ntz") + make_dt_interval(hours=hour(moment))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed wall-clock seconds between two dates or ``timestamp_ntz`` values."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast(
        "decimal(20,6)"
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed wall-clock duration in fractional hours."""
    return seconds_between(start, end).cast("double") / 3600


def whole_days_between(start: Column, end: Column) -> Column:
    """Return signed 24-hour days, rounded down: -14 hours is -1, where ``datediff`` may give 0."""
    return floor(seconds_between(start, end) / 86400).cast("int")
