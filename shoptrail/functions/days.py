"""Column expressions for the log's MMDD day strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schemas import LONG

# Valid leap-year dates: days 1-29 of any month, day 30 except in February, and day 31 of the seven 31-day months.
CALENDAR_DAY_PATTERN = (
    r"\A((0[1-9]|1[0-2])(0[1-9]|[12][0-9])|(0[13-9]|1[0-2])30|(0[13578]|1[02])31)\z"
)


def is_four_digits(day: Column) -> Column:
    """Check for the four-digit MMDD format without validating the date. These strings sort in calendar order."""
    return day.rlike(r"\A[0-9]{4}\z")


def is_calendar_day(day: Column) -> Column:
    """Check whether ``day`` is a valid MMDD date. The year is not recorded, so 29 February is accepted."""
    return day.rlike(CALENDAR_DAY_PATTERN)


def calendar_date(day: Column) -> Column:
    """Parse an MMDD string as a date in a leap year, returning null if it is invalid."""
    return F.when(
        is_calendar_day(day),
        F.make_date(F.lit(2000), F.substring(day, 1, 2), F.substring(day, 3, 2)),
    )


def day_number(day: Column) -> Column:
    """Cast ``day`` to an integer (``0511`` becomes 511), returning null unless it is one to nine digits."""
    return F.when(day.rlike(r"\A[0-9]{1,9}\z"), day.try_cast(LONG))
