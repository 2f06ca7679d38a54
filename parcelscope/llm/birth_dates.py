"""Column expressions that parse common date formats and generate format-preserving surrogates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import record

MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH = f"(?:{'|'.join(MONTHS)})"
_YEAR = r"(?:19|20)\d\d"

# Maps each date format to its regex. If several match, the first takes precedence.
DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
    "d.M.yyyy": rf"\d\d?\.\d\d?\.{_YEAR}",
    "dd/MM/yyyy": rf"(?:1[3-9]|[23]\d)/\d\d/{_YEAR}",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} {_YEAR}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, {_YEAR}",
}
_ANY_DATE = f"(?:{'|'.join(DATE_FORMATS.values())})"
# Keywords that identify the following date as a date of birth.
_CONTEXT_KEYWORDS = "born|born on|date of birth|birth ?date|birthday|dob|geboren am|née? le|nacid[oa] el"
BIRTH_DATE = rf"(?=[\dA-S])(?={_ANY_DATE})(?<=(?<!\p{{L}})(?i:{_CONTEXT_KEYWORDS}):? ){_ANY_DATE}"


def parse_date(text: Column) -> Column:
    """Parse `text` as a date; return null if the format is unknown or the date is invalid."""
    return F.try_to_timestamp(text, _detect_date_format(text)).cast("date")


def format_date_like(text: Column, date: Column) -> Column:
    """Format `date` using the date format detected in `text`."""
    return F.call_function("date_format", date, _detect_date_format(text))


def permute_date(date: Column, seed: str) -> Column:
    """Map a date to the next one in a seeded cyclic permutation of dates in the same year.

    The mapping is collision-free and preserves the birth year. Days 1-12, which could be mistaken
    for a month, are permuted separately from the rest. An unambiguously day-first date therefore
    stays unambiguous and never formats to the same string as a month-first date.
    """
    year_start = F.trunc(date, "year")
    max_offset = F.datediff(F.add_months(year_start, 12), year_start) - 1
    year_dates = F.transform(
        F.sequence(F.lit(0), max_offset), lambda i: F.date_add(year_start, i)
    )
    candidates = F.filter(
        year_dates, lambda d: (F.day(d) > len(MONTHS)) == (F.day(date) > len(MONTHS))
    )

    def with_sort_key(d: Column) -> Column:
        return record(place=F.sha2(F.concat(F.lit(seed), d.cast("string")), 256), day=d)

    def get_next_date(cycle: Column) -> Column:
        return F.get(cycle, (F.array_position(cycle, date) % F.size(cycle)).cast("int"))

    return F.transform(
        F.array(F.array_sort(F.transform(candidates, with_sort_key))["day"]),
        get_next_date,
    )[0]


def _detect_date_format(text: Column) -> Column:
    return F.coalesce(
        *[F.when(text.rlike(f"^{regex}$"), fmt) for fmt, regex in DATE_FORMATS.items()]
    )
