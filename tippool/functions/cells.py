"""Parse dates, timestamps, numbers and flags from trimmed cell text.

Spark's casts accept more than the export formats allow (``2026`` as a date, ``1d`` as a number), so
values are validated with a regex before casting. Invalid values parse to null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, when

from tippool.functions.numbers import finite_or_null

# Regex patterns for the date and timestamp formats allowed in each export type.
_YMD = r"(?!0000)\d{4}-\d\d?-\d\d?"
_MDY = r"\d\d?/\d\d?/(?!0000)\d{4}"
_HM = r"\d\d?:\d\d?"
_HM_OR_HMS = rf"{_HM}(?::\d\d?)?"
CSV_DATE = f"{_YMD}|{_MDY}"
CSV_TIME = f"(?:{_YMD}|{_MDY})[ T]{_HM_OR_HMS}"
SHEET_DATE = _YMD
SHEET_TIME = f"{_YMD} {_HM_OR_HMS}|{_MDY} {_HM}"

_NUMBER = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Values that flag a shift as left early; anything else is false.
FLAG_TRUE_VALUES = ("true", "1", "yes", "y")
# Accepted roster values for active and inactive; anything else is invalid.
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")


def read_date(text: Column, spellings: str) -> Column:
    """Parse a valid calendar date that matches the ``spellings`` regex."""
    return when(_matches(text, spellings), _normalize_date_order(text).try_cast("date"))


def read_time(text: Column, spellings: str) -> Column:
    """Parse a valid 24-hour timestamp that matches the ``spellings`` regex."""
    return when(
        _matches(text, spellings), _normalize_date_order(text).try_cast("timestamp_ntz")
    )


def read_number(text: Column) -> Column:
    """Parse a finite number such as ``8``, ``-.5`` or ``+2e3``."""
    return when(_matches(text, _NUMBER), finite_or_null(text.try_cast("double")))


def is_nan_string(text: Column) -> Column:
    """Check whether the cell is the NaN string that data tools write for a missing number."""
    return lower(text) == "nan"


def read_flag(text: Column) -> Column:
    """Return true for ``FLAG_TRUE_VALUES`` (case-insensitive), otherwise false; never null."""
    return lower(text).isin(*FLAG_TRUE_VALUES).eqNullSafe(True)


def parse_boolean(text: Column) -> Column:
    """Parse a roster boolean (case-insensitive), returning null for unrecognized values."""
    lowered = lower(text)
    return when(lowered.isin(*TRUE_VALUES), True).when(
        lowered.isin(*FALSE_VALUES), False
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _normalize_date_order(text: Column) -> Column:
    reordered = regexp_replace(text, r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    return when(text.contains("/"), reordered).otherwise(text)
