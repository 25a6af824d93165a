"""Column expressions that parse the raw text fields of the input tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as trimmed from list tokens and dates (Java regex syntax).
ASCII_SPACE = r"[ \t\n\r\f\x0B]"


def trim_space(col: Column) -> Column:
    """Remove leading and trailing ASCII white space (``trim`` only removes blanks)."""
    return F.regexp_replace(col, f"^{ASCII_SPACE}+|{ASCII_SPACE}+$", "")


def split_trimmed(col: Column, sep: str = ",") -> Column:
    """Split on a literal separator and trim every piece; null input gives an empty array."""
    parts = F.split(F.coalesce(col, F.lit("")), _regex_literal(sep))
    return F.transform(parts, trim_space)


def digits_to_long(token: Column) -> Column:
    """A token made only of ASCII digits as a bigint, else null (overflow included)."""
    return F.when(token.rlike("^[0-9]+$"), token.try_cast("bigint"))


def parse_mdy_date(col: Column) -> Column:
    """month/day/year text (1-2 digit month and day, 4-digit year) as a date.

    The text is trimmed first; anything else, including impossible calendar
    dates such as 2/30, gives null.
    """
    t = trim_space(col)
    return F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                  F.try_to_date(t, "M/d/yyyy"))


def age_in_years(dob: Column, as_of: Column) -> Column:
    """Completed years between ``dob`` and ``as_of``.

    Year difference, less one while the anniversary has not come yet, so a
    2/29 birthday gains its year on 3/1 of a common year.
    """
    before = (F.month(as_of) < F.month(dob)) | (
        (F.month(as_of) == F.month(dob)) & (F.dayofmonth(as_of) < F.dayofmonth(dob)))
    return (F.year(as_of) - F.year(dob) - F.when(before, 1).otherwise(0)).cast("int")


def drop_last_char(col: Column) -> Column:
    """The text without its last character; empty stays empty, null stays null."""
    return F.substring(col, F.lit(1), F.greatest(F.char_length(col) - 1, F.lit(0)))


def format_long_list(arr: Column) -> Column:
    """``[1, 2, 3]`` rendering of an array; ``[]`` when empty."""
    return F.concat(F.lit("["), F.array_join(F.transform(arr, lambda x: x.cast("string")), ", "), F.lit("]"))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in sep)
