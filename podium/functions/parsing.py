"""Parsing of the loosely typed text fields of the source files.

Ranks, ages and birth dates arrive as text with sentinels (``NA``, ``DNS``,
``DSQ``), decimal spellings (``3.0``) and bare years. These expressions turn
them into typed values without ever raising, so one odd cell never fails a
job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a whole number: digits, optionally followed by a
# fraction made only of zeros ('3', '03', '3.0', '3.00').
WHOLE_NUMBER_PATTERN = r"^[0-9]+(\.0+)?$"

# Medal labels carry this suffix in the Olympic feed ('Gold Medal').
MEDAL_SUFFIX_PATTERN = r" Medal$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """Integer value of text that reads as a whole number, else null."""
    c = _col(c)
    return F.when(
        c.rlike(WHOLE_NUMBER_PATTERN),
        F.regexp_extract(c, r"^[0-9]+", 0).try_cast("int"),
    )


def truncated_number(c: Column | str) -> Column:
    """Any numeric text truncated toward zero to an int; null when not numeric."""
    return _col(c).try_cast("double").try_cast("int")


def age_in_year(birth_date: Column | str, year: int) -> Column:
    """``year`` minus the year at the start of a birth date.

    Only the first four characters are read, so month and day are ignored
    ('2000-12-31' gives 21 in 2021) and a bare year works too. Anything whose
    first four characters are not four digits gives null.
    """
    head = F.substring(_col(birth_date), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), F.lit(year) - head.cast("int")).cast("int")


def medal_class(medal: Column | str) -> Column:
    """Medal label without the trailing ' Medal' ('Gold Medal' -> 'Gold')."""
    return F.regexp_replace(_col(medal), MEDAL_SUFFIX_PATTERN, "")


def clean_name_text(c: Column | str) -> Column:
    """Remove every double quote and the leading/trailing blanks (space, tab)."""
    no_quotes = F.regexp_replace(_col(c), '"', "")
    return F.regexp_replace(no_quotes, r"^[ \t]+|[ \t]+$", "")


def is_blank(c: Column | str) -> Column:
    """True when the text is null, empty or made only of whitespace."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")
