"""Rendering of counts as display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_thousands_separator(c: Column | str, sep: str = ".") -> Column:
    """Whole number as decimal digits with ``sep`` every three digits.

    ``1234567`` gives ``1.234.567`` with the default separator; ``999`` stays
    ``999``. The separator is a parameter because the two report styles in
    use write ``1,234`` and ``1.234``.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(F.format_number(c, 0), ",", sep)
