"""Column expressions shared by the jobs.

All helpers return built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none calls back into Python.
"""

from podium.functions.formatting import with_thousands_separator
from podium.functions.parsing import (
    age_in_year,
    clean_name_text,
    is_blank,
    medal_class,
    truncated_number,
    whole_number,
)

__all__ = [
    "age_in_year",
    "clean_name_text",
    "is_blank",
    "medal_class",
    "truncated_number",
    "whole_number",
    "with_thousands_separator",
]
