"""Recoding of the raw extract columns into the cleaned vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels of the extracts: the suppressed year, the unknown department and
# the bucket that pools rare names.
UNKNOWN_YEAR = "XXXX"
UNKNOWN_DEPARTMENT = "XX"
RARE_BUCKET_RAW = "_PRENOMS_RARES"
RARE_BUCKET = "PRENOMS_RARES"

# Sex codes and their labels, replaced in this order as substrings.
SEX_LABELS = (("1", "garçon"), ("2", "fille"))
BOY = "garçon"
GIRL = "fille"

# Decade labels: 'années 1900' to 'années 2010' for ten-year ranges, and the
# last year of the series on its own as 'year 2020'.
FIRST_YEAR = 1900
LAST_FULL_DECADE_END = 2019
LAST_YEAR = 2020
DECADE_PREFIX = "années "
LAST_YEAR_LABEL = "year 2020"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_sex(c: str | Column) -> Column:
    """Replace the sex codes by labels as substrings, first '1' then '2'.

    It is a substring replacement, not a mapping: '12' becomes 'garçonfille'.
    """
    out = _col(c)
    for code, label in SEX_LABELS:
        out = F.replace(out, F.lit(code), F.lit(label))
    return out


def recode_rare_bucket(c: str | Column) -> Column:
    """Rename the rare-names bucket wherever it occurs in the name."""
    return F.replace(_col(c), F.lit(RARE_BUCKET_RAW), F.lit(RARE_BUCKET))


def is_unknown_year(c: str | Column) -> Column:
    """True for the suppressed year, NULL for a NULL year."""
    return _col(c) == F.lit(UNKNOWN_YEAR)


def not_unknown_year(c: str | Column) -> Column:
    """Keeps NULL years: only rows that are exactly 'XXXX' are removed."""
    return ~F.coalesce(is_unknown_year(c), F.lit(False))


def known_year(c: str | Column) -> Column:
    """A year that is neither NULL nor the suppressed year."""
    return _col(c).isNotNull() & (_col(c) != F.lit(UNKNOWN_YEAR))


def known_department(c: str | Column) -> Column:
    return _col(c).isNotNull() & (_col(c) != F.lit(UNKNOWN_DEPARTMENT))


def year_as_int(c: str | Column) -> Column:
    """Year text to integer; with ANSI casts a non-integer fails the job.

    The suppressed year is mapped to NULL before the cast, so the result does
    not depend on whether the optimiser evaluates a filter on it first.
    """
    return F.nullif(_col(c), F.lit(UNKNOWN_YEAR)).cast("int")


def decade_label(year: str | Column) -> Column:
    """'années 1900' ... 'années 2010' by ten-year range, 'year 2020', else NULL."""
    y = _col(year)
    return (
        F.when(y.between(FIRST_YEAR, LAST_FULL_DECADE_END),
               F.concat(F.lit(DECADE_PREFIX), (y - y % 10).cast("string")))
        .when(y == LAST_YEAR, F.lit(LAST_YEAR_LABEL))
    )
