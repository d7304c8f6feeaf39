"""Text, code and number helpers used by the cleaning jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. No exponent,
# no 'nan', no thousands separator.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Accented lower-case letters and their plain forms, used to build column names.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def plain_number(col: Column | str) -> Column:
    """Text to double when it is a plain decimal number after trimming, else NULL."""
    t = strip_space(col)
    return F.when(t.rlike(PLAIN_NUMBER), t.cast("double"))


def decimal_comma_number(col: Column | str) -> Column:
    """Decimal-comma text (``' 2,35'``) to double; secrecy markers and junk give NULL."""
    return plain_number(F.translate(_c(col), ",", "."))


def first_int(col: Column | str) -> Column:
    """First run of digits as an integer: ``'Paris 11e'`` gives 11, ``'BOIS'`` gives NULL."""
    digits = F.regexp_extract(_c(col), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def lat_lon(col: Column | str) -> tuple[Column, Column]:
    """Split ``'lat, lon'`` text at commas: first piece latitude, second longitude.

    Each piece is trimmed and must be a plain number, else NULL; a missing
    second piece gives NULL.
    """
    parts = F.split(_c(col), ",")
    return plain_number(F.get(parts, 0)), plain_number(F.get(parts, 1))


def district_from_code(col: Column | str, start: int) -> Column:
    """Two-character district number inside a code, at 1-based ``start``."""
    return F.substring(_c(col), start, 2).try_cast("int")


def district_from_commune(col: Column | str) -> Column:
    """District number from the last two characters of a commune code (``'75111'`` gives 11)."""
    return F.substring(_c(col), -2, 2).try_cast("int")


def commune_of_district(zone: Column | str | int, prefix: str = "751") -> Column:
    """Commune code of a district number: 5 gives ``'75105'``."""
    z = F.lit(zone) if isinstance(zone, int) else _c(zone)
    return F.concat(F.lit(prefix), F.lpad(z.cast("string"), 2, "0"))


def column_slug(col: Column | str) -> Column:
    """Column name from a label: lower case, accents removed, other runs become ``_``."""
    s = F.translate(F.lower(_c(col)), ACCENTED, PLAIN)
    s = F.replace(F.replace(s, F.lit("œ"), F.lit("oe")), F.lit("æ"), F.lit("ae"))
    s = F.regexp_replace(s, r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def row_mean(cols: Iterable[Column | str]) -> Column:
    """Mean across columns, NULLs skipped; NULL when every value is NULL."""
    arr = F.array_compact(F.array(*[_c(c).cast("double") for c in cols]))
    total = F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)
    return F.try_divide(total, F.size(arr))
