"""The three decimal rounding rules that indicators are published with.

* ``half_even`` - ``rint(x * 10**d) / 10**d``: the product is formed in double
  precision and ties go to the even neighbour. This is how NumPy and pandas
  round (``numpy.round``), so 18.85 becomes 18.8 at one decimal.
* ``half_away`` - the value is first read as a decimal (``decimal(28, 9)``, i.e.
  its shortest decimal text rounded to 9 places), then rounded half away from
  zero, like SQL ``numeric`` rounding: 22.525 becomes 22.53.
* ``half_up`` - ``floor(x * 10**d + 0.5) / 10**d``: ties go towards plus
  infinity, like JavaScript ``Math.round`` on the scaled value.

All three are built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("half_even", "half_away", "half_up")
DECIMAL_TYPE = "decimal(28,9)"


def _c(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    k = F.lit(10.0**digits)
    return F.rint(_c(col) * k) / k


def round_half_away(col: Column | str, digits: int = 0) -> Column:
    return F.round(_c(col).try_cast(DECIMAL_TYPE), digits).cast("double")


def round_half_up(col: Column | str, digits: int = 0) -> Column:
    k = F.lit(10.0**digits)
    return F.floor(_c(col) * k + F.lit(0.5)).cast("double") / k


def round_to(col: Column | str, digits: int, mode: str = "half_even") -> Column:
    """Round with one of the rules above, chosen by name."""
    if mode not in MODES:
        raise ValueError(f"unknown rounding mode {mode!r}; expected one of {MODES}")
    return {"half_even": round_half_even, "half_away": round_half_away, "half_up": round_half_up}[mode](col, digits)
