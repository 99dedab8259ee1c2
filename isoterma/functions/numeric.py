"""Rounding as the source model does it.

Means of one-decimal readings often land exactly on a tie.  Binary doubles
cannot represent most ties, so the value is first taken to nine decimals
(``DECIMAL(38,9)``) and rounded there; the result no longer depends on the
order in which partial sums were added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x: Column | str, scale: int) -> Column:
    """Round to ``scale`` decimals, halves away from zero, as a double."""
    return F.round(_col(x).cast("decimal(38,9)"), scale).cast("double")


def round_half_even(x: Column | str, scale: int) -> Column:
    """Round to ``scale`` decimals, halves to even, as a double."""
    return F.bround(_col(x).cast("decimal(38,9)"), scale).cast("double")
