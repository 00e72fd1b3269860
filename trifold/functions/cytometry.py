"""Column expressions of the cytometry jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trifold.functions.text import split_keep_interior, trim_control

# Scatter gate, inclusive on both ends, applied to fsc_a and ssc_a.
GATE_LOW = 1
GATE_HIGH = 150000

# Default clustering features, in order: Ly6C, CD11b, SCA1.
DEFAULT_FEATURES = ("marker_8", "marker_4", "marker_3")
MAX_DIMENSIONS = 14


def feature_columns(dimensions: int = 3) -> list[str]:
    """Marker columns used as features for ``dimensions`` (clamped to 3..14).

    Three dimensions select Ly6C, CD11b and SCA1; more select the first d
    markers in their stored order.
    """
    d = max(3, min(MAX_DIMENSIONS, int(dimensions)))
    if d == 3:
        return list(DEFAULT_FEATURES)
    return [f"marker_{i}" for i in range(d)]


def in_gate(fsc_a: Column, ssc_a: Column, low: int = GATE_LOW, high: int = GATE_HIGH) -> Column:
    """Both scatter readings present and within the inclusive gate."""
    return (
        fsc_a.isNotNull()
        & ssc_a.isNotNull()
        & fsc_a.between(low, high)
        & ssc_a.between(low, high)
    )


def all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def all_finite(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(F.col(c))
    return cond


def researcher_names(researchers: Column) -> Column:
    """Names listed in a sample's researcher field, in order.

    Split on ``';'``; trailing pieces that are empty are dropped, every piece
    is trimmed of characters up to U+0020, and interior empty names stay.
    """
    return F.transform(split_keep_interior(researchers, ";"), trim_control)
