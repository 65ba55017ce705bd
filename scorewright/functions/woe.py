"""Weight of evidence and information value as column expressions.

For a bin holding ``g`` of the ``G`` non-events and ``b`` of the ``B`` events:

    woe     = ln((g / G) / (b / B))        positive means safer than average
    iv_part = (g / G - b / B) * woe

When ``g`` or ``b`` is zero, 0.5 is added to both counts of that bin (the
totals stay as they are), which keeps every WoE finite.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _adjusted(g: Column, b: Column) -> tuple[Column, Column]:
    zero = (g == 0) | (b == 0)
    g_adj = F.when(zero, g + F.lit(0.5)).otherwise(g.cast("double"))
    b_adj = F.when(zero, b + F.lit(0.5)).otherwise(b.cast("double"))
    return g_adj, b_adj


def woe_col(g: Column, b: Column, g_total: Column, b_total: Column) -> Column:
    g_adj, b_adj = _adjusted(g, b)
    return F.ln((g_adj / g_total) / (b_adj / b_total))


def iv_part_col(g: Column, b: Column, g_total: Column, b_total: Column) -> Column:
    g_adj, b_adj = _adjusted(g, b)
    return (g_adj / g_total - b_adj / b_total) * F.ln((g_adj / g_total) / (b_adj / b_total))


def woe_value(g: float, b: float, g_total: float, b_total: float) -> float:
    """The same formula for plain numbers (used on small fitted histograms)."""
    if g == 0 or b == 0:
        g, b = g + 0.5, b + 0.5
    return math.log((g / g_total) / (b / b_total))


def iv_part_value(g: float, b: float, g_total: float, b_total: float) -> float:
    if g == 0 or b == 0:
        g, b = g + 0.5, b + 0.5
    return (g / g_total - b / b_total) * math.log((g / g_total) / (b / b_total))
