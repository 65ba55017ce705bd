"""Exact decimal arithmetic for row quotas.

Sample sizes, test-set sizes and minimum bin sizes are computed from decimal
shares such as 0.2 or 0.001. Doing this in binary floating point can add or
drop a row (0.2 * 15 is 3.0000000000000004), so the shares are read as exact
decimals.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, ROUND_FLOOR, ROUND_HALF_EVEN, Decimal


def _dec(share: float | str | Decimal) -> Decimal:
    return share if isinstance(share, Decimal) else Decimal(str(share))


def ceil_share(share: float, n: int) -> int:
    """ceil(share * n) in exact decimals."""
    return int((_dec(share) * n).to_integral_value(rounding=ROUND_CEILING))


def floor_share(share: float, n: int) -> int:
    return int((_dec(share) * n).to_integral_value(rounding=ROUND_FLOOR))


def round_half_even_share(share: float, n: int) -> int:
    """round(share * n) with exact halves going to the even neighbour."""
    return int((_dec(share) * n).to_integral_value(rounding=ROUND_HALF_EVEN))


def largest_remainder(share: float, counts: dict[int, int]) -> dict[int, int]:
    """Split ceil(share * sum(counts)) between groups.

    Each group first gets floor(share * count); the rows still missing go one
    each to the groups with the largest fractional part of share * count, ties
    to the lower group key.
    """
    total = sum(counts.values())
    target = ceil_share(share, total)
    exact = {g: _dec(share) * c for g, c in counts.items()}
    alloc = {g: int(v.to_integral_value(rounding=ROUND_FLOOR)) for g, v in exact.items()}
    left = target - sum(alloc.values())
    order = sorted(counts, key=lambda g: (-(exact[g] - alloc[g]), g))
    for g in order[:left]:
        alloc[g] += 1
    return alloc
