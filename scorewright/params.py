"""Parameters of a scorecard run and their defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ScorecardParams:
    """Every tunable of the pipeline in one immutable object.

    Shares (``min_prebin_share`` and friends) are applied with exact decimal
    arithmetic, so ``ceil(share * n)`` never gains a row from float error.
    """

    key: str = "SK_ID_CURR"
    label: str = "TARGET"
    # Columns of the applicant table that are neither key, label nor feature.
    non_features: tuple[str, ...] = ("application_ts",)

    # Sampling and splitting.
    sample_fraction: float | None = 0.5
    test_size: float = 0.2
    seed: int = 42

    # Numeric pre-binning by a one-variable classification tree.
    max_prebins: int = 40
    min_prebin_share: float = 0.001
    max_tree_cells: int = 4096
    round_digits: int = 6

    # Categorical pre-binning: categories below this share pool into one group.
    rare_share: float = 0.02

    # Optimal binning.
    max_bins: int = 5
    min_bin_share: float = 0.05
    monotonic: str = "auto"  # none | ascending | descending | auto
    iv_tie_rel: float = 1e-9

    # Feature selection.
    iv_threshold: float = 0.05
    corr_limit: float = 0.6
    p_value_threshold: float = 0.05

    # Logistic fit.
    tol: float = 1e-10

    # Points scaling.
    pdo: float = 20.0
    ref_score: float = 100.0
    ref_odds: float = 1.0

    def with_(self, **changes) -> "ScorecardParams":
        return replace(self, **changes)


DEFAULT_PARAMS = ScorecardParams()
