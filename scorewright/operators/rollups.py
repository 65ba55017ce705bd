"""Per-applicant rollups of the history tables and the feature matrix.

Each history table is rolled up by one ``groupBy(key).agg(...)``: Spark runs a
partial aggregate before the shuffle, so an applicant owning a third of a
table still sends one row per map task. The only ordered aggregate, the mean
of the last ``n`` rows, ranks rows in a window that Spark limits to ``n`` rows
per key and map task before the shuffle.

Semantics: a count counts non-null values of its
column, a sum over only nulls is 0, a mean or max over only nulls is null,
rows with a null key are dropped, and an applicant without history keeps null
in every feature (counts included) after the left join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.sources import tables as tb


@dataclass(frozen=True)
class Agg:
    """One output feature: ``fn`` over ``column``. ``fn`` is count, mean, sum0 or max."""

    name: str
    fn: str
    column: str


@dataclass(frozen=True)
class LastN:
    """Mean of ``column`` over the last ``n`` rows of a group in ``order`` (ascending)."""

    name: str
    column: str
    order: tuple[str, ...]
    nulls_first: tuple[str, ...] = ()
    n: int = 3


@dataclass(frozen=True)
class RollupSpec:
    table: str
    aggs: tuple[Agg, ...]
    last_n: LastN | None = None
    # Restrict to the applicant cohort (bureau and card balances are rolled up
    # for known applicants only; it never changes a joined value).
    cohort_only: bool = False

    @property
    def feature_names(self) -> list[str]:
        names = [a.name for a in self.aggs]
        if self.last_n is not None:
            names.append(self.last_n.name)
        return names


# The 19 rolled-up features, in join order.
BUREAU_SPEC = RollupSpec(
    tb.BUREAU,
    (
        Agg("BUREAU_LOAN_COUNT", "count", "DAYS_CREDIT"),
        Agg("AVG_DAYS_CREDIT", "mean", "DAYS_CREDIT"),
        Agg("TOTAL_DEBT_AMOUNT", "sum0", "AMT_CREDIT_SUM_DEBT"),
        Agg("AVG_DEBT_AMOUNT", "mean", "AMT_CREDIT_SUM_DEBT"),
        Agg("TOTAL_OVERDUE_DAYS", "sum0", "CREDIT_DAY_OVERDUE"),
        Agg("AVG_OVERDUE_DAYS", "mean", "CREDIT_DAY_OVERDUE"),
    ),
    cohort_only=True,
)
CREDIT_CARD_SPEC = RollupSpec(
    tb.CREDIT_CARD,
    (
        Agg("AVG_MONTHLY_BALANCE", "mean", "AMT_BALANCE"),
        Agg("AVG_CREDIT_LIMIT", "mean", "AMT_CREDIT_LIMIT_ACTUAL"),
        Agg("SUM_ATM_DRAWINGS", "sum0", "AMT_DRAWINGS_ATM_CURRENT"),
        Agg("AVG_ATM_DRAWINGS", "mean", "AMT_DRAWINGS_ATM_CURRENT"),
    ),
    cohort_only=True,
)
INSTALLMENTS_SPEC = RollupSpec(
    tb.INSTALLMENTS,
    (Agg("AVG_PAYMENT_AMOUNT", "mean", "AMT_PAYMENT"),),
    last_n=LastN(
        "AVG_LAST_3_PAYMENTS",
        "AMT_PAYMENT",
        order=("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "SK_ID_PAYMENT"),
        nulls_first=("DAYS_ENTRY_PAYMENT",),
        n=3,
    ),
)
POS_CASH_SPEC = RollupSpec(
    tb.POS_CASH,
    (
        Agg("AVG_REMAINING_INSTALMENTS", "mean", "CNT_INSTALMENT_FUTURE"),
        Agg("MAX_DPD", "max", "SK_DPD"),
        Agg("AVG_DPD", "mean", "SK_DPD"),
    ),
)
PREVIOUS_SPEC = RollupSpec(
    tb.PREVIOUS,
    (
        Agg("PREVIOUS_APP_COUNT", "count", "AMT_APPLICATION"),
        Agg("AVG_PREVIOUS_APP_AMOUNT", "mean", "AMT_APPLICATION"),
        Agg("SUM_PREVIOUS_APP_CREDIT", "sum0", "AMT_CREDIT"),
        Agg("AVG_PREVIOUS_APP_CREDIT", "mean", "AMT_CREDIT"),
    ),
)

# Join order of the feature matrix.
FEATURE_SPECS: tuple[RollupSpec, ...] = (BUREAU_SPEC, CREDIT_CARD_SPEC, INSTALLMENTS_SPEC, POS_CASH_SPEC, PREVIOUS_SPEC)
SPEC_BY_TABLE = {s.table: s for s in FEATURE_SPECS}


def _agg_expr(a: Agg) -> Column:
    c = F.col(a.column)
    if a.fn == "count":
        return F.count(c).alias(a.name)
    if a.fn == "mean":
        return F.avg(c).alias(a.name)
    if a.fn == "max":
        return F.max(c).alias(a.name)
    raise ValueError(f"unknown aggregate {a.fn!r} for {a.name}")


def _sum0(df: DataFrame, a: Agg) -> Column:
    # Keep the column's own sum type: bigint for integer columns, double otherwise.
    dtype = df.schema[a.column].dataType.simpleString()
    zero_type = "bigint" if dtype in ("tinyint", "smallint", "int", "bigint") else "double"
    return F.coalesce(F.sum(a.column), F.lit(0).cast(zero_type)).alias(a.name)


def semi_join_cohort(child: DataFrame, cohort_keys: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """Child rows whose key is in the cohort, columns as in ``child``; never
    multiplies a row, drops null keys."""
    return child.join(cohort_keys.select(key), key, "left_semi").select(*child.columns)


def _order_cols(spec: LastN, descending: bool) -> list[Column]:
    out = []
    for c in spec.order:
        nf = c in spec.nulls_first
        col = F.col(c)
        if descending:
            out.append(col.desc_nulls_last() if nf else col.desc_nulls_first())
        else:
            out.append(col.asc_nulls_first() if nf else col.asc_nulls_last())
    return out


def last_n_rows(df: DataFrame, key: str, spec: LastN) -> DataFrame:
    """The last ``spec.n`` rows of every non-null key in ``spec.order``
    (columns: key, the order columns and the measure).

    Spark limits each key to ``n`` rows per map task before the shuffle
    (``WindowGroupLimit``), so a key that owns a third of the table sends only
    ``n`` rows per task to its window. Rows tied in the order must be identical.
    """
    cols = [key, *spec.order, spec.column]
    newest_first = Window.partitionBy(key).orderBy(*_order_cols(spec, descending=True))
    rows = df.filter(F.col(key).isNotNull()).select(*cols)
    return rows.withColumn("_rn", F.row_number().over(newest_first)).filter(F.col("_rn") <= spec.n).select(*cols)


def mean_of_last_n(df: DataFrame, key: str, spec: LastN) -> DataFrame:
    """One row per non-null key: mean of the non-null ``spec.column`` among the
    last ``spec.n`` rows of the key in ``spec.order`` (nulls are skipped after
    the last rows are chosen)."""
    return last_n_rows(df, key, spec).groupBy(key).agg(F.avg(spec.column).alias(spec.name))


def rollup(
    child: DataFrame,
    spec: RollupSpec,
    key: str = "SK_ID_CURR",
    cohort_keys: DataFrame | None = None,
) -> DataFrame:
    """Roll one history table up to one row per key.

    With ``cohort_keys`` and ``spec.cohort_only``, only keys of the cohort are
    kept. The aggregate runs first and the semi join second: per-key results
    do not change, and the join then sees one row per key instead of the raw
    history.
    """
    rows = child.filter(F.col(key).isNotNull())
    exprs = [_sum0(rows, a) if a.fn == "sum0" else _agg_expr(a) for a in spec.aggs]
    out = rows.groupBy(key).agg(*exprs) if exprs else rows.select(key).distinct()
    if spec.last_n is not None:
        last = mean_of_last_n(rows, key, spec.last_n)
        out = out.join(last, key, "inner")
    if cohort_keys is not None and spec.cohort_only:
        out = semi_join_cohort(out, cohort_keys, key)
    return out.select(key, *spec.feature_names)


def left_join_features(applicants: DataFrame, features: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """Attach a rollup to every applicant row; applicants without history get nulls."""
    clash = (set(applicants.columns) & set(features.columns)) - {key}
    if clash:
        raise ValueError(f"rollup columns clash with applicant columns: {sorted(clash)}")
    return applicants.join(features, key, "left")


def feature_matrix(
    applications: DataFrame,
    history: dict[str, DataFrame],
    key: str = "SK_ID_CURR",
    specs: Sequence[RollupSpec] = FEATURE_SPECS,
) -> DataFrame:
    """Every applicant row with its own columns and the rolled-up features.

    Each history table is rolled up once; the five rollups are joined on the
    key, so one shuffle of the applicant table feeds all joins.
    """
    out = applications
    for spec in specs:
        # The left join already drops rollup keys that are no applicant, so the
        # cohort restriction of some rollups would only cost another join here.
        r = rollup(history[spec.table], spec, key)
        out = left_join_features(out, r, key)
    return out


def feature_names(specs: Sequence[RollupSpec] = FEATURE_SPECS) -> list[str]:
    return [n for s in specs for n in s.feature_names]
