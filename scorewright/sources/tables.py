"""Reading the raw credit tables.

Every read goes through :func:`read_table`, which selects the requested
columns first (so the Parquet scan is pruned) and turns floating NaN into
null, because Spark aggregates do not skip NaN the way means must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

APPLICATIONS = "applications"
BUREAU = "bureau"
CREDIT_CARD = "credit_card_balance"
INSTALLMENTS = "installments_payments"
POS_CASH = "pos_cash_balance"
PREVIOUS = "previous_applications"
CSV_UPLOADS = "csv_uploads"

HISTORY_TABLES = (BUREAU, CREDIT_CARD, INSTALLMENTS, POS_CASH, PREVIOUS)

# Columns each history rollup reads, key first.
ROLLUP_COLUMNS: dict[str, tuple[str, ...]] = {
    BUREAU: ("SK_ID_CURR", "DAYS_CREDIT", "AMT_CREDIT_SUM_DEBT", "CREDIT_DAY_OVERDUE"),
    CREDIT_CARD: ("SK_ID_CURR", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_ATM_CURRENT"),
    INSTALLMENTS: ("SK_ID_CURR", "AMT_PAYMENT", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "SK_ID_PAYMENT"),
    POS_CASH: ("SK_ID_CURR", "CNT_INSTALMENT_FUTURE", "SK_DPD"),
    PREVIOUS: ("SK_ID_CURR", "AMT_APPLICATION", "AMT_CREDIT"),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every float and double column, keeping names and order."""
    cols: list[Column] = []
    changed = False
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f"`{f.name}`"), F.lit(None).cast(f.dataType)).alias(f.name))
            changed = True
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols) if changed else df


def read_table(spark: SparkSession, base: str, name: str, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its stored schema, optionally projected."""
    df = spark.read.parquet(table_path(base, name))
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return nan_to_null(df)


def read_projected(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read only the columns the rollup of history table ``name`` needs."""
    return read_table(spark, base, name, ROLLUP_COLUMNS[name])


def read_history(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The five history tables, each projected to its rollup's columns."""
    return {name: read_projected(spark, base, name) for name in HISTORY_TABLES}
