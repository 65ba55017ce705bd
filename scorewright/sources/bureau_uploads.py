"""Loading uploaded bureau extracts into the bureau table.

The lines of every convertible ``.csv`` file are matched to the bureau columns
by the names in the file's header. A line that can't be loaded is quarantined
with the reason; of the others, the last one of each credit updates it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.sources.csv_ingest import NUMBER, null_token, split_csv_line

CREDIT_ID = "SK_ID_BUREAU"
#: Columns that an extract can fill, with their types.
COLUMNS = {
    CREDIT_ID: "bigint",
    "SK_ID_CURR": "bigint",
    "CREDIT_ACTIVE": "string",
    "CREDIT_CURRENCY": "string",
    "CREDIT_TYPE": "string",
    "DAYS_CREDIT": "bigint",
    "CREDIT_DAY_OVERDUE": "bigint",
    "DAYS_CREDIT_ENDDATE": "bigint",
    "AMT_CREDIT_SUM": "double",
    "AMT_CREDIT_SUM_DEBT": "double",
    "AMT_CREDIT_SUM_OVERDUE": "double",
}


def upload_lines(uploads: DataFrame) -> DataFrame:
    """``file_name, line_no, line, fields`` of the lines of ``.csv`` files."""
    return uploads.where(F.col("file_name").endswith(".csv")).select(
        "file_name", "line_no", "line", split_csv_line(F.col("line")).alias("fields")
    )


def _typed(text: Column, kind: str) -> Column:
    """``text`` as ``kind``, null where it isn't one."""
    if kind == "string":
        return text
    pattern = r"^[+-]?[0-9]+$" if kind == "bigint" else NUMBER
    return F.when(F.trim(text).rlike(pattern), F.trim(text).try_cast(kind))


def read_credits(lines: DataFrame, loadable: DataFrame) -> DataFrame:
    """Every data line of the ``loadable`` files with ``credit``, its typed values,
    ``given``, which columns its file has, and ``reason``, null if it can be loaded.

    Header names are compared exactly; the first of two equal names counts and
    unknown ones are ignored.
    """
    headers = lines.where("line_no = 1").join(loadable.select("file_name"), "file_name").select("file_name", F.col("fields").alias("header"))
    data = lines.where("line_no > 1").join(headers, "file_name")
    place = {c: F.array_position("header", F.lit(c)).cast("int") for c in COLUMNS}
    text = {c: F.when(p > 0, null_token(F.get("fields", p - 1))) for c, p in place.items()}
    data = data.select(
        "file_name", "line_no", "line",
        F.struct(*[t.alias(c) for c, t in text.items()]).alias("text"),
        F.struct(*[(p > 0).alias(c) for c, p in place.items()]).alias("given"),
    )
    data = data.withColumn("credit", F.struct(*[_typed(F.col("text")[c], kind).alias(c) for c, kind in COLUMNS.items()]))
    wrong = [
        F.when(F.col("text")[c].isNotNull() & F.col("credit")[c].isNull(), F.lit(f"{c} is not {'an integer' if kind == 'bigint' else 'a number'}"))
        for c, kind in COLUMNS.items()
    ]
    reason = F.coalesce(F.when(F.col("text")[CREDIT_ID].isNull(), F.lit(f"no {CREDIT_ID}")), *wrong)
    return data.select("file_name", "line_no", "line", "credit", "given", reason.alias("reason"))


def merge_credits(stored: DataFrame, credits: DataFrame) -> DataFrame:
    """``stored`` (one row per credit) updated by the loadable lines of ``credits``.

    The last line of a credit counts: highest file name, then highest line
    number. It sets the columns that its file has, nulls included; the others
    keep their stored values. ``uploaded`` tells which credits have such a line.
    Merging the same lines again changes nothing.
    """
    last = (
        credits.where("reason is null")
        .groupBy(F.col("credit")[CREDIT_ID].alias("new_id"))
        .agg(F.max_by(F.struct("credit", "given"), F.struct("file_name", "line_no")).alias("new"))
    )
    joined = stored.select(*COLUMNS).join(last, F.col(CREDIT_ID) == F.col("new_id"), "full_outer")
    is_new = F.col("new_id").isNotNull()
    value = lambda c: F.when(is_new & F.col("new")["given"][c], F.col("new")["credit"][c]).otherwise(F.col(c))
    return joined.select(*[value(c).alias(c) for c in COLUMNS], is_new.alias("uploaded"))
