"""Views of credits and earlier loans over time.

All aggregate to one row per credit, loan or instalment first, so repeated rows
and long histories cost one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.dates import utc_date


def credits_at_application(applications: DataFrame, bureau: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """Bureau features of each applicant as they were known at ``application_ts``.

    A credit counts with the version that was loaded last, at or before the
    application; what arrived later, or names another or no applicant, plays no
    part. Applicants without credits have nulls. Every row of ``applications``
    gives a row, also where a key repeats.
    """
    asked = applications.select(key, "application_ts")
    version = F.struct("loaded_at", "DAYS_CREDIT", "AMT_CREDIT_SUM_DEBT", "CREDIT_DAY_OVERDUE")
    known = (
        asked.distinct()
        .join(bureau.where(F.col(key).isNotNull()), key)
        .where(F.col("loaded_at") <= F.col("application_ts"))
        .groupBy(key, "application_ts", "SK_ID_BUREAU")
        .agg(F.max(version).alias("last"))
    )
    total = lambda c: F.coalesce(F.sum(f"last.{c}"), F.lit(0))
    features = known.groupBy(key, "application_ts").agg(
        F.count("last.DAYS_CREDIT").alias("BUREAU_LOAN_COUNT"),
        F.avg("last.DAYS_CREDIT").alias("AVG_DAYS_CREDIT"),
        total("AMT_CREDIT_SUM_DEBT").cast("double").alias("TOTAL_DEBT_AMOUNT"),
        F.avg("last.AMT_CREDIT_SUM_DEBT").alias("AVG_DEBT_AMOUNT"),
        total("CREDIT_DAY_OVERDUE").cast("long").alias("TOTAL_OVERDUE_DAYS"),
        F.avg("last.CREDIT_DAY_OVERDUE").alias("AVG_OVERDUE_DAYS"),
    )
    return asked.join(features, [key, "application_ts"], "left").drop("application_ts")


def vintage_curves(applications: DataFrame, previous: DataFrame, snapshots: DataFrame, late_days: int = 30,
                   key: str = "SK_ID_CURR") -> DataFrame:
    """``vintage, months_on_book, loans, ever_late, share``: how many of a year's
    approved loans were ever ``late_days`` past due, by months since their first snapshot.

    A loan is counted up to the month of its last snapshot, months without a
    snapshot included; once late, it stays so. A null number of days isn't late.
    """
    month = F.col("MONTHS_BALANCE")
    lives = snapshots.groupBy("SK_ID_PREV").agg(
        F.min(month).alias("first"),
        F.max(month).alias("last"),
        F.min(F.when(F.col("SK_DPD") >= late_days, month)).alias("late"),
    )
    approved = previous.where((F.col("NAME_CONTRACT_STATUS") == "Approved") & F.col("DAYS_DECISION").isNotNull())
    loans = approved.select("SK_ID_PREV", key, "DAYS_DECISION").dropDuplicates(["SK_ID_PREV"])
    asked = applications.select(key, utc_date(F.col("application_ts")).alias("asked")).dropDuplicates([key])
    decided = F.date_add(F.col("asked"), F.col("DAYS_DECISION").cast("int"))
    # A handful of different lives per vintage: few rows are left to spread over months.
    alike = (
        loans.join(asked, key)
        .join(lives, "SK_ID_PREV")
        .groupBy(F.year(decided).alias("vintage"), (F.col("last") - F.col("first")).alias("months"), (F.col("late") - F.col("first")).alias("late"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    monthly = alike.withColumn("months_on_book", F.explode(F.sequence(F.lit(0).cast("long"), "months")))
    is_late = F.col("late") <= F.col("months_on_book")
    curves = monthly.groupBy("vintage", F.col("months_on_book").cast("int").alias("months_on_book")).agg(
        F.sum("n").alias("loans"), F.sum(F.when(is_late, F.col("n")).otherwise(0)).alias("ever_late")
    )
    return curves.withColumn("share", F.col("ever_late") / F.col("loans"))


def loan_arrears(payments: DataFrame) -> DataFrame:
    """Per earlier loan: what was due, paid, paid late and is still owed.

    An instalment is all records of one loan and number, whatever their version:
    it is due at their greatest amount on their latest day. It is settled on the
    first day by whose end its payments come within 0.005 of that, else open. A
    payment without a day counts on the due day, a repeated record once.
    """
    paid = F.when(F.col("AMT_PAYMENT") > 0, F.col("AMT_PAYMENT"))
    once = payments.dropDuplicates(["SK_ID_PAYMENT"])
    daily = once.groupBy("SK_ID_PREV", "NUM_INSTALMENT_NUMBER", F.col("DAYS_ENTRY_PAYMENT").alias("day")).agg(
        F.sum(paid).alias("paid"), F.max("AMT_INSTALMENT").alias("due"), F.max("DAYS_INSTALMENT").alias("due_day")
    )
    # At most one entry per day and instalment.
    instalments = daily.groupBy("SK_ID_PREV", "NUM_INSTALMENT_NUMBER").agg(
        F.coalesce(F.max("due"), F.lit(0.0)).alias("due"),
        F.max("due_day").alias("due_day"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"),
        F.collect_list(F.when(F.col("paid") > 0, F.struct("day", "paid"))).alias("days"),
    )
    in_order = F.array_sort(F.transform("days", lambda x: F.struct(F.coalesce(x["day"], F.col("due_day")).alias("day"), x["paid"].alias("paid"))))
    start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("long").alias("settled"))

    def add(state, x):
        total = state["total"] + x["paid"]
        return F.struct(total.alias("total"), F.coalesce(state["settled"], F.when(F.col("due") - total < 0.005, x["day"])).alias("settled"))

    settled = F.when(F.col("due") < 0.005, F.col("due_day")).otherwise(F.aggregate(in_order, start, add)["settled"])
    late = F.greatest(F.col("settled") - F.col("due_day"), F.lit(0))
    each = instalments.withColumn("settled", settled)
    is_open = F.col("settled").isNull()
    return each.groupBy("SK_ID_PREV").agg(
        F.count(F.lit(1)).alias("instalments"),
        F.sum("due").alias("amount_due"),
        F.sum("paid").alias("amount_paid"),
        F.count(F.when(is_open, 1)).alias("open_instalments"),
        F.coalesce(F.sum(F.when(is_open, F.col("due") - F.col("paid"))), F.lit(0.0)).alias("arrears"),
        F.count(F.when(F.col("settled") > F.col("due_day"), 1)).alias("late_instalments"),
        F.coalesce(F.max(late), F.lit(0)).cast("long").alias("max_days_late"),
    )


def delinquency_transitions(snapshots: DataFrame) -> DataFrame:
    """``from_bucket, to_bucket, transitions, share``: how loans move between
    past-due buckets from one month to the next.

    Both months must have a snapshot with a number of days; nothing is carried
    over a gap, and a repeated snapshot counts once.
    """
    days = F.col("days")
    bucket = F.when(days <= 0, "0").when(days < 30, "1-29").when(days < 60, "30-59").when(days < 90, "60-89").otherwise("90+")
    monthly = snapshots.groupBy("SK_ID_PREV", "MONTHS_BALANCE").agg(F.max("SK_DPD").alias("days")).where("days is not null")
    loan = Window.partitionBy("SK_ID_PREV").orderBy("MONTHS_BALANCE")
    before = F.lag(F.struct(F.col("MONTHS_BALANCE").alias("month"), bucket.alias("bucket"))).over(loan)
    moves = monthly.select("MONTHS_BALANCE", before.alias("before"), bucket.alias("to_bucket")).where("before.month = MONTHS_BALANCE - 1")
    counts = moves.groupBy(F.col("before.bucket").alias("from_bucket"), "to_bucket").agg(F.count(F.lit(1)).alias("transitions"))
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_bucket")))
