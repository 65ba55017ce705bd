"""Decision support against plain loops, on small made-up tables with repeats and nulls."""

import datetime as dt
import random

import pandas as pd
import pytest

from scorewright.functions.ranks import nth_largest
from scorewright.operators.decisions import age_decade, best_cutoff, decline_reasons, group_outcomes, score_cutoffs
from scorewright.operators.loan_history import credits_at_application, delinquency_transitions, loan_arrears, vintage_curves
from scorewright.plans import decision_jobs, validation_jobs

START = dt.datetime(2024, 1, 1)


def test_nth_largest_finds_every_rank(spark):
    values = [5, 5, 5, -(10**15), 10**15, 0, None, 7, 7, 10**15 - 1]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    known = sorted((v for v in values if v is not None), reverse=True)
    for n, value in list(enumerate(known, 1))[::2]:
        assert nth_largest(df, "v", n, buckets=64) == (value, sum(k > value for k in known))
    with pytest.raises(ValueError):
        nth_largest(df, "v", len(known) + 1)


def test_credits_count_as_known_at_the_application(spark):
    rng = random.Random(1)
    apps = [(k, START + dt.timedelta(days=rng.randint(0, 60))) for k in range(12)]
    credits = [
        (rng.choice([*range(12), None, 99]), rng.randint(0, 25), START + dt.timedelta(days=n % 61, seconds=n),
         rng.choice([None, -5, -9]), rng.choice([None, 10.0, 2.5]), rng.choice([None, 0, 3]))
        for n in range(300)
    ]
    late = (0, 1000, START + dt.timedelta(days=400), -1, 1.0, 1)
    bureau = "SK_ID_CURR long, SK_ID_BUREAU long, loaded_at timestamp, DAYS_CREDIT long, AMT_CREDIT_SUM_DEBT double, CREDIT_DAY_OVERDUE long"
    found = credits_at_application(
        spark.createDataFrame(apps, "SK_ID_CURR long, application_ts timestamp"), spark.createDataFrame([*credits, *credits[:50], late], bureau)
    )
    expected = []
    for key, at in apps:
        last = {}
        for c in sorted((c for c in credits if c[0] == key and c[2] <= at), key=lambda c: c[2]):
            last[c[1]] = c[3:]
        row = [key]
        for k, sums in enumerate((False, True, True)):
            own = [c[k] for c in last.values() if c[k] is not None]
            row += [(sum(own) if sums else len(own)) if last else None, sum(own) / len(own) if own else None]
        expected.append(tuple(row))
    assert sorted(map(tuple, found.collect())) == expected


def test_vintages_keep_late_loans_late(spark):
    apps = spark.createDataFrame([(1, START), (2, START + dt.timedelta(days=200))], "SK_ID_CURR long, application_ts timestamp")
    loans = [(10, 1, "Approved", -1), (11, 2, "Approved", -5), (12, 1, "Refused", -5), (13, 9, "Approved", -5), (14, 1, "Approved", -400), (15, 1, "Approved", None), (16, 1, "Approved", -3)]
    previous = spark.createDataFrame([*loans, loans[0]], "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_STATUS string, DAYS_DECISION long")
    months = [(10, -9, 0), (10, -7, 30), (10, -5, 0), (11, -3, None), (11, -2, 29), (12, -1, 90), (13, -1, 90), (14, -2, 31), (16, -4, 0)]
    snapshots = spark.createDataFrame([*months, months[1]], "SK_ID_PREV long, MONTHS_BALANCE long, SK_DPD long")
    found = {(r.vintage, r.months_on_book): (r.loans, r.ever_late, r.share) for r in vintage_curves(apps, previous, snapshots).collect()}
    assert found == {
        (2022, 0): (1, 1, 1.0),
        (2023, 0): (2, 0, 0.0), (2023, 1): (1, 0, 0.0), (2023, 2): (1, 1, 1.0), (2023, 3): (1, 1, 1.0), (2023, 4): (1, 1, 1.0),
        (2024, 0): (1, 0, 0.0), (2024, 1): (1, 0, 0.0),
    }


def test_arrears_follow_each_instalment(spark):
    rng = random.Random(6)
    records = [
        (k, rng.randint(1, 9), rng.randint(1, 3), rng.choice([-50, -40]), rng.choice([None, -60, -45, -30]), rng.choice([None, 0.0, 50.0, 50.004]), rng.choice([None, 0.0, 20.0, 30.0, 50.0]))
        for k in range(120)
    ]
    kinds = ("SK_ID_PAYMENT long, SK_ID_PREV long, NUM_INSTALMENT_NUMBER long, DAYS_INSTALMENT long, DAYS_ENTRY_PAYMENT long, "
             "AMT_INSTALMENT double, AMT_PAYMENT double")
    found = {r[0]: tuple(r)[1:] for r in loan_arrears(spark.createDataFrame([*records, *records[::3]], kinds)).collect()}
    expected = {}
    for loan in {r[1] for r in records}:
        due_sum = paid_sum = owed = 0.0
        n_open, delays, numbers = 0, [], {r[2] for r in records if r[1] == loan}
        for number in numbers:
            own = [r for r in records if r[1:3] == (loan, number)]
            due, due_day = max(r[5] or 0.0 for r in own), max(r[3] for r in own)
            pays = sorted((due_day if r[4] is None else r[4], r[6]) for r in own if r[6])
            total, settled = 0.0, due_day if due == 0 else None
            for day, amount in pays:
                total += amount
                if settled is None and due - total < 0.005:
                    settled = day
            due_sum, paid_sum = due_sum + due, paid_sum + total
            if settled is None:
                n_open, owed = n_open + 1, owed + due - total
            elif settled > due_day:
                delays.append(settled - due_day)
        expected[loan] = (len(numbers), due_sum, paid_sum, n_open, owed, len(delays), max(delays, default=0))
    assert found.keys() == expected.keys()
    for loan, row in expected.items():
        assert found[loan] == pytest.approx(row)


def test_transitions_need_neighbouring_months(spark):
    months = [(1, -5, 0), (1, -4, 30), (1, -3, None), (1, -2, 95), (1, -1, 95), (2, -3, -1), (2, -2, 29), (2, -1, 60)]
    found = delinquency_transitions(spark.createDataFrame([*months, months[0]], "SK_ID_PREV long, MONTHS_BALANCE long, SK_DPD long"))
    assert sorted(map(tuple, found.collect())) == [("0", "1-29", 1, 0.5), ("0", "30-59", 1, 0.5), ("1-29", "60-89", 1, 1.0), ("90+", "90+", 1, 1.0)]


def test_cutoffs_add_up(spark):
    rng = random.Random(3)
    scored = [(rng.uniform(80, 120), int(rng.random() < 0.2)) for _ in range(400)]
    rows = sorted(score_cutoffs(spark.createDataFrame(scored, "points double, TARGET long")).collect())
    events = sum(y for _, y in scored)
    for r in rows:
        approved = [y for p, y in scored if int(p + 0.5) >= r.cutoff]
        caught = events - sum(approved)
        expected = (len(approved) / 400, sum(approved) / len(approved), caught / events, (400 - len(approved) - caught) / (400 - events))
        assert r[3:7] == pytest.approx(expected)
    assert sum(r.applicants for r in rows) == 400 and rows[0].approval_rate == 1 and rows[0].separation == 0
    good = score_cutoffs(spark.createDataFrame([(1.0, 0)], "points double, TARGET long")).first()
    assert good.true_positive_rate is None and good.separation is None


def test_groups_are_set_against_the_largest(spark):
    rng = random.Random(8)
    rows = [(rng.uniform(90, 110), rng.random(), int(rng.random() < 0.3), rng.choice(["F", "M", "M", None]), -rng.randint(7000, 25000)) for _ in range(300)]
    rows += [(80.0, 0.5, 1, "XNA", -7305), (80.0, 0.5, 0, "XNA", -7304)]
    df = spark.createDataFrame(rows, "points double, probability double, TARGET long, sex string, born long")
    cutoff = best_cutoff(score_cutoffs(df))
    events = sum(r[2] for r in rows)
    gap = lambda c: sum(r[2] for r in rows if int(r[0] + 0.5) < c) / events - sum(1 - r[2] for r in rows if int(r[0] + 0.5) < c) / (len(rows) - events)
    assert gap(cutoff) == pytest.approx(max(map(gap, range(80, 112)))) and all(gap(c) < gap(cutoff) - 1e-12 for c in range(80, cutoff) if any(int(r[0] + 0.5) == c for r in rows))
    found = {(r.attribute, r.group_value): r[2:] for r in group_outcomes(df, {"sex": df.sex, "age": age_decade(df.born)}, cutoff).collect()}
    groups = {}
    for r in rows:
        for g in (("sex", r[3]), ("age", str(int(-r[4] / 365.25) // 10 * 10))):
            groups.setdefault(g, []).append(r)
    assert found.keys() == groups.keys() and ("age", "10") in found and found["sex", "XNA"][1] == 0
    rate = {g: sum(int(r[0] + 0.5) >= cutoff for r in m) / len(m) for g, m in groups.items()}
    for g, members in groups.items():
        base = max((len(m), rate[o]) for o, m in groups.items() if o[0] == g[0])[1]
        means = [sum(r[k] for r in members) / len(members) for k in (2, 1)]
        assert found[g] == pytest.approx((len(members), rate[g] * len(members), rate[g], rate[g] / base, *means))
    nobody = group_outcomes(df, {"sex": df.sex}, 1000).collect()
    assert {(r.approved, r.impact_ratio) for r in nobody} == {(0, None)}


def test_reasons_come_from_one_projection(spark):
    features = [f"f{k}" for k in range(6)]
    bins = pd.DataFrame([
        {"feature": f, "position": k, "kind": "numeric", "bin": b, "lower": None if b < 1 else 0.0, "upper": 0.0 if b == 0 else None, "categories": None, "is_other": False}
        for k, f in enumerate(features) for b in (-1, 0, 1)
    ])
    points = pd.DataFrame([{"feature": f, "bin": b, "points": 10.0 + k * b} for k, f in enumerate(features) for b in (0, 1)])
    coefs = pd.DataFrame([("const", 0.0), *[(f, 1.0) for f in features]], columns=["term", "coef"])
    rows = [(1, *[1.0] * 6), (2, *[-1.0] * 6), (3, None, *[1.0] * 5)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, " + ", ".join(f"{f} double" for f in features))
    found = decline_reasons(df, points, coefs, bins)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    # A missing value has no points of its own: it is worth 100 / 6, more than the best bin of f0.
    expected = [(2, rank, f"f{6 - rank}", 0, 6.0 - rank) for rank in range(1, 5)]
    assert sorted(map(tuple, found.collect())) == expected


def test_newest_fifth_is_exact_and_its_labels_change_nothing(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    report = validation_jobs.out_of_time_validation(spark, base).toPandas()
    months, overall = report[report["month"] != "all"], report[report["month"] == "all"].set_index("split")
    sums = months.groupby("split")[["applicants", "events"]].sum()
    assert sums.to_dict() == overall[["applicants", "events"]].to_dict()
    n = overall["applicants"].sum()
    assert overall["applicants"]["test"] == -(-n // 5)
    assert overall["mean_probability"]["train"] == pytest.approx(overall["event_rate"]["train"])
    assert months[months["split"] == "train"]["month"].max() <= months[months["split"] == "test"]["month"].min()


def test_bureau_features_have_one_row_per_applicant(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    found = decision_jobs.bureau_at_application(spark, base)
    assert found.count() == spark.read.parquet(f"{base}/applications.parquet").count()
