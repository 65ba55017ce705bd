"""DuckDB SQL stating what the history and rollup jobs return.

Each statement reads the raw tables as views named after them. They are used
by the tests to check the Spark jobs of the same names.
"""

BUREAU_ROLLUP = """
SELECT SK_ID_CURR,
       count(DAYS_CREDIT) AS BUREAU_LOAN_COUNT,
       avg(DAYS_CREDIT) AS AVG_DAYS_CREDIT,
       coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS TOTAL_DEBT_AMOUNT,
       avg(AMT_CREDIT_SUM_DEBT) AS AVG_DEBT_AMOUNT,
       CAST(coalesce(sum(CREDIT_DAY_OVERDUE), 0) AS BIGINT) AS TOTAL_OVERDUE_DAYS,
       avg(CREDIT_DAY_OVERDUE) AS AVG_OVERDUE_DAYS
FROM bureau
WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM applications)
GROUP BY SK_ID_CURR
"""

CREDIT_CARD_ROLLUP = """
SELECT SK_ID_CURR,
       avg(AMT_BALANCE) AS AVG_MONTHLY_BALANCE,
       avg(AMT_CREDIT_LIMIT_ACTUAL) AS AVG_CREDIT_LIMIT,
       coalesce(sum(AMT_DRAWINGS_ATM_CURRENT), 0) AS SUM_ATM_DRAWINGS,
       avg(AMT_DRAWINGS_ATM_CURRENT) AS AVG_ATM_DRAWINGS
FROM credit_card_balance
WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM applications)
GROUP BY SK_ID_CURR
"""

LAST_3_PAYMENTS = """
SELECT SK_ID_CURR, avg(AMT_PAYMENT) AS AVG_LAST_3_PAYMENTS
FROM (
  SELECT SK_ID_CURR, AMT_PAYMENT,
         row_number() OVER (PARTITION BY SK_ID_CURR
                            ORDER BY DAYS_INSTALMENT DESC, DAYS_ENTRY_PAYMENT DESC NULLS LAST,
                                     SK_ID_PAYMENT DESC) AS rn
  FROM installments_payments
  WHERE SK_ID_CURR IS NOT NULL
) t
WHERE rn <= 3
GROUP BY SK_ID_CURR
"""

INSTALLMENTS_ROLLUP = f"""
SELECT a.SK_ID_CURR, a.AVG_PAYMENT_AMOUNT, l.AVG_LAST_3_PAYMENTS
FROM (SELECT SK_ID_CURR, avg(AMT_PAYMENT) AS AVG_PAYMENT_AMOUNT
      FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR) a
JOIN ({LAST_3_PAYMENTS}) l ON a.SK_ID_CURR = l.SK_ID_CURR
"""

POS_CASH_ROLLUP = """
SELECT SK_ID_CURR,
       avg(CNT_INSTALMENT_FUTURE) AS AVG_REMAINING_INSTALMENTS,
       max(SK_DPD) AS MAX_DPD,
       avg(SK_DPD) AS AVG_DPD
FROM pos_cash_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
"""

PREVIOUS_ROLLUP = """
SELECT SK_ID_CURR,
       count(AMT_APPLICATION) AS PREVIOUS_APP_COUNT,
       avg(AMT_APPLICATION) AS AVG_PREVIOUS_APP_AMOUNT,
       coalesce(sum(AMT_CREDIT), 0) AS SUM_PREVIOUS_APP_CREDIT,
       avg(AMT_CREDIT) AS AVG_PREVIOUS_APP_CREDIT
FROM previous_applications
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
"""

APPLICANT_TABLE = "SELECT * FROM applications"

BUREAU_ROLLUP_COLUMNS = "SELECT SK_ID_CURR, DAYS_CREDIT, AMT_CREDIT_SUM_DEBT, CREDIT_DAY_OVERDUE FROM bureau"

BUREAU_OF_COHORT = """
SELECT * FROM bureau WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM applications)
"""

APPLICANTS_WITH_POS_CASH = f"""
SELECT a.SK_ID_CURR, a.TARGET, p.AVG_REMAINING_INSTALMENTS, p.MAX_DPD, p.AVG_DPD
FROM applications a LEFT JOIN ({POS_CASH_ROLLUP}) p ON a.SK_ID_CURR = p.SK_ID_CURR
"""

MODELLING_TABLE = f"""
SELECT a.*,
       b.BUREAU_LOAN_COUNT, b.AVG_DAYS_CREDIT, b.TOTAL_DEBT_AMOUNT, b.AVG_DEBT_AMOUNT,
       b.TOTAL_OVERDUE_DAYS, b.AVG_OVERDUE_DAYS,
       c.AVG_MONTHLY_BALANCE, c.AVG_CREDIT_LIMIT, c.SUM_ATM_DRAWINGS, c.AVG_ATM_DRAWINGS,
       i.AVG_PAYMENT_AMOUNT, i.AVG_LAST_3_PAYMENTS,
       p.AVG_REMAINING_INSTALMENTS, p.MAX_DPD, p.AVG_DPD,
       v.PREVIOUS_APP_COUNT, v.AVG_PREVIOUS_APP_AMOUNT, v.SUM_PREVIOUS_APP_CREDIT, v.AVG_PREVIOUS_APP_CREDIT
FROM applications a
LEFT JOIN ({BUREAU_ROLLUP}) b ON a.SK_ID_CURR = b.SK_ID_CURR
LEFT JOIN ({CREDIT_CARD_ROLLUP}) c ON a.SK_ID_CURR = c.SK_ID_CURR
LEFT JOIN ({INSTALLMENTS_ROLLUP}) i ON a.SK_ID_CURR = i.SK_ID_CURR
LEFT JOIN ({POS_CASH_ROLLUP}) p ON a.SK_ID_CURR = p.SK_ID_CURR
LEFT JOIN ({PREVIOUS_ROLLUP}) v ON a.SK_ID_CURR = v.SK_ID_CURR
"""

LABEL_TABLE = "SELECT SK_ID_CURR, TARGET FROM applications"

DPD_FEATURE_IV = f"""
WITH j AS ({APPLICANTS_WITH_POS_CASH}),
b AS (
  SELECT 'MAX_DPD' AS feature, CASE WHEN MAX_DPD IS NULL THEN -1 WHEN MAX_DPD <= 0 THEN 0 ELSE 1 END AS bin, TARGET FROM j
  UNION ALL
  SELECT 'AVG_DPD', CASE WHEN AVG_DPD IS NULL THEN -1 WHEN AVG_DPD <= 0 THEN 0 ELSE 1 END, TARGET FROM j
),
c AS (SELECT feature, bin, sum(TARGET) AS b, count(*) AS n FROM b GROUP BY feature, bin),
t AS (SELECT feature, sum(b) AS bt, sum(n) - sum(b) AS gt FROM c GROUP BY feature),
a AS (
  SELECT c.feature,
         CASE WHEN c.n - c.b = 0 OR c.b = 0 THEN c.n - c.b + 0.5 ELSE c.n - c.b END AS g,
         CASE WHEN c.n - c.b = 0 OR c.b = 0 THEN c.b + 0.5 ELSE c.b END AS bb,
         t.gt, t.bt
  FROM c JOIN t ON c.feature = t.feature
),
iv AS (SELECT feature, sum((g / gt - bb / bt) * ln((g / gt) / (bb / bt))) AS iv FROM a GROUP BY feature)
SELECT feature, iv,
       CAST(row_number() OVER (ORDER BY round(iv, 12) DESC, CASE WHEN feature = 'MAX_DPD' THEN 0 ELSE 1 END) AS INTEGER) AS rank
FROM iv
"""
