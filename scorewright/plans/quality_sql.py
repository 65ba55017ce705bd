"""DuckDB SQL stating what the data-quality jobs return."""

LATEST_BUREAU = """
SELECT DISTINCT b.*
FROM bureau b
JOIN (SELECT SK_ID_BUREAU, max(loaded_at) AS m FROM bureau GROUP BY SK_ID_BUREAU) l
  ON b.SK_ID_BUREAU = l.SK_ID_BUREAU AND b.loaded_at = l.m
"""

_DEDUPE_ONE = """
SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeated
"""

HISTORY = ("bureau", "credit_card_balance", "installments_payments", "pos_cash_balance", "previous_applications")

REPEATED_ROWS = " UNION ALL ".join(_DEDUPE_ONE.format(t=t) for t in HISTORY)

_AUDIT_ONE = """
SELECT '{t}' AS table_name,
       count(*) AS n_rows,
       count(*) FILTER (WHERE c.SK_ID_CURR IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE c.SK_ID_CURR IS NOT NULL AND a.SK_ID_CURR IS NULL) AS orphan_rows,
       count(*) FILTER (WHERE a.SK_ID_CURR IS NOT NULL) AS matched_rows,
       count(DISTINCT a.SK_ID_CURR) AS n_applicants,
       (SELECT c2.SK_ID_CURR FROM {t} c2 WHERE c2.SK_ID_CURR IN (SELECT SK_ID_CURR FROM applications)
        GROUP BY c2.SK_ID_CURR ORDER BY count(*) DESC, c2.SK_ID_CURR LIMIT 1) AS top_applicant,
       (SELECT count(*) FROM {t} c3 WHERE c3.SK_ID_CURR IN (SELECT SK_ID_CURR FROM applications)
        GROUP BY c3.SK_ID_CURR ORDER BY count(*) DESC LIMIT 1) AS top_rows
FROM {t} c LEFT JOIN (SELECT DISTINCT SK_ID_CURR FROM applications) a ON c.SK_ID_CURR = a.SK_ID_CURR
"""

KEY_AUDIT = " UNION ALL ".join(_AUDIT_ONE.format(t=t) for t in HISTORY)

FAILING_APPLICANTS = """
WITH d AS (SELECT SK_ID_CURR FROM applications WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR HAVING count(*) > 1)
SELECT a.SK_ID_CURR, a.TARGET,
       CASE WHEN a.SK_ID_CURR IS NULL THEN 'null_key'
            WHEN a.SK_ID_CURR IN (SELECT SK_ID_CURR FROM d) THEN 'duplicate_key'
            ELSE 'bad_label' END AS reason
FROM applications a
WHERE a.SK_ID_CURR IS NULL OR a.SK_ID_CURR IN (SELECT SK_ID_CURR FROM d)
   OR a.TARGET IS NULL OR a.TARGET NOT IN (0, 1)
"""
