"""DuckDB SQL stating the exact-size sample and the stratified split
(fraction 0.5, test share 0.2, seed 42), ranked by the same seeded MD5."""

SAMPLE = """
WITH n AS (SELECT count(*) AS total FROM applications),
q AS (
  SELECT CASE WHEN total % 2 = 0 THEN total // 2
              WHEN (total // 2) % 2 = 0 THEN total // 2
              ELSE total // 2 + 1 END AS k
  FROM n
),
r AS (
  SELECT SK_ID_CURR, TARGET,
         row_number() OVER (ORDER BY md5('sample:42:' || CAST(SK_ID_CURR AS VARCHAR)), SK_ID_CURR) AS rn
  FROM applications
)
SELECT SK_ID_CURR, TARGET FROM r, q WHERE rn <= k
"""

SPLIT = f"""
WITH s AS ({SAMPLE}),
lab AS (SELECT TARGET, count(*) AS nl, count(*) // 5 AS fl, count(*) % 5 AS fr FROM s GROUP BY TARGET),
tot AS (SELECT (sum(nl) + 4) // 5 - sum(fl) AS rem FROM lab),
alloc AS (
  SELECT TARGET,
         fl + CASE WHEN row_number() OVER (ORDER BY fr DESC, TARGET) <= (SELECT rem FROM tot) THEN 1 ELSE 0 END AS quota
  FROM lab
),
ranked AS (
  SELECT SK_ID_CURR, TARGET,
         row_number() OVER (PARTITION BY TARGET
                            ORDER BY md5('split:42:' || CAST(SK_ID_CURR AS VARCHAR)), SK_ID_CURR) AS rn
  FROM s
)
SELECT r.SK_ID_CURR, r.TARGET, CASE WHEN r.rn <= a.quota THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN alloc a ON r.TARGET = a.TARGET
"""

SPLIT_LABEL_COUNTS = f"""
WITH s AS ({SPLIT}),
grid AS (SELECT * FROM (VALUES ('train', 0), ('train', 1), ('test', 0), ('test', 1)) g(split, TARGET))
SELECT g.split, CAST(g.TARGET AS BIGINT) AS TARGET, CAST(count(s.SK_ID_CURR) AS BIGINT) AS n
FROM grid g LEFT JOIN s ON g.split = s.split AND g.TARGET = s.TARGET
GROUP BY g.split, g.TARGET
"""
