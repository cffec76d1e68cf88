WITH loads AS (
  SELECT LEAID, YEAR, LOADED_AT FROM enroll_districts WHERE YEAR IS NOT NULL
  UNION SELECT LEAID, YEAR, LOADED_AT FROM finance_districts WHERE YEAR IS NOT NULL
), enrolled AS (
  SELECT l.LEAID, l.YEAR, l.LOADED_AT AS known_from, arg_max(e, (e.LOADED_AT, e.PRIMARY_KEY)) AS e
  FROM loads l JOIN enroll_districts e ON e.LEAID = l.LEAID AND e.YEAR = l.YEAR AND e.LOADED_AT <= l.LOADED_AT GROUP BY ALL
), funded AS (
  SELECT l.LEAID, l.YEAR, l.LOADED_AT AS known_from, arg_max(f, (f.LOADED_AT, f.PRIMARY_KEY)) AS f
  FROM loads l JOIN finance_districts f ON f.LEAID = l.LEAID AND f.YEAR = l.YEAR AND f.LOADED_AT <= l.LOADED_AT GROUP BY ALL
)
SELECT l.LEAID, l.YEAR, l.LOADED_AT AS known_from,
       (SELECT min(n.LOADED_AT) FROM loads n WHERE n.LEAID = l.LEAID AND n.YEAR = l.YEAR AND n.LOADED_AT > l.LOADED_AT) AS known_to,
       e.LOADED_AT AS enroll_loaded_at, e.A_A_A, e.G09_G12_A_A, f.LOADED_AT AS finance_loaded_at, f.TOTALREV
FROM loads l
LEFT JOIN enrolled ON enrolled.LEAID = l.LEAID AND enrolled.YEAR = l.YEAR AND enrolled.known_from = l.LOADED_AT
LEFT JOIN funded ON funded.LEAID = l.LEAID AND funded.YEAR = l.YEAR AND funded.known_from = l.LOADED_AT
