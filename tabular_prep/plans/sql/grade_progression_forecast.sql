-- Pupils per grade for the last year and the next, from how the classes of three years moved up.
WITH latest AS (
  SELECT * FROM enroll_districts QUALIFY row_number() OVER (PARTITION BY PRIMARY_KEY ORDER BY LOADED_AT DESC) = 1),
panel AS (
  SELECT * FROM latest WHERE "YEAR" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY LEAID, "YEAR" ORDER BY LOADED_AT DESC, PRIMARY_KEY DESC) = 1),
counts AS (
  SELECT LEAID, "YEAR" AS y, g - 1 AS grade, CASE WHEN pupils[g] >= 0 THEN pupils[g] END AS n
  FROM (SELECT *, [KG_A_A, G01_A_A, G02_A_A, G03_A_A, G04_A_A, G05_A_A, G06_A_A,
                   G07_A_A, G08_A_A, G09_A_A, G10_A_A, G11_A_A, G12_A_A] AS pupils FROM panel), range(1, 14) AS r(g)),
targets AS (SELECT max("YEAR") + step AS t FROM panel, range(2) AS s(step) GROUP BY step),
ratios AS (
  SELECT t, a.LEAID, a.grade, sum(a.n) / nullif(sum(b.n), 0)::DOUBLE AS ratio
  FROM targets JOIN counts a ON a.y BETWEEN t - 3 AND t - 1
  JOIN counts b ON b.LEAID = a.LEAID AND b.grade = a.grade - 1 AND b.y = a.y - 1
  WHERE a.n IS NOT NULL AND b.n IS NOT NULL GROUP BY ALL)
SELECT CAST(targets.t AS INTEGER) AS "YEAR", p.LEAID, CAST(p.grade + 1 AS INTEGER) AS grade, ratio, ratio * p.n AS forecast, o.n AS actual
FROM targets JOIN counts p ON p.y = t - 1 AND p.grade < 12
LEFT JOIN ratios r ON r.t = targets.t AND r.LEAID = p.LEAID AND r.grade = p.grade + 1
LEFT JOIN counts o ON o.LEAID = p.LEAID AND o.y = targets.t AND o.grade = p.grade + 1
