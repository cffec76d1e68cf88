-- Totals per school year of the latest versions known at the end of every load year.
WITH loads AS (
  SELECT DISTINCT 'enroll' AS kind, PRIMARY_KEY, LOADED_AT, "YEAR", coalesce(A_A_A, 0) AS amount FROM enroll_districts
  UNION ALL
  SELECT DISTINCT 'finance', PRIMARY_KEY, LOADED_AT, "YEAR", coalesce(TOTALREV, 0) FROM finance_districts),
vintages AS (SELECT DISTINCT year(LOADED_AT) AS as_of_year FROM loads),
kept AS (
  SELECT * FROM vintages JOIN loads ON year(LOADED_AT) <= as_of_year
  QUALIFY row_number() OVER (PARTITION BY as_of_year, kind, PRIMARY_KEY ORDER BY LOADED_AT DESC) = 1)
SELECT as_of_year, "YEAR", count(*) FILTER (kind = 'enroll') AS n_enroll,
  CAST(coalesce(sum(amount) FILTER (kind = 'enroll'), 0) AS BIGINT) AS pupils,
  count(*) FILTER (kind = 'finance') AS n_finance,
  CAST(coalesce(sum(amount) FILTER (kind = 'finance'), 0) AS BIGINT) AS total_revenue
FROM kept WHERE "YEAR" IS NOT NULL GROUP BY as_of_year, "YEAR"
