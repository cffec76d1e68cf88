-- Distinct years, their pattern-cut text and digits-only copy.
SELECT "YEAR", regexp_extract(CAST("YEAR" AS VARCHAR), '.(-)*(\w+)', 2) AS new_year,
       CASE WHEN regexp_full_match(CAST("YEAR" AS VARCHAR), '\p{Nd}+') THEN CAST("YEAR" AS VARCHAR) END AS year_digits
FROM (SELECT DISTINCT "YEAR" FROM enroll_districts)
