-- Per finance state: revenue parts that do not add up to the total.
WITH f AS (
    SELECT *, TFEDREV IS NOT NULL AND TSTREV IS NOT NULL AND TLOCREV IS NOT NULL AND TOTALREV IS NOT NULL AS present,
           abs(TFEDREV + TSTREV + TLOCREV - TOTALREV) AS gap
    FROM finance_districts)
SELECT STATE, count(*) AS n_rows, count_if(present) AS n_checked, count_if(present AND gap <> 0) AS n_mismatch,
       count_if(TOTALREV = 0) AS n_zero_total, max(CASE WHEN present THEN gap END) AS max_abs_gap
FROM f GROUP BY STATE
