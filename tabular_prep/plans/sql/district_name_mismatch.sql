-- District-years whose enrolment and finance rows share no DISTRICT spelling.
WITH e AS (
    SELECT LEAID, "YEAR", list_sort(list(DISTINCT DISTRICT)) AS enroll_names
    FROM enroll_districts WHERE DISTRICT IS NOT NULL AND "YEAR" IS NOT NULL GROUP BY LEAID, "YEAR"
),
f AS (
    SELECT LEAID, "YEAR", list_sort(list(DISTINCT DISTRICT)) AS finance_names
    FROM finance_districts WHERE DISTRICT IS NOT NULL AND "YEAR" IS NOT NULL GROUP BY LEAID, "YEAR"
)
SELECT e.LEAID, e."YEAR", e.enroll_names, f.finance_names
FROM e JOIN f ON e.LEAID = f.LEAID AND e."YEAR" = f."YEAR"
WHERE NOT list_has_any(e.enroll_names, f.finance_names)
