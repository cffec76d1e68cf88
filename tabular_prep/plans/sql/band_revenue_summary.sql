-- Joined district-years and total revenue per enrolment band.
WITH kept AS (
    SELECT * FROM enroll_districts WHERE "YEAR" >= 2010 AND A_A_A > 0
),
fills AS (
    SELECT CAST(trunc(avg(G09_G12_A_A)) AS BIGINT) AS g FROM kept
),
shares AS (
    SELECT CASE WHEN coalesce(regexp_full_match(DISTRICT, '\p{Nd}+'), false) THEN NULL ELSE DISTRICT END AS DISTRICT,
           "YEAR",
           CAST(coalesce(G09_G12_A_A, fills.g) AS DOUBLE) / CAST(A_A_A AS DOUBLE) AS high_prop
    FROM kept, fills
),
banded AS (
    SELECT DISTRICT, "YEAR",
           CASE WHEN high_prop < 0.3 THEN 'LOW' WHEN high_prop < 0.35 THEN 'MID' ELSE 'HIGH' END AS band
    FROM shares
    WHERE high_prop > 0 AND high_prop < 1
)
SELECT b.band, count(*) AS n_rows, CAST(sum(f.TOTALREV) AS BIGINT) AS total_revenue
FROM banded b JOIN finance_districts f ON b.DISTRICT = f.DISTRICT AND b."YEAR" = f."YEAR"
GROUP BY b.band
