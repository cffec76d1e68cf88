-- Finance rows with ENROLL and TCURONON gaps filled by their mean.
WITH fmeans AS (SELECT CAST(trunc(avg(ENROLL)) AS INTEGER) AS ENROLL, avg(CASE WHEN NOT isnan(TCURONON) THEN TCURONON END) AS TCURONON FROM finance_districts),
ffilled AS (SELECT f.* REPLACE (coalesce(f.ENROLL, fmeans.ENROLL) AS ENROLL, CASE WHEN f.TCURONON IS NULL OR isnan(f.TCURONON) THEN coalesce(fmeans.TCURONON, f.TCURONON) ELSE f.TCURONON END AS TCURONON) FROM finance_districts f, fmeans)
SELECT * FROM ffilled
