-- Revenue per pupil and revenue and spending shares per band of the joined panel.
WITH kept AS (SELECT * FROM enroll_districts WHERE "YEAR" >= 2010 AND A_A_A > 0),
means AS (SELECT CAST(trunc(avg("A_A_A")) AS INTEGER) AS "A_A_A", CAST(trunc(avg("KG_A_A")) AS INTEGER) AS "KG_A_A", CAST(trunc(avg("G01_A_A")) AS INTEGER) AS "G01_A_A", CAST(trunc(avg("G02_A_A")) AS INTEGER) AS "G02_A_A", CAST(trunc(avg("G03_A_A")) AS INTEGER) AS "G03_A_A", CAST(trunc(avg("G04_A_A")) AS INTEGER) AS "G04_A_A", CAST(trunc(avg("G05_A_A")) AS INTEGER) AS "G05_A_A", CAST(trunc(avg("G06_A_A")) AS INTEGER) AS "G06_A_A", CAST(trunc(avg("G07_A_A")) AS INTEGER) AS "G07_A_A", CAST(trunc(avg("G08_A_A")) AS INTEGER) AS "G08_A_A", CAST(trunc(avg("G09_A_A")) AS INTEGER) AS "G09_A_A", CAST(trunc(avg("G10_A_A")) AS INTEGER) AS "G10_A_A", CAST(trunc(avg("G11_A_A")) AS INTEGER) AS "G11_A_A", CAST(trunc(avg("G12_A_A")) AS INTEGER) AS "G12_A_A", CAST(trunc(avg("G01_G08_A_A")) AS INTEGER) AS "G01_G08_A_A", CAST(trunc(avg("G09_G12_A_A")) AS INTEGER) AS "G09_G12_A_A" FROM kept),
filled AS (SELECT k."PRIMARY_KEY", k."LEAID", k."STATE", k."DISTRICT", k."YEAR", coalesce(k."A_A_A", means."A_A_A") AS "A_A_A", k."PK_A_A", coalesce(k."KG_A_A", means."KG_A_A") AS "KG_A_A", coalesce(k."G01_A_A", means."G01_A_A") AS "G01_A_A", coalesce(k."G02_A_A", means."G02_A_A") AS "G02_A_A", coalesce(k."G03_A_A", means."G03_A_A") AS "G03_A_A", coalesce(k."G04_A_A", means."G04_A_A") AS "G04_A_A", coalesce(k."G05_A_A", means."G05_A_A") AS "G05_A_A", coalesce(k."G06_A_A", means."G06_A_A") AS "G06_A_A", coalesce(k."G07_A_A", means."G07_A_A") AS "G07_A_A", coalesce(k."G08_A_A", means."G08_A_A") AS "G08_A_A", coalesce(k."G09_A_A", means."G09_A_A") AS "G09_A_A", coalesce(k."G10_A_A", means."G10_A_A") AS "G10_A_A", coalesce(k."G11_A_A", means."G11_A_A") AS "G11_A_A", coalesce(k."G12_A_A", means."G12_A_A") AS "G12_A_A", coalesce(k."G01_G08_A_A", means."G01_G08_A_A") AS "G01_G08_A_A", coalesce(k."G09_G12_A_A", means."G09_G12_A_A") AS "G09_G12_A_A", k."SOURCE_FILE", k."LOADED_AT" FROM kept k, means),
masked AS (SELECT * REPLACE (CASE WHEN coalesce(regexp_full_match(DISTRICT, '\p{Nd}+'), false) THEN NULL ELSE DISTRICT END AS DISTRICT), CAST(G09_G12_A_A AS DOUBLE) / NULLIF(CAST(A_A_A AS DOUBLE), 0) AS high_prop FROM filled),
banded AS (SELECT *, CASE WHEN high_prop < 0.3 THEN 'LOW' WHEN high_prop < 0.35 THEN 'MID' ELSE 'HIGH' END AS Edu_group FROM masked WHERE high_prop > 0 AND high_prop < 1),
fmeans AS (SELECT CAST(trunc(avg(ENROLL)) AS INTEGER) AS ENROLL, avg(CASE WHEN NOT isnan(TCURONON) THEN TCURONON END) AS TCURONON FROM finance_districts),
ffilled AS (SELECT f.* REPLACE (coalesce(f.ENROLL, fmeans.ENROLL) AS ENROLL, CASE WHEN f.TCURONON IS NULL OR isnan(f.TCURONON) THEN coalesce(fmeans.TCURONON, f.TCURONON) ELSE f.TCURONON END AS TCURONON) FROM finance_districts f, fmeans),
joined AS (SELECT b."YEAR", b."A_A_A", b."KG_A_A", b."G01_G08_A_A", b."G01_A_A", b."G02_A_A", b."G03_A_A", b."G04_A_A", b."G05_A_A", b."G06_A_A", b."G07_A_A", b."G08_A_A", b."G09_A_A", b."G10_A_A", b."G11_A_A", b."G12_A_A", b."G09_G12_A_A", b."Edu_group", f.STATE, f."ENROLL", f."TOTALREV", f."TFEDREV", f."TSTREV", f."TLOCREV", f."TOTALEXP", f."TCURINST", f."TCURSSVC", f."TCURONON", f."TCAPOUT", CAST(CASE WHEN Edu_group = 'LOW' THEN 1 WHEN Edu_group = 'MID' THEN 2 ELSE 3 END AS INTEGER) AS Edu_group1, b.DISTRICT AS DISTRICT FROM banded b JOIN ffilled f ON b.DISTRICT = f.DISTRICT AND b."YEAR" = f."YEAR")
SELECT Edu_group AS band, count(*) AS n_rows,
       sum(CASE WHEN TOTALREV IS NOT NULL AND ENROLL IS NOT NULL THEN CAST(TOTALREV AS DOUBLE) END) / NULLIF(sum(CASE WHEN TOTALREV IS NOT NULL AND ENROLL IS NOT NULL THEN CAST(ENROLL AS DOUBLE) END), 0) AS revenue_per_pupil,
       sum(CASE WHEN TFEDREV IS NOT NULL AND TOTALREV IS NOT NULL THEN CAST(TFEDREV AS DOUBLE) END) / NULLIF(sum(CASE WHEN TFEDREV IS NOT NULL AND TOTALREV IS NOT NULL THEN CAST(TOTALREV AS DOUBLE) END), 0) AS federal_share,
       sum(CASE WHEN TLOCREV IS NOT NULL AND TOTALREV IS NOT NULL THEN CAST(TLOCREV AS DOUBLE) END) / NULLIF(sum(CASE WHEN TLOCREV IS NOT NULL AND TOTALREV IS NOT NULL THEN CAST(TOTALREV AS DOUBLE) END), 0) AS local_share,
       sum(CASE WHEN TCURINST IS NOT NULL AND TOTALEXP IS NOT NULL THEN CAST(TCURINST AS DOUBLE) END) / NULLIF(sum(CASE WHEN TCURINST IS NOT NULL AND TOTALEXP IS NOT NULL THEN CAST(TOTALEXP AS DOUBLE) END), 0) AS instruction_share
FROM joined GROUP BY Edu_group
