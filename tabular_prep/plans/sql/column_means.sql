-- Fill means and fill values of enrolment and finance columns.
WITH kept AS (SELECT * FROM enroll_districts WHERE "YEAR" >= 2010 AND A_A_A > 0)
SELECT 'enroll_districts' AS table_name, 'A_A_A' AS column_name, avg("A_A_A") AS mean, CAST(trunc(avg("A_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'KG_A_A' AS column_name, avg("KG_A_A") AS mean, CAST(trunc(avg("KG_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G01_A_A' AS column_name, avg("G01_A_A") AS mean, CAST(trunc(avg("G01_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G02_A_A' AS column_name, avg("G02_A_A") AS mean, CAST(trunc(avg("G02_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G03_A_A' AS column_name, avg("G03_A_A") AS mean, CAST(trunc(avg("G03_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G04_A_A' AS column_name, avg("G04_A_A") AS mean, CAST(trunc(avg("G04_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G05_A_A' AS column_name, avg("G05_A_A") AS mean, CAST(trunc(avg("G05_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G06_A_A' AS column_name, avg("G06_A_A") AS mean, CAST(trunc(avg("G06_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G07_A_A' AS column_name, avg("G07_A_A") AS mean, CAST(trunc(avg("G07_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G08_A_A' AS column_name, avg("G08_A_A") AS mean, CAST(trunc(avg("G08_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G09_A_A' AS column_name, avg("G09_A_A") AS mean, CAST(trunc(avg("G09_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G10_A_A' AS column_name, avg("G10_A_A") AS mean, CAST(trunc(avg("G10_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G11_A_A' AS column_name, avg("G11_A_A") AS mean, CAST(trunc(avg("G11_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G12_A_A' AS column_name, avg("G12_A_A") AS mean, CAST(trunc(avg("G12_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G01_G08_A_A' AS column_name, avg("G01_G08_A_A") AS mean, CAST(trunc(avg("G01_G08_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'enroll_districts' AS table_name, 'G09_G12_A_A' AS column_name, avg("G09_G12_A_A") AS mean, CAST(trunc(avg("G09_G12_A_A")) AS DOUBLE) AS fill_value FROM kept
UNION ALL SELECT 'finance_districts', 'ENROLL', avg(ENROLL), CAST(trunc(avg(ENROLL)) AS DOUBLE) FROM finance_districts
UNION ALL SELECT 'finance_districts', 'TCURONON', avg(CASE WHEN NOT isnan(TCURONON) THEN TCURONON END), avg(CASE WHEN NOT isnan(TCURONON) THEN TCURONON END) FROM finance_districts
