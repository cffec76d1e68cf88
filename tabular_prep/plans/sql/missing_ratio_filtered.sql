-- Missing share per workflow column after the year and pupil filter.
WITH kept AS (SELECT * FROM enroll_districts WHERE "YEAR" >= 2010 AND A_A_A > 0)
SELECT 'DISTRICT' AS column_name, count_if("DISTRICT" IS NULL) AS n_missing, count_if("DISTRICT" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("DISTRICT" IS NULL) / NULLIF(count("DISTRICT"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'YEAR' AS column_name, count_if("YEAR" IS NULL) AS n_missing, count_if("YEAR" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("YEAR" IS NULL) / NULLIF(count("YEAR"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'A_A_A' AS column_name, count_if("A_A_A" IS NULL) AS n_missing, count_if("A_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("A_A_A" IS NULL) / NULLIF(count("A_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'KG_A_A' AS column_name, count_if("KG_A_A" IS NULL) AS n_missing, count_if("KG_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("KG_A_A" IS NULL) / NULLIF(count("KG_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G01_G08_A_A' AS column_name, count_if("G01_G08_A_A" IS NULL) AS n_missing, count_if("G01_G08_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G01_G08_A_A" IS NULL) / NULLIF(count("G01_G08_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G01_A_A' AS column_name, count_if("G01_A_A" IS NULL) AS n_missing, count_if("G01_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G01_A_A" IS NULL) / NULLIF(count("G01_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G02_A_A' AS column_name, count_if("G02_A_A" IS NULL) AS n_missing, count_if("G02_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G02_A_A" IS NULL) / NULLIF(count("G02_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G03_A_A' AS column_name, count_if("G03_A_A" IS NULL) AS n_missing, count_if("G03_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G03_A_A" IS NULL) / NULLIF(count("G03_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G04_A_A' AS column_name, count_if("G04_A_A" IS NULL) AS n_missing, count_if("G04_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G04_A_A" IS NULL) / NULLIF(count("G04_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G05_A_A' AS column_name, count_if("G05_A_A" IS NULL) AS n_missing, count_if("G05_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G05_A_A" IS NULL) / NULLIF(count("G05_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G06_A_A' AS column_name, count_if("G06_A_A" IS NULL) AS n_missing, count_if("G06_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G06_A_A" IS NULL) / NULLIF(count("G06_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G07_A_A' AS column_name, count_if("G07_A_A" IS NULL) AS n_missing, count_if("G07_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G07_A_A" IS NULL) / NULLIF(count("G07_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G08_A_A' AS column_name, count_if("G08_A_A" IS NULL) AS n_missing, count_if("G08_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G08_A_A" IS NULL) / NULLIF(count("G08_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G09_A_A' AS column_name, count_if("G09_A_A" IS NULL) AS n_missing, count_if("G09_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G09_A_A" IS NULL) / NULLIF(count("G09_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G10_A_A' AS column_name, count_if("G10_A_A" IS NULL) AS n_missing, count_if("G10_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G10_A_A" IS NULL) / NULLIF(count("G10_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G11_A_A' AS column_name, count_if("G11_A_A" IS NULL) AS n_missing, count_if("G11_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G11_A_A" IS NULL) / NULLIF(count("G11_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G12_A_A' AS column_name, count_if("G12_A_A" IS NULL) AS n_missing, count_if("G12_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G12_A_A" IS NULL) / NULLIF(count("G12_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'G09_G12_A_A' AS column_name, count_if("G09_G12_A_A" IS NULL) AS n_missing, count_if("G09_G12_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("G09_G12_A_A" IS NULL) / NULLIF(count("G09_G12_A_A"), 0) AS ratio_non_null FROM kept
UNION ALL SELECT 'PK_A_A' AS column_name, count_if("PK_A_A" IS NULL) AS n_missing, count_if("PK_A_A" IS NULL) / NULLIF(count(*), 0) AS ratio_rows, count_if("PK_A_A" IS NULL) / NULLIF(count("PK_A_A"), 0) AS ratio_non_null FROM kept
