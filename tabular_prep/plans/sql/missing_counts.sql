-- Missing values per column of both panel tables.
SELECT 'enroll_districts' AS table_name, 'PRIMARY_KEY' AS column_name, count_if("PRIMARY_KEY" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'LEAID' AS column_name, count_if("LEAID" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'STATE' AS column_name, count_if("STATE" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'DISTRICT' AS column_name, count_if("DISTRICT" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'YEAR' AS column_name, count_if("YEAR" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'A_A_A' AS column_name, count_if("A_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'PK_A_A' AS column_name, count_if("PK_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'KG_A_A' AS column_name, count_if("KG_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G01_A_A' AS column_name, count_if("G01_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G02_A_A' AS column_name, count_if("G02_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G03_A_A' AS column_name, count_if("G03_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G04_A_A' AS column_name, count_if("G04_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G05_A_A' AS column_name, count_if("G05_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G06_A_A' AS column_name, count_if("G06_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G07_A_A' AS column_name, count_if("G07_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G08_A_A' AS column_name, count_if("G08_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G09_A_A' AS column_name, count_if("G09_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G10_A_A' AS column_name, count_if("G10_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G11_A_A' AS column_name, count_if("G11_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G12_A_A' AS column_name, count_if("G12_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G01_G08_A_A' AS column_name, count_if("G01_G08_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'G09_G12_A_A' AS column_name, count_if("G09_G12_A_A" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'SOURCE_FILE' AS column_name, count_if("SOURCE_FILE" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'enroll_districts' AS table_name, 'LOADED_AT' AS column_name, count_if("LOADED_AT" IS NULL) AS n_missing, count(*) AS n_rows FROM enroll_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'PRIMARY_KEY' AS column_name, count_if("PRIMARY_KEY" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'LEAID' AS column_name, count_if("LEAID" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'STATE' AS column_name, count_if("STATE" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'DISTRICT' AS column_name, count_if("DISTRICT" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'YEAR' AS column_name, count_if("YEAR" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'ENROLL' AS column_name, count_if("ENROLL" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'TOTALREV' AS column_name, count_if("TOTALREV" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'TFEDREV' AS column_name, count_if("TFEDREV" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'TSTREV' AS column_name, count_if("TSTREV" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'TLOCREV' AS column_name, count_if("TLOCREV" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'TOTALEXP' AS column_name, count_if("TOTALEXP" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'TCURINST' AS column_name, count_if("TCURINST" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'TCURSSVC' AS column_name, count_if("TCURSSVC" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'TCURONON' AS column_name, count_if("TCURONON" IS NULL OR isnan("TCURONON")) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'TCAPOUT' AS column_name, count_if("TCAPOUT" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'SOURCE_FILE' AS column_name, count_if("SOURCE_FILE" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
UNION ALL SELECT 'finance_districts' AS table_name, 'LOADED_AT' AS column_name, count_if("LOADED_AT" IS NULL) AS n_missing, count(*) AS n_rows FROM finance_districts
