-- District-years held by more than one row.
SELECT 'enroll_districts' AS table_name, DISTRICT, "YEAR", count(*) AS n_rows, count(DISTINCT LOADED_AT) AS n_versions, count(DISTINCT ("PRIMARY_KEY", "LEAID", "STATE", "DISTRICT", "YEAR", "A_A_A", "PK_A_A", "KG_A_A", "G01_A_A", "G02_A_A", "G03_A_A", "G04_A_A", "G05_A_A", "G06_A_A", "G07_A_A", "G08_A_A", "G09_A_A", "G10_A_A", "G11_A_A", "G12_A_A", "G01_G08_A_A", "G09_G12_A_A", "SOURCE_FILE", "LOADED_AT")) AS n_distinct FROM enroll_districts WHERE DISTRICT IS NOT NULL AND "YEAR" IS NOT NULL GROUP BY DISTRICT, "YEAR" HAVING count(*) > 1
UNION ALL SELECT 'finance_districts' AS table_name, DISTRICT, "YEAR", count(*) AS n_rows, count(DISTINCT LOADED_AT) AS n_versions, count(DISTINCT ("PRIMARY_KEY", "LEAID", "STATE", "DISTRICT", "YEAR", "ENROLL", "TOTALREV", "TFEDREV", "TSTREV", "TLOCREV", "TOTALEXP", "TCURINST", "TCURSSVC", "TCURONON", "TCAPOUT", "SOURCE_FILE", "LOADED_AT")) AS n_distinct FROM finance_districts WHERE DISTRICT IS NOT NULL AND "YEAR" IS NOT NULL GROUP BY DISTRICT, "YEAR" HAVING count(*) > 1
