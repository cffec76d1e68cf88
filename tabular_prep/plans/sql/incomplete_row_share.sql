-- Share of rows that dropping incomplete rows would lose.
SELECT 'enroll_districts' AS table_name, count(*) AS n_rows, count_if("PRIMARY_KEY" IS NOT NULL AND "LEAID" IS NOT NULL AND "STATE" IS NOT NULL AND "DISTRICT" IS NOT NULL AND "YEAR" IS NOT NULL AND "A_A_A" IS NOT NULL AND "PK_A_A" IS NOT NULL AND "KG_A_A" IS NOT NULL AND "G01_A_A" IS NOT NULL AND "G02_A_A" IS NOT NULL AND "G03_A_A" IS NOT NULL AND "G04_A_A" IS NOT NULL AND "G05_A_A" IS NOT NULL AND "G06_A_A" IS NOT NULL AND "G07_A_A" IS NOT NULL AND "G08_A_A" IS NOT NULL AND "G09_A_A" IS NOT NULL AND "G10_A_A" IS NOT NULL AND "G11_A_A" IS NOT NULL AND "G12_A_A" IS NOT NULL AND "G01_G08_A_A" IS NOT NULL AND "G09_G12_A_A" IS NOT NULL AND "SOURCE_FILE" IS NOT NULL AND "LOADED_AT" IS NOT NULL) AS n_complete,
       1 - count_if("PRIMARY_KEY" IS NOT NULL AND "LEAID" IS NOT NULL AND "STATE" IS NOT NULL AND "DISTRICT" IS NOT NULL AND "YEAR" IS NOT NULL AND "A_A_A" IS NOT NULL AND "PK_A_A" IS NOT NULL AND "KG_A_A" IS NOT NULL AND "G01_A_A" IS NOT NULL AND "G02_A_A" IS NOT NULL AND "G03_A_A" IS NOT NULL AND "G04_A_A" IS NOT NULL AND "G05_A_A" IS NOT NULL AND "G06_A_A" IS NOT NULL AND "G07_A_A" IS NOT NULL AND "G08_A_A" IS NOT NULL AND "G09_A_A" IS NOT NULL AND "G10_A_A" IS NOT NULL AND "G11_A_A" IS NOT NULL AND "G12_A_A" IS NOT NULL AND "G01_G08_A_A" IS NOT NULL AND "G09_G12_A_A" IS NOT NULL AND "SOURCE_FILE" IS NOT NULL AND "LOADED_AT" IS NOT NULL) / NULLIF(count(*), 0) AS share FROM enroll_districts
UNION ALL SELECT 'finance_districts', count(*), count_if("PRIMARY_KEY" IS NOT NULL AND "LEAID" IS NOT NULL AND "STATE" IS NOT NULL AND "DISTRICT" IS NOT NULL AND "YEAR" IS NOT NULL AND "ENROLL" IS NOT NULL AND "TOTALREV" IS NOT NULL AND "TFEDREV" IS NOT NULL AND "TSTREV" IS NOT NULL AND "TLOCREV" IS NOT NULL AND "TOTALEXP" IS NOT NULL AND "TCURINST" IS NOT NULL AND "TCURSSVC" IS NOT NULL AND "TCURONON" IS NOT NULL AND NOT isnan("TCURONON") AND "TCAPOUT" IS NOT NULL AND "SOURCE_FILE" IS NOT NULL AND "LOADED_AT" IS NOT NULL),
       1 - count_if("PRIMARY_KEY" IS NOT NULL AND "LEAID" IS NOT NULL AND "STATE" IS NOT NULL AND "DISTRICT" IS NOT NULL AND "YEAR" IS NOT NULL AND "ENROLL" IS NOT NULL AND "TOTALREV" IS NOT NULL AND "TFEDREV" IS NOT NULL AND "TSTREV" IS NOT NULL AND "TLOCREV" IS NOT NULL AND "TOTALEXP" IS NOT NULL AND "TCURINST" IS NOT NULL AND "TCURSSVC" IS NOT NULL AND "TCURONON" IS NOT NULL AND NOT isnan("TCURONON") AND "TCAPOUT" IS NOT NULL AND "SOURCE_FILE" IS NOT NULL AND "LOADED_AT" IS NOT NULL) / NULLIF(count(*), 0) FROM finance_districts
