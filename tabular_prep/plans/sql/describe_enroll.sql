-- count, mean, sample stddev, min and max per enrolment column.
SELECT 'PRIMARY_KEY' AS column_name, count("PRIMARY_KEY") AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min("PRIMARY_KEY") AS min_text, max("PRIMARY_KEY") AS max_text FROM enroll_districts
UNION ALL SELECT 'LEAID', count("LEAID"), avg(CAST("LEAID" AS DOUBLE)), stddev_samp(CAST("LEAID" AS DOUBLE)), min(CAST("LEAID" AS DOUBLE)), max(CAST("LEAID" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'STATE' AS column_name, count("STATE") AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min("STATE") AS min_text, max("STATE") AS max_text FROM enroll_districts
UNION ALL SELECT 'DISTRICT' AS column_name, count("DISTRICT") AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min("DISTRICT") AS min_text, max("DISTRICT") AS max_text FROM enroll_districts
UNION ALL SELECT 'YEAR', count("YEAR"), avg(CAST("YEAR" AS DOUBLE)), stddev_samp(CAST("YEAR" AS DOUBLE)), min(CAST("YEAR" AS DOUBLE)), max(CAST("YEAR" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'A_A_A', count("A_A_A"), avg(CAST("A_A_A" AS DOUBLE)), stddev_samp(CAST("A_A_A" AS DOUBLE)), min(CAST("A_A_A" AS DOUBLE)), max(CAST("A_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'PK_A_A', count("PK_A_A"), avg(CAST("PK_A_A" AS DOUBLE)), stddev_samp(CAST("PK_A_A" AS DOUBLE)), min(CAST("PK_A_A" AS DOUBLE)), max(CAST("PK_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'KG_A_A', count("KG_A_A"), avg(CAST("KG_A_A" AS DOUBLE)), stddev_samp(CAST("KG_A_A" AS DOUBLE)), min(CAST("KG_A_A" AS DOUBLE)), max(CAST("KG_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G01_A_A', count("G01_A_A"), avg(CAST("G01_A_A" AS DOUBLE)), stddev_samp(CAST("G01_A_A" AS DOUBLE)), min(CAST("G01_A_A" AS DOUBLE)), max(CAST("G01_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G02_A_A', count("G02_A_A"), avg(CAST("G02_A_A" AS DOUBLE)), stddev_samp(CAST("G02_A_A" AS DOUBLE)), min(CAST("G02_A_A" AS DOUBLE)), max(CAST("G02_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G03_A_A', count("G03_A_A"), avg(CAST("G03_A_A" AS DOUBLE)), stddev_samp(CAST("G03_A_A" AS DOUBLE)), min(CAST("G03_A_A" AS DOUBLE)), max(CAST("G03_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G04_A_A', count("G04_A_A"), avg(CAST("G04_A_A" AS DOUBLE)), stddev_samp(CAST("G04_A_A" AS DOUBLE)), min(CAST("G04_A_A" AS DOUBLE)), max(CAST("G04_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G05_A_A', count("G05_A_A"), avg(CAST("G05_A_A" AS DOUBLE)), stddev_samp(CAST("G05_A_A" AS DOUBLE)), min(CAST("G05_A_A" AS DOUBLE)), max(CAST("G05_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G06_A_A', count("G06_A_A"), avg(CAST("G06_A_A" AS DOUBLE)), stddev_samp(CAST("G06_A_A" AS DOUBLE)), min(CAST("G06_A_A" AS DOUBLE)), max(CAST("G06_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G07_A_A', count("G07_A_A"), avg(CAST("G07_A_A" AS DOUBLE)), stddev_samp(CAST("G07_A_A" AS DOUBLE)), min(CAST("G07_A_A" AS DOUBLE)), max(CAST("G07_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G08_A_A', count("G08_A_A"), avg(CAST("G08_A_A" AS DOUBLE)), stddev_samp(CAST("G08_A_A" AS DOUBLE)), min(CAST("G08_A_A" AS DOUBLE)), max(CAST("G08_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G09_A_A', count("G09_A_A"), avg(CAST("G09_A_A" AS DOUBLE)), stddev_samp(CAST("G09_A_A" AS DOUBLE)), min(CAST("G09_A_A" AS DOUBLE)), max(CAST("G09_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G10_A_A', count("G10_A_A"), avg(CAST("G10_A_A" AS DOUBLE)), stddev_samp(CAST("G10_A_A" AS DOUBLE)), min(CAST("G10_A_A" AS DOUBLE)), max(CAST("G10_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G11_A_A', count("G11_A_A"), avg(CAST("G11_A_A" AS DOUBLE)), stddev_samp(CAST("G11_A_A" AS DOUBLE)), min(CAST("G11_A_A" AS DOUBLE)), max(CAST("G11_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G12_A_A', count("G12_A_A"), avg(CAST("G12_A_A" AS DOUBLE)), stddev_samp(CAST("G12_A_A" AS DOUBLE)), min(CAST("G12_A_A" AS DOUBLE)), max(CAST("G12_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G01_G08_A_A', count("G01_G08_A_A"), avg(CAST("G01_G08_A_A" AS DOUBLE)), stddev_samp(CAST("G01_G08_A_A" AS DOUBLE)), min(CAST("G01_G08_A_A" AS DOUBLE)), max(CAST("G01_G08_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'G09_G12_A_A', count("G09_G12_A_A"), avg(CAST("G09_G12_A_A" AS DOUBLE)), stddev_samp(CAST("G09_G12_A_A" AS DOUBLE)), min(CAST("G09_G12_A_A" AS DOUBLE)), max(CAST("G09_G12_A_A" AS DOUBLE)), NULL, NULL FROM enroll_districts
UNION ALL SELECT 'SOURCE_FILE' AS column_name, count("SOURCE_FILE") AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min("SOURCE_FILE") AS min_text, max("SOURCE_FILE") AS max_text FROM enroll_districts
