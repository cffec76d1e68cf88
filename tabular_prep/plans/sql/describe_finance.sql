-- count, mean, sample stddev, min and max per finance column.
SELECT 'PRIMARY_KEY' AS column_name, count("PRIMARY_KEY") AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min("PRIMARY_KEY") AS min_text, max("PRIMARY_KEY") AS max_text FROM finance_districts
UNION ALL SELECT 'LEAID', count("LEAID"), avg(CAST("LEAID" AS DOUBLE)), stddev_samp(CAST("LEAID" AS DOUBLE)), min(CAST("LEAID" AS DOUBLE)), max(CAST("LEAID" AS DOUBLE)), NULL, NULL FROM finance_districts
UNION ALL SELECT 'STATE' AS column_name, count("STATE") AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min("STATE") AS min_text, max("STATE") AS max_text FROM finance_districts
UNION ALL SELECT 'DISTRICT' AS column_name, count("DISTRICT") AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min("DISTRICT") AS min_text, max("DISTRICT") AS max_text FROM finance_districts
UNION ALL SELECT 'YEAR', count("YEAR"), avg(CAST("YEAR" AS DOUBLE)), stddev_samp(CAST("YEAR" AS DOUBLE)), min(CAST("YEAR" AS DOUBLE)), max(CAST("YEAR" AS DOUBLE)), NULL, NULL FROM finance_districts
UNION ALL SELECT 'ENROLL', count("ENROLL"), avg(CAST("ENROLL" AS DOUBLE)), stddev_samp(CAST("ENROLL" AS DOUBLE)), min(CAST("ENROLL" AS DOUBLE)), max(CAST("ENROLL" AS DOUBLE)), NULL, NULL FROM finance_districts
UNION ALL SELECT 'TOTALREV', count("TOTALREV"), avg(CAST("TOTALREV" AS DOUBLE)), stddev_samp(CAST("TOTALREV" AS DOUBLE)), min(CAST("TOTALREV" AS DOUBLE)), max(CAST("TOTALREV" AS DOUBLE)), NULL, NULL FROM finance_districts
UNION ALL SELECT 'TFEDREV', count("TFEDREV"), avg(CAST("TFEDREV" AS DOUBLE)), stddev_samp(CAST("TFEDREV" AS DOUBLE)), min(CAST("TFEDREV" AS DOUBLE)), max(CAST("TFEDREV" AS DOUBLE)), NULL, NULL FROM finance_districts
UNION ALL SELECT 'TSTREV', count("TSTREV"), avg(CAST("TSTREV" AS DOUBLE)), stddev_samp(CAST("TSTREV" AS DOUBLE)), min(CAST("TSTREV" AS DOUBLE)), max(CAST("TSTREV" AS DOUBLE)), NULL, NULL FROM finance_districts
UNION ALL SELECT 'TLOCREV', count("TLOCREV"), avg(CAST("TLOCREV" AS DOUBLE)), stddev_samp(CAST("TLOCREV" AS DOUBLE)), min(CAST("TLOCREV" AS DOUBLE)), max(CAST("TLOCREV" AS DOUBLE)), NULL, NULL FROM finance_districts
UNION ALL SELECT 'TOTALEXP', count("TOTALEXP"), avg(CAST("TOTALEXP" AS DOUBLE)), stddev_samp(CAST("TOTALEXP" AS DOUBLE)), min(CAST("TOTALEXP" AS DOUBLE)), max(CAST("TOTALEXP" AS DOUBLE)), NULL, NULL FROM finance_districts
UNION ALL SELECT 'TCURINST', count("TCURINST"), avg(CAST("TCURINST" AS DOUBLE)), stddev_samp(CAST("TCURINST" AS DOUBLE)), min(CAST("TCURINST" AS DOUBLE)), max(CAST("TCURINST" AS DOUBLE)), NULL, NULL FROM finance_districts
UNION ALL SELECT 'TCURSSVC', count("TCURSSVC"), avg(CAST("TCURSSVC" AS DOUBLE)), stddev_samp(CAST("TCURSSVC" AS DOUBLE)), min(CAST("TCURSSVC" AS DOUBLE)), max(CAST("TCURSSVC" AS DOUBLE)), NULL, NULL FROM finance_districts
UNION ALL SELECT 'TCURONON', count("TCURONON"), avg(CAST("TCURONON" AS DOUBLE)), stddev_samp(CAST("TCURONON" AS DOUBLE)), min(CAST("TCURONON" AS DOUBLE)), max(CAST("TCURONON" AS DOUBLE)), NULL, NULL FROM finance_districts
UNION ALL SELECT 'TCAPOUT', count("TCAPOUT"), avg(CAST("TCAPOUT" AS DOUBLE)), stddev_samp(CAST("TCAPOUT" AS DOUBLE)), min(CAST("TCAPOUT" AS DOUBLE)), max(CAST("TCAPOUT" AS DOUBLE)), NULL, NULL FROM finance_districts
UNION ALL SELECT 'SOURCE_FILE' AS column_name, count("SOURCE_FILE") AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min("SOURCE_FILE") AS min_text, max("SOURCE_FILE") AS max_text FROM finance_districts
