-- Filtered enrolment rows with missing counts filled by the truncated column mean.
WITH kept AS (SELECT * FROM enroll_districts WHERE "YEAR" >= 2010 AND A_A_A > 0),
means AS (SELECT CAST(trunc(avg("A_A_A")) AS INTEGER) AS "A_A_A", CAST(trunc(avg("KG_A_A")) AS INTEGER) AS "KG_A_A", CAST(trunc(avg("G01_A_A")) AS INTEGER) AS "G01_A_A", CAST(trunc(avg("G02_A_A")) AS INTEGER) AS "G02_A_A", CAST(trunc(avg("G03_A_A")) AS INTEGER) AS "G03_A_A", CAST(trunc(avg("G04_A_A")) AS INTEGER) AS "G04_A_A", CAST(trunc(avg("G05_A_A")) AS INTEGER) AS "G05_A_A", CAST(trunc(avg("G06_A_A")) AS INTEGER) AS "G06_A_A", CAST(trunc(avg("G07_A_A")) AS INTEGER) AS "G07_A_A", CAST(trunc(avg("G08_A_A")) AS INTEGER) AS "G08_A_A", CAST(trunc(avg("G09_A_A")) AS INTEGER) AS "G09_A_A", CAST(trunc(avg("G10_A_A")) AS INTEGER) AS "G10_A_A", CAST(trunc(avg("G11_A_A")) AS INTEGER) AS "G11_A_A", CAST(trunc(avg("G12_A_A")) AS INTEGER) AS "G12_A_A", CAST(trunc(avg("G01_G08_A_A")) AS INTEGER) AS "G01_G08_A_A", CAST(trunc(avg("G09_G12_A_A")) AS INTEGER) AS "G09_G12_A_A" FROM kept),
filled AS (SELECT k."PRIMARY_KEY", k."LEAID", k."STATE", k."DISTRICT", k."YEAR", coalesce(k."A_A_A", means."A_A_A") AS "A_A_A", k."PK_A_A", coalesce(k."KG_A_A", means."KG_A_A") AS "KG_A_A", coalesce(k."G01_A_A", means."G01_A_A") AS "G01_A_A", coalesce(k."G02_A_A", means."G02_A_A") AS "G02_A_A", coalesce(k."G03_A_A", means."G03_A_A") AS "G03_A_A", coalesce(k."G04_A_A", means."G04_A_A") AS "G04_A_A", coalesce(k."G05_A_A", means."G05_A_A") AS "G05_A_A", coalesce(k."G06_A_A", means."G06_A_A") AS "G06_A_A", coalesce(k."G07_A_A", means."G07_A_A") AS "G07_A_A", coalesce(k."G08_A_A", means."G08_A_A") AS "G08_A_A", coalesce(k."G09_A_A", means."G09_A_A") AS "G09_A_A", coalesce(k."G10_A_A", means."G10_A_A") AS "G10_A_A", coalesce(k."G11_A_A", means."G11_A_A") AS "G11_A_A", coalesce(k."G12_A_A", means."G12_A_A") AS "G12_A_A", coalesce(k."G01_G08_A_A", means."G01_G08_A_A") AS "G01_G08_A_A", coalesce(k."G09_G12_A_A", means."G09_G12_A_A") AS "G09_G12_A_A", k."SOURCE_FILE", k."LOADED_AT" FROM kept k, means)
SELECT "DISTRICT", "YEAR", "A_A_A", "KG_A_A", "G01_G08_A_A", "G01_A_A", "G02_A_A", "G03_A_A", "G04_A_A", "G05_A_A", "G06_A_A", "G07_A_A", "G08_A_A", "G09_A_A", "G10_A_A", "G11_A_A", "G12_A_A", "G09_G12_A_A" FROM filled
