-- Enrolment rows from 2010 with pupils, 19 workflow columns.
SELECT "DISTRICT", "YEAR", "A_A_A", "KG_A_A", "G01_G08_A_A", "G01_A_A", "G02_A_A", "G03_A_A", "G04_A_A", "G05_A_A", "G06_A_A", "G07_A_A", "G08_A_A", "G09_A_A", "G10_A_A", "G11_A_A", "G12_A_A", "G09_G12_A_A", "PK_A_A" FROM enroll_districts WHERE "YEAR" >= 2010 AND A_A_A > 0
