-- Grade counts and totals, with a single gap of a group set to what makes the grades add up.
WITH known AS (SELECT PRIMARY_KEY, LOADED_AT, CASE WHEN G01_A_A >= 0 THEN CAST(G01_A_A AS BIGINT) END AS G01_A_A, CASE WHEN G02_A_A >= 0 THEN CAST(G02_A_A AS BIGINT) END AS G02_A_A, CASE WHEN G03_A_A >= 0 THEN CAST(G03_A_A AS BIGINT) END AS G03_A_A, CASE WHEN G04_A_A >= 0 THEN CAST(G04_A_A AS BIGINT) END AS G04_A_A, CASE WHEN G05_A_A >= 0 THEN CAST(G05_A_A AS BIGINT) END AS G05_A_A, CASE WHEN G06_A_A >= 0 THEN CAST(G06_A_A AS BIGINT) END AS G06_A_A, CASE WHEN G07_A_A >= 0 THEN CAST(G07_A_A AS BIGINT) END AS G07_A_A, CASE WHEN G08_A_A >= 0 THEN CAST(G08_A_A AS BIGINT) END AS G08_A_A, CASE WHEN G01_G08_A_A >= 0 THEN CAST(G01_G08_A_A AS BIGINT) END AS G01_G08_A_A, CASE WHEN G09_A_A >= 0 THEN CAST(G09_A_A AS BIGINT) END AS G09_A_A, CASE WHEN G10_A_A >= 0 THEN CAST(G10_A_A AS BIGINT) END AS G10_A_A, CASE WHEN G11_A_A >= 0 THEN CAST(G11_A_A AS BIGINT) END AS G11_A_A, CASE WHEN G12_A_A >= 0 THEN CAST(G12_A_A AS BIGINT) END AS G12_A_A, CASE WHEN G09_G12_A_A >= 0 THEN CAST(G09_G12_A_A AS BIGINT) END AS G09_G12_A_A FROM enroll_districts),
gaps AS (SELECT *, (G01_A_A IS NULL)::INT + (G02_A_A IS NULL)::INT + (G03_A_A IS NULL)::INT + (G04_A_A IS NULL)::INT + (G05_A_A IS NULL)::INT + (G06_A_A IS NULL)::INT + (G07_A_A IS NULL)::INT + (G08_A_A IS NULL)::INT + (G01_G08_A_A IS NULL)::INT AS gaps0, coalesce(G01_A_A, 0) + coalesce(G02_A_A, 0) + coalesce(G03_A_A, 0) + coalesce(G04_A_A, 0) + coalesce(G05_A_A, 0) + coalesce(G06_A_A, 0) + coalesce(G07_A_A, 0) + coalesce(G08_A_A, 0) AS added0, (G09_A_A IS NULL)::INT + (G10_A_A IS NULL)::INT + (G11_A_A IS NULL)::INT + (G12_A_A IS NULL)::INT + (G09_G12_A_A IS NULL)::INT AS gaps1, coalesce(G09_A_A, 0) + coalesce(G10_A_A, 0) + coalesce(G11_A_A, 0) + coalesce(G12_A_A, 0) AS added1 FROM known),
repaired AS (SELECT PRIMARY_KEY, LOADED_AT, coalesce(G01_A_A, CASE WHEN gaps0 = 1 AND G01_G08_A_A >= added0 THEN G01_G08_A_A - added0 END) AS G01_A_A, coalesce(G02_A_A, CASE WHEN gaps0 = 1 AND G01_G08_A_A >= added0 THEN G01_G08_A_A - added0 END) AS G02_A_A, coalesce(G03_A_A, CASE WHEN gaps0 = 1 AND G01_G08_A_A >= added0 THEN G01_G08_A_A - added0 END) AS G03_A_A, coalesce(G04_A_A, CASE WHEN gaps0 = 1 AND G01_G08_A_A >= added0 THEN G01_G08_A_A - added0 END) AS G04_A_A, coalesce(G05_A_A, CASE WHEN gaps0 = 1 AND G01_G08_A_A >= added0 THEN G01_G08_A_A - added0 END) AS G05_A_A, coalesce(G06_A_A, CASE WHEN gaps0 = 1 AND G01_G08_A_A >= added0 THEN G01_G08_A_A - added0 END) AS G06_A_A, coalesce(G07_A_A, CASE WHEN gaps0 = 1 AND G01_G08_A_A >= added0 THEN G01_G08_A_A - added0 END) AS G07_A_A, coalesce(G08_A_A, CASE WHEN gaps0 = 1 AND G01_G08_A_A >= added0 THEN G01_G08_A_A - added0 END) AS G08_A_A, coalesce(G01_G08_A_A, CASE WHEN gaps0 = 1 AND added0 <= 2147483647 THEN added0 END) AS G01_G08_A_A, coalesce(G09_A_A, CASE WHEN gaps1 = 1 AND G09_G12_A_A >= added1 THEN G09_G12_A_A - added1 END) AS G09_A_A, coalesce(G10_A_A, CASE WHEN gaps1 = 1 AND G09_G12_A_A >= added1 THEN G09_G12_A_A - added1 END) AS G10_A_A, coalesce(G11_A_A, CASE WHEN gaps1 = 1 AND G09_G12_A_A >= added1 THEN G09_G12_A_A - added1 END) AS G11_A_A, coalesce(G12_A_A, CASE WHEN gaps1 = 1 AND G09_G12_A_A >= added1 THEN G09_G12_A_A - added1 END) AS G12_A_A, coalesce(G09_G12_A_A, CASE WHEN gaps1 = 1 AND added1 <= 2147483647 THEN added1 END) AS G09_G12_A_A, gaps0, gaps1 FROM gaps)
SELECT PRIMARY_KEY, LOADED_AT, G01_A_A, G02_A_A, G03_A_A, G04_A_A, G05_A_A, G06_A_A, G07_A_A, G08_A_A, G01_G08_A_A, G09_A_A, G10_A_A, G11_A_A, G12_A_A, G09_G12_A_A, (gaps0 = 1 AND G01_A_A IS NOT NULL AND G02_A_A IS NOT NULL AND G03_A_A IS NOT NULL AND G04_A_A IS NOT NULL AND G05_A_A IS NOT NULL AND G06_A_A IS NOT NULL AND G07_A_A IS NOT NULL AND G08_A_A IS NOT NULL AND G01_G08_A_A IS NOT NULL)::INT + (gaps1 = 1 AND G09_A_A IS NOT NULL AND G10_A_A IS NOT NULL AND G11_A_A IS NOT NULL AND G12_A_A IS NOT NULL AND G09_G12_A_A IS NOT NULL)::INT AS n_repaired FROM repaired
