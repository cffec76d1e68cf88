-- Rows and columns of each raw table.
SELECT 'enroll_districts' AS table_name, count(*) AS n_rows, 24 AS n_columns FROM enroll_districts
UNION ALL SELECT 'finance_districts', count(*), 17 FROM finance_districts
UNION ALL SELECT 'landing_lines', count(*), 4 FROM landing_lines
