-- Latest loaded row of every finance PRIMARY_KEY.
WITH lf AS (SELECT DISTINCT * FROM finance_districts QUALIFY rank() OVER (PARTITION BY PRIMARY_KEY ORDER BY LOADED_AT DESC) = 1)
SELECT * FROM lf
