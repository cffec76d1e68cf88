-- Latest loaded row of every enrolment PRIMARY_KEY.
WITH le AS (SELECT DISTINCT * FROM enroll_districts QUALIFY rank() OVER (PARTITION BY PRIMARY_KEY ORDER BY LOADED_AT DESC) = 1)
SELECT * FROM le
