-- Distinct district names, whether they are only digits, and the masked value.
SELECT district_in, coalesce(regexp_full_match(district_in, '\p{Nd}+'), false) AS is_digits,
       CASE WHEN coalesce(regexp_full_match(district_in, '\p{Nd}+'), false) THEN NULL ELSE district_in END AS district_out
FROM (SELECT DISTINCT DISTRICT AS district_in FROM enroll_districts)
