-- First 20 enrolment rows by PRIMARY_KEY, then LOADED_AT.
SELECT * FROM enroll_districts ORDER BY PRIMARY_KEY, LOADED_AT LIMIT 20
