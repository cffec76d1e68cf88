-- The enrolment table, unchanged.
SELECT * FROM enroll_districts
