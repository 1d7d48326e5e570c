-- The first five pseudonymized rows by ID, then pseudonym, NULLs last.
SELECT ID, sha256(EMAIL) AS customer_pseudo_id
FROM person_records
ORDER BY ID ASC NULLS LAST, customer_pseudo_id ASC NULLS LAST
LIMIT 5
