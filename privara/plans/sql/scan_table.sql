-- The stored pseudonymized customer table, read back by name.
SELECT *, sha256(EMAIL) AS customer_pseudo_id FROM person_records
