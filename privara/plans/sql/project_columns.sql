-- ID, email and pseudonym of the stored pseudonymized customer table.
SELECT ID, EMAIL, sha256(EMAIL) AS customer_pseudo_id FROM person_records
