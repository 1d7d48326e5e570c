-- Every customer row plus the SHA-256 hex of its email.
SELECT *, sha256(EMAIL) AS customer_pseudo_id FROM person_records
