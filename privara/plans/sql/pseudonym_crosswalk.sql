-- Pseudonyms each subject has carried, with first and last time seen.
SELECT ID, sha256(EMAIL) AS customer_pseudo_id, min(UPDATED_AT) AS first_seen, max(UPDATED_AT) AS last_seen, count(*) AS n_rows
FROM person_records WHERE ID IS NOT NULL AND EMAIL IS NOT NULL
GROUP BY ID, sha256(EMAIL)
