-- Pseudonyms held by two or more distinct subjects.
SELECT sha256(EMAIL) AS customer_pseudo_id, count(DISTINCT ID) AS n_subjects, count(*) AS n_rows, min(ID) AS min_id
FROM person_records WHERE ID IS NOT NULL AND EMAIL IS NOT NULL
GROUP BY sha256(EMAIL) HAVING count(DISTINCT ID) >= 2
