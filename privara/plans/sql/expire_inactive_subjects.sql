-- Subjects last seen before 2025, the rows deleted with them, and whether a key was.
WITH seen AS (
  SELECT ID, UPDATED_AT AS t, 1 AS r, 0 AS e FROM person_records
  UNION ALL SELECT ID, event_ts, 0, 1 FROM account_events
  UNION ALL SELECT ID, received_at, 0, 0 FROM subject_requests
)
SELECT ID, max(t) AS last_seen, CAST(sum(r) AS BIGINT) AS n_records, CAST(sum(e) AS BIGINT) AS n_events, ID IN (SELECT ID FROM key_store WHERE ID IS NOT NULL) AS had_key
FROM seen WHERE ID IS NOT NULL GROUP BY ID
HAVING sum(r) + sum(e) > 0 AND max(t) < TIMESTAMP '2025-01-01'
