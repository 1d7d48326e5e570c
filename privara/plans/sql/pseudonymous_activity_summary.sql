-- Per pseudonymous subject and event type, over events counted once.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM account_events WHERE ID IS NOT NULL)
SELECT sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode(CAST(ID AS VARCHAR))))) AS subject_pseudo_id, event_type,
  count(*) AS n_events, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total_amount, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM e GROUP BY ID, event_type
