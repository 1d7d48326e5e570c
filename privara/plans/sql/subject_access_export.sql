-- Per access request: protected customer rows and events of the subject, and its distinct emails.
WITH req AS (
  SELECT request_id, ID FROM subject_requests WHERE request_type = 'access' AND ID IS NOT NULL
), kept AS (
  SELECT p.ID, p.EMAIL FROM person_records p LEFT JOIN key_store k ON p.ID = k.ID
  WHERE p.ID IS NOT NULL AND (k.ID IS NULL OR (CASE WHEN octet_length(k.encryption_key) = 32 THEN TRUE WHEN octet_length(k.encryption_key) = 44 AND octet_length(TRY(from_base64(replace(replace(TRY(decode(k.encryption_key)), '-', '+'), '_', '/')))) = 32 THEN TRUE ELSE FALSE END))
), kept_events AS (
  SELECT e.ID FROM account_events e LEFT JOIN key_store k ON e.ID = k.ID
  WHERE e.ID IS NOT NULL AND (k.ID IS NULL OR (CASE WHEN octet_length(k.encryption_key) = 32 THEN TRUE WHEN octet_length(k.encryption_key) = 44 AND octet_length(TRY(from_base64(replace(replace(TRY(decode(k.encryption_key)), '-', '+'), '_', '/')))) = 32 THEN TRUE ELSE FALSE END))
)
SELECT r.request_id, r.ID,
  (SELECT count(*) FROM kept WHERE kept.ID = r.ID) AS n_records,
  (SELECT count(*) FROM kept_events WHERE kept_events.ID = r.ID) AS n_events,
  coalesce((SELECT list_sort(list(DISTINCT EMAIL)) FROM kept WHERE kept.ID = r.ID AND EMAIL IS NOT NULL), []) AS emails
FROM req r
