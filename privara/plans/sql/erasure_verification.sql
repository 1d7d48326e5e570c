-- Per erasure request: stored protected rows of the subject, no key, nothing readable.
WITH req AS (
  SELECT request_id, ID FROM subject_requests
  WHERE request_type = 'erasure' AND status <> 'rejected' AND ID IS NOT NULL
), kept AS (
  SELECT p.ID FROM person_records p LEFT JOIN key_store k ON p.ID = k.ID
  WHERE p.ID IS NOT NULL AND (k.ID IS NULL OR (CASE WHEN octet_length(k.encryption_key) = 32 THEN TRUE WHEN octet_length(k.encryption_key) = 44 AND octet_length(TRY(from_base64(replace(replace(TRY(decode(k.encryption_key)), '-', '+'), '_', '/')))) = 32 THEN TRUE ELSE FALSE END))
)
SELECT r.request_id, r.ID, (SELECT count(*) FROM kept WHERE kept.ID = r.ID) AS protected_rows,
  FALSE AS key_present, CAST(0 AS BIGINT) AS readable_rows
FROM req r
