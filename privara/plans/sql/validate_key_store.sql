-- Key-store issues per ID: invalid length, legacy text key, duplicate, orphan, missing.
WITH k AS (
  SELECT ID, count(*) AS n_keys, CAST(min(octet_length(encryption_key)) AS INTEGER) AS key_bytes,
    bool_or(NOT (CASE WHEN octet_length(k.encryption_key) = 32 THEN TRUE WHEN octet_length(k.encryption_key) = 44 AND octet_length(TRY(from_base64(replace(replace(TRY(decode(k.encryption_key)), '-', '+'), '_', '/')))) = 32 THEN TRUE ELSE FALSE END)) AS any_invalid,
    bool_or(octet_length(k.encryption_key) = 44 AND (CASE WHEN octet_length(k.encryption_key) = 32 THEN TRUE WHEN octet_length(k.encryption_key) = 44 AND octet_length(TRY(from_base64(replace(replace(TRY(decode(k.encryption_key)), '-', '+'), '_', '/')))) = 32 THEN TRUE ELSE FALSE END)) AS any_legacy
  FROM key_store k GROUP BY ID
), s AS (SELECT DISTINCT ID FROM person_records WHERE ID IS NOT NULL)
SELECT ID, 'invalid_length' AS issue, key_bytes FROM k WHERE any_invalid
UNION ALL SELECT ID, 'legacy_text', key_bytes FROM k WHERE any_legacy
UNION ALL SELECT ID, 'duplicate_id', key_bytes FROM k WHERE n_keys > 1
UNION ALL SELECT ID, 'orphan_key', key_bytes FROM k WHERE ID NOT IN (SELECT ID FROM s)
UNION ALL SELECT ID, 'missing_key', CAST(NULL AS INTEGER) FROM s WHERE ID NOT IN (SELECT ID FROM k)
