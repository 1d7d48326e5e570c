-- Activity rows with their subject's key length after decoding 44-byte text keys.
SELECT e.event_id, e.ID, e.event_type,
  CAST(CASE WHEN octet_length(k.encryption_key) = 44
             AND TRY(from_base64(replace(replace(TRY(decode(k.encryption_key)), '-', '+'), '_', '/'))) IS NOT NULL
            THEN octet_length(from_base64(replace(replace(decode(k.encryption_key), '-', '+'), '_', '/')))
            ELSE octet_length(k.encryption_key) END AS INTEGER) AS key_bytes
FROM account_events e JOIN key_store k ON e.ID = k.ID
