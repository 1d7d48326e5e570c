-- After protection and decryption: every non-quarantined event with its clear personal columns.
SELECT e.event_id, e.ID, e.ip_address, e.device_id, e.note
FROM account_events e LEFT JOIN key_store k ON e.ID = k.ID
WHERE e.ID IS NOT NULL AND (k.ID IS NULL OR (CASE WHEN octet_length(k.encryption_key) = 32 THEN TRUE WHEN octet_length(k.encryption_key) = 44 AND octet_length(TRY(from_base64(replace(replace(TRY(decode(k.encryption_key)), '-', '+'), '_', '/')))) = 32 THEN TRUE ELSE FALSE END))
