-- Customer rows protection refuses: NULL ID, or a stored key of unusable length.
SELECT p.*, 'null_id' AS reason FROM person_records p WHERE p.ID IS NULL
UNION ALL
SELECT p.*, 'invalid_key' AS reason
FROM person_records p JOIN key_store k ON p.ID = k.ID
WHERE NOT (CASE WHEN octet_length(k.encryption_key) = 32 THEN TRUE WHEN octet_length(k.encryption_key) = 44 AND octet_length(TRY(from_base64(replace(replace(TRY(decode(k.encryption_key)), '-', '+'), '_', '/')))) = 32 THEN TRUE ELSE FALSE END)
