-- After protection and decryption: every non-quarantined row with its clear email and pseudonym.
SELECT p.ID, p.EMAIL AS email, sha256(p.EMAIL) AS customer_pseudo_id
FROM person_records p LEFT JOIN key_store k ON p.ID = k.ID
WHERE p.ID IS NOT NULL AND (k.ID IS NULL OR (CASE WHEN octet_length(k.encryption_key) = 32 THEN TRUE WHEN octet_length(k.encryption_key) = 44 AND octet_length(TRY(from_base64(replace(replace(TRY(decode(k.encryption_key)), '-', '+'), '_', '/')))) = 32 THEN TRUE ELSE FALSE END))
