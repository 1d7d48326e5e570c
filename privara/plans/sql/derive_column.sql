-- Customers with a usable key, values unchanged, plus the pseudonym of the email.
SELECT p.*, sha256(p.EMAIL) AS customer_pseudo_id
FROM person_records p JOIN key_store k ON p.ID = k.ID
WHERE (CASE WHEN octet_length(k.encryption_key) = 32 THEN TRUE WHEN octet_length(k.encryption_key) = 44 AND octet_length(TRY(from_base64(replace(replace(TRY(decode(k.encryption_key)), '-', '+'), '_', '/')))) = 32 THEN TRUE ELSE FALSE END)
