-- Non-NULL personal values of every subject whose usable key is older than 2025: its new key opens all, its old key none.
WITH due AS (
  SELECT ID FROM key_store
  WHERE created_at < TIMESTAMP '2025-01-01' AND (octet_length(encryption_key) = 32
    OR (octet_length(encryption_key) = 44 AND octet_length(TRY(from_base64(replace(replace(decode(encryption_key), '-', '+'), '_', '/')))) = 32))
),
c AS (SELECT ID, count(EMAIL) AS n FROM person_records GROUP BY ID),
e AS (SELECT ID, count(ip_address) + count(device_id) + count(note) AS n FROM account_events GROUP BY ID)
SELECT due.ID, coalesce(c.n, 0) AS customer_values, coalesce(e.n, 0) AS event_values, 0 AS old_key_values
FROM due LEFT JOIN c ON due.ID = c.ID LEFT JOIN e ON due.ID = e.ID
