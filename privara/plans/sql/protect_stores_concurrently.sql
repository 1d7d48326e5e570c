-- One key per subject, and how many of its personal values that key opens: all, unless the stored key is unusable.
WITH ids AS (
  SELECT ID FROM key_store
  UNION SELECT ID FROM person_records WHERE ID IS NOT NULL
  UNION SELECT ID FROM account_events WHERE ID IS NOT NULL
), bad AS (
  SELECT ID FROM key_store k
  WHERE NOT (CASE WHEN octet_length(k.encryption_key) = 32 THEN TRUE WHEN octet_length(k.encryption_key) = 44 AND octet_length(TRY(from_base64(replace(replace(TRY(decode(k.encryption_key)), '-', '+'), '_', '/')))) = 32 THEN TRUE ELSE FALSE END)
), c AS (SELECT ID, count(EMAIL) AS n FROM person_records GROUP BY ID),
e AS (SELECT ID, count(ip_address) + count(device_id) + count(note) AS n FROM account_events GROUP BY ID)
SELECT i.ID, CAST(1 AS BIGINT) AS n_keys,
  CASE WHEN b.ID IS NULL THEN coalesce(c.n, 0) ELSE 0 END AS customer_values,
  CASE WHEN b.ID IS NULL THEN coalesce(e.n, 0) ELSE 0 END AS event_values
FROM ids i LEFT JOIN bad b ON i.ID = b.ID LEFT JOIN c ON i.ID = c.ID LEFT JOIN e ON i.ID = e.ID
