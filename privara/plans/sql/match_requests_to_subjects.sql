WITH phones AS (
  SELECT ID, 'phone' AS kind, regexp_replace(regexp_replace(TELNR, '[^0-9]', '', 'g'), '^90', '0') AS value FROM person_records
), owned AS (
  SELECT DISTINCT ID, kind, value
  FROM (SELECT ID, 'email' AS kind, lower(trim(EMAIL)) AS value FROM person_records UNION ALL SELECT * FROM phones)
  WHERE ID IS NOT NULL AND value <> ''
), asked AS (
  SELECT request_id, ID, CASE WHEN contact LIKE '%@%' THEN 'email' WHEN contact IS NOT NULL THEN 'phone' END AS kind,
         CASE WHEN contact LIKE '%@%' THEN lower(trim(contact))
              ELSE regexp_replace(regexp_replace(contact, '[^0-9]', '', 'g'), '^90', '0') END AS value
  FROM subject_requests
), owners AS (SELECT kind, value, count(*) AS n, min(ID) AS first, list(ID) AS ids FROM owned GROUP BY ALL)
SELECT request_id, a.ID, a.kind AS contact_kind, coalesce(n, 0) AS n_owners, CASE WHEN n = 1 THEN first END AS matched_id,
       CASE WHEN a.ID IS NOT NULL AND a.kind IS NOT NULL THEN coalesce(list_contains(ids, a.ID), false) END AS verified
FROM asked a LEFT JOIN owners o ON a.kind = o.kind AND a.value = o.value
