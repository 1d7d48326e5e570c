-- The owner of every customer row without an ID, by identifiers that exactly one subject has.
WITH landed AS (${ingest_landing_files}),
carriers AS (
  SELECT ID, EMAIL, TCNUMBER, TELNR FROM person_records WHERE ID IS NOT NULL
  UNION ALL SELECT ID, EMAIL, TCNUMBER, TELNR FROM landed WHERE ID IS NOT NULL
),
facts AS (
  SELECT ID, 'email' AS kind, lower(trim(EMAIL)) AS value FROM carriers
  UNION ALL SELECT ID, 'national_id', regexp_replace(TCNUMBER, '[^0-9]', '', 'g') FROM carriers
  UNION ALL SELECT ID, 'phone', regexp_replace(regexp_replace(TELNR, '[^0-9]', '', 'g'), '^90', '0') FROM carriers
),
owners AS (SELECT kind, value, min(ID) AS owner FROM facts WHERE value <> '' GROUP BY kind, value HAVING count(DISTINCT ID) = 1),
orphans AS (SELECT *, lower(trim(EMAIL)) AS e, regexp_replace(TCNUMBER, '[^0-9]', '', 'g') AS n,
  regexp_replace(regexp_replace(TELNR, '[^0-9]', '', 'g'), '^90', '0') AS t FROM person_records WHERE ID IS NULL)
SELECT CASE WHEN len(list_distinct([a.owner, b.owner, c.owner])) = 1 THEN coalesce(a.owner, b.owner, c.owner) END AS owner_id,
  list_filter([a.kind, b.kind, c.kind], lambda x: x IS NOT NULL) AS evidence,
  NAME_, EMAIL, TCNUMBER, TELNR, SEGMENT, BALANCE, CITY, BIRTH_DATE, REMARKS, UPDATED_AT, source_file
FROM orphans
LEFT JOIN owners a ON a.kind = 'email' AND a.value = e
LEFT JOIN owners b ON b.kind = 'national_id' AND b.value = n
LEFT JOIN owners c ON c.kind = 'phone' AND c.value = t
