WITH notes AS (SELECT DISTINCT event_id, ID, note FROM account_events WHERE ID IS NOT NULL AND note IS NOT NULL),
quoted AS (
  SELECT DISTINCT event_id, ID, lower(regexp_replace(a, '\.+$', '')) AS address
  FROM (SELECT event_id, ID, unnest(regexp_extract_all(note, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+')) AS a FROM notes)
), owned AS (SELECT lower(trim(EMAIL)) AS address, list(DISTINCT ID) AS ids FROM person_records WHERE ID IS NOT NULL GROUP BY ALL)
SELECT event_id, address, ID, len(ids) AS n_owners FROM quoted JOIN owned USING (address) WHERE NOT list_contains(ids, ID)
