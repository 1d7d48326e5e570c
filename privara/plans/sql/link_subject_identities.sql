-- Groups of customer IDs linked (transitively) by a shared email, national ID or phone;
-- identifier values carried by more than 100 distinct IDs link nothing.
WITH RECURSIVE facts AS (
  SELECT DISTINCT ID, kind, value FROM (
    SELECT ID, 'email' AS kind, lower(trim(EMAIL)) AS value FROM person_records WHERE ID IS NOT NULL
    UNION ALL
    SELECT ID, 'national_id', regexp_replace(TCNUMBER, '[^0-9]', '', 'g') FROM person_records WHERE ID IS NOT NULL
    UNION ALL
    SELECT ID, 'phone', CASE WHEN starts_with(d, '90') THEN '0' || substr(d, 3) ELSE d END
    FROM (SELECT ID, regexp_replace(TELNR, '[^0-9]', '', 'g') AS d FROM person_records WHERE ID IS NOT NULL)
  ) WHERE value IS NOT NULL AND value <> ''
), linking AS (
  SELECT kind, value FROM facts GROUP BY kind, value HAVING count(*) BETWEEN 2 AND 100
), edges AS (
  SELECT DISTINCT f1.ID AS a, f2.ID AS b
  FROM facts f1 JOIN linking USING (kind, value) JOIN facts f2 USING (kind, value)
), ids AS (
  SELECT DISTINCT ID FROM person_records WHERE ID IS NOT NULL
), reach(a, b) AS (
  SELECT ID, ID FROM ids
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a
)
SELECT a AS ID, min(b) AS group_id, count(DISTINCT b) AS group_size FROM reach GROUP BY a
