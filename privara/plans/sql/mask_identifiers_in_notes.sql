-- Notes with the subject's own emails (any case) and phones (digit strings, also without the
-- leading 0) replaced by [email] / [phone], longest first, left to right; n_masked counts them.
WITH phones AS (
  SELECT ID, CASE WHEN starts_with(d, '90') THEN '0' || substr(d, 3) ELSE d END AS d
  FROM (SELECT ID, regexp_replace(TELNR, '[^0-9]', '', 'g') AS d FROM person_records WHERE ID IS NOT NULL)
), idents AS (
  SELECT DISTINCT ID, ident FROM (
    SELECT ID, trim(EMAIL) AS ident FROM person_records WHERE ID IS NOT NULL AND contains(trim(EMAIL), '@')
    UNION ALL SELECT ID, d FROM phones WHERE length(d) >= 7
    UNION ALL SELECT ID, substr(d, 2) FROM phones WHERE length(d) >= 7 AND starts_with(d, '0')
  ) WHERE ident <> ''
), pat AS (
  SELECT ID, '(?i)' || string_agg('\Q' || replace(ident, '\E', '\E\\E\Q') || '\E', '|' ORDER BY length(ident) DESC, ident) AS pattern
  FROM idents GROUP BY ID
), parts AS (
  SELECT e.event_id, e.ID, e.note, p.pattern,
    CASE WHEN p.pattern IS NOT NULL THEN regexp_extract_all(e.note, p.pattern) END AS m,
    CASE WHEN p.pattern IS NOT NULL THEN regexp_split_to_array(e.note, p.pattern) END AS s
  FROM account_events e LEFT JOIN pat p ON e.ID = p.ID
  WHERE e.note IS NOT NULL
)
SELECT event_id, ID,
  CASE WHEN pattern IS NULL THEN note
       ELSE s[1] || array_to_string(list_transform(range(1, len(m) + 1),
              lambda i: CASE WHEN contains(m[i], '@') THEN '[email]' ELSE '[phone]' END || s[i + 1]), '') END AS note,
  CAST(CASE WHEN pattern IS NULL THEN 0 ELSE len(m) END AS INTEGER) AS n_masked
FROM parts
