-- Per header name: the first type that all its values fit, the deliveries that have it, and its values.
WITH hdr AS (
  SELECT file_name, arrived_at, line AS raw_header, d, list_transform(CASE WHEN d = ';' THEN list_transform(regexp_extract_all(';' || h, ';("(?:[^"]|"")*"|[^";]*)', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) ELSE list_transform(regexp_extract_all(',' || h, ',("(?:[^"]|"")*"|[^",]*)', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) END, lambda x: upper(trim(x))) AS cols
  FROM (SELECT file_name, arrived_at, line, h, CASE WHEN contains(h, ';') THEN ';' ELSE ',' END AS d
        FROM (SELECT file_name, arrived_at, line, CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS h
              FROM (SELECT file_name, arrived_at, line, regexp_replace(line, '\r$', '') AS t0 FROM landing_lines WHERE line_no = 1)))
),
data AS (
  SELECT l.file_name, l.arrived_at, l.line_no, regexp_replace(l.line, '\r$', '') AS t, h.d, h.cols
  FROM landing_lines l JOIN hdr h USING (file_name, arrived_at)
  WHERE l.line_no > 1
),
parsed AS (
  SELECT *, CASE WHEN trim(t) = '' THEN 'blank_line' WHEN starts_with(t, '#') THEN 'comment_line'
    WHEN NOT (CASE WHEN d = ';' THEN regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*)(?:;(?:"(?:[^"]|"")*"|[^";]*))*') ELSE regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') END) THEN 'broken_quotes' END AS s0,
    CASE WHEN trim(t) <> '' AND NOT starts_with(t, '#') AND (CASE WHEN d = ';' THEN regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*)(?:;(?:"(?:[^"]|"")*"|[^";]*))*') ELSE regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') END) THEN CASE WHEN d = ';' THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) ELSE list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^",]*)', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) END END AS f
  FROM data
),
fields AS (
  SELECT unnest(cols) AS name, nullif(unnest(f), '') AS v FROM parsed WHERE s0 IS NULL AND len(f) = len(cols)
), fits AS (
  SELECT name, v,
    regexp_full_match(v, '-?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL AS whole,
    regexp_full_match(v, '-?(0|[1-9][0-9]*)([.,][0-9]+)?') AND TRY_CAST(regexp_extract(v, '^-?[0-9]+') AS BIGINT) IS NOT NULL AS number,
    regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL AS day
  FROM fields WHERE v IS NOT NULL
), types AS (
  SELECT name, count(*) AS n, CASE WHEN bool_and(whole) THEN 'BIGINT' WHEN bool_and(number) THEN 'DOUBLE' WHEN bool_and(day) THEN 'DATE' ELSE 'STRING' END AS t
  FROM fits GROUP BY name
), files AS (
  SELECT name, count(*) AS n FROM (SELECT DISTINCT file_name, arrived_at, unnest(cols) AS name FROM hdr) WHERE name <> '' GROUP BY name
)
SELECT f.name AS column_name, coalesce(t.t, 'STRING') AS data_type, f.n AS n_files, coalesce(t.n, 0) AS n_values
FROM files f LEFT JOIN types t ON f.name = t.name
