-- Every well-formed data line of every delivery, fields as exact text bound by header name.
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
bound AS (
  SELECT file_name, arrived_at, line_no,
    CASE WHEN s0 IS NULL AND len(f) <> len(cols) THEN 'field_count' ELSE s0 END AS s1,
    NULLIF(CASE WHEN list_position(cols, 'ID') > 0 THEN f[list_position(cols, 'ID')] END, '') AS ID,
    NULLIF(CASE WHEN list_position(cols, 'NAME_') > 0 THEN f[list_position(cols, 'NAME_')] END, '') AS NAME_,
    NULLIF(CASE WHEN list_position(cols, 'EMAIL') > 0 THEN f[list_position(cols, 'EMAIL')] END, '') AS EMAIL,
    NULLIF(CASE WHEN list_position(cols, 'TCNUMBER') > 0 THEN f[list_position(cols, 'TCNUMBER')] END, '') AS TCNUMBER,
    NULLIF(CASE WHEN list_position(cols, 'TELNR') > 0 THEN f[list_position(cols, 'TELNR')] END, '') AS TELNR,
    NULLIF(CASE WHEN list_position(cols, 'SEGMENT') > 0 THEN f[list_position(cols, 'SEGMENT')] END, '') AS SEGMENT,
    NULLIF(CASE WHEN list_position(cols, 'BALANCE') > 0 THEN f[list_position(cols, 'BALANCE')] END, '') AS BALANCE,
    NULLIF(CASE WHEN list_position(cols, 'CITY') > 0 THEN f[list_position(cols, 'CITY')] END, '') AS CITY,
    NULLIF(CASE WHEN list_position(cols, 'BIRTH_DATE') > 0 THEN f[list_position(cols, 'BIRTH_DATE')] END, '') AS BIRTH_DATE,
    NULLIF(CASE WHEN list_position(cols, 'CONSENT') > 0 THEN f[list_position(cols, 'CONSENT')] END, '') AS CONSENT
  FROM parsed
)
SELECT ID, NAME_, EMAIL, TCNUMBER, TELNR, SEGMENT, BALANCE, CITY, BIRTH_DATE, CONSENT, file_name AS source_file, line_no FROM bound WHERE s1 IS NULL
