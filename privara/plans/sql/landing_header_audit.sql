-- Each landing file's layout, from its earliest delivery.
WITH hdr AS (
  SELECT file_name, arrived_at, line AS raw_header, d, list_transform(CASE WHEN d = ';' THEN list_transform(regexp_extract_all(';' || h, ';("(?:[^"]|"")*"|[^";]*)', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) ELSE list_transform(regexp_extract_all(',' || h, ',("(?:[^"]|"")*"|[^",]*)', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) END, lambda x: upper(trim(x))) AS cols
  FROM (SELECT file_name, arrived_at, line, h, CASE WHEN contains(h, ';') THEN ';' ELSE ',' END AS d
        FROM (SELECT file_name, arrived_at, line, CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS h
              FROM (SELECT file_name, arrived_at, line, regexp_replace(line, '\r$', '') AS t0 FROM landing_lines WHERE line_no = 1)))
),
firsts AS (SELECT file_name, min(arrived_at) AS arrived_at FROM hdr GROUP BY file_name)
SELECT h.file_name, h.d AS delimiter, h.cols AS columns, CAST(len(h.cols) AS INTEGER) AS n_columns,
  starts_with(h.raw_header, chr(65279)) AS has_bom, ends_with(h.raw_header, chr(13)) AS crlf,
  list_filter(['NAME_', 'EMAIL', 'TCNUMBER', 'TELNR'], lambda x: NOT list_contains(h.cols, x)) AS missing_personal,
  list_filter(h.cols, lambda x: list_contains(['ID', 'NAME_', 'EMAIL', 'TCNUMBER', 'TELNR', 'SEGMENT', 'BALANCE', 'CITY', 'BIRTH_DATE'], x))
    <> list_filter(['ID', 'NAME_', 'EMAIL', 'TCNUMBER', 'TELNR', 'SEGMENT', 'BALANCE', 'CITY', 'BIRTH_DATE'], lambda x: list_contains(h.cols, x)) AS reordered
FROM hdr h JOIN firsts USING (file_name, arrived_at)
