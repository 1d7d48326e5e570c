-- Text columns with values that contain an email, IP address, phone number or national ID.
WITH vals AS (
  SELECT 'person_records' AS table_name, 'NAME_' AS column_name, NAME_ AS v FROM person_records
  UNION ALL
  SELECT 'person_records' AS table_name, 'EMAIL' AS column_name, EMAIL AS v FROM person_records
  UNION ALL
  SELECT 'person_records' AS table_name, 'TCNUMBER' AS column_name, TCNUMBER AS v FROM person_records
  UNION ALL
  SELECT 'person_records' AS table_name, 'TELNR' AS column_name, TELNR AS v FROM person_records
  UNION ALL
  SELECT 'person_records' AS table_name, 'SEGMENT' AS column_name, SEGMENT AS v FROM person_records
  UNION ALL
  SELECT 'person_records' AS table_name, 'CITY' AS column_name, CITY AS v FROM person_records
  UNION ALL
  SELECT 'person_records' AS table_name, 'REMARKS' AS column_name, REMARKS AS v FROM person_records
  UNION ALL
  SELECT 'person_records' AS table_name, 'source_file' AS column_name, source_file AS v FROM person_records
  UNION ALL
  SELECT 'landing_lines' AS table_name, 'file_name' AS column_name, file_name AS v FROM landing_lines
  UNION ALL
  SELECT 'landing_lines' AS table_name, 'line' AS column_name, line AS v FROM landing_lines
  UNION ALL
  SELECT 'account_events' AS table_name, 'event_type' AS column_name, event_type AS v FROM account_events
  UNION ALL
  SELECT 'account_events' AS table_name, 'channel' AS column_name, channel AS v FROM account_events
  UNION ALL
  SELECT 'account_events' AS table_name, 'ip_address' AS column_name, ip_address AS v FROM account_events
  UNION ALL
  SELECT 'account_events' AS table_name, 'device_id' AS column_name, device_id AS v FROM account_events
  UNION ALL
  SELECT 'account_events' AS table_name, 'note' AS column_name, note AS v FROM account_events
  UNION ALL
  SELECT 'subject_requests' AS table_name, 'request_type' AS column_name, request_type AS v FROM subject_requests
  UNION ALL
  SELECT 'subject_requests' AS table_name, 'status' AS column_name, status AS v FROM subject_requests
  UNION ALL
  SELECT 'subject_requests' AS table_name, 'contact' AS column_name, contact AS v FROM subject_requests
),
digits AS (SELECT *, translate(v, ' ()-+', '') AS j FROM vals WHERE v IS NOT NULL),
hits AS (
  SELECT table_name, column_name, count(*) AS n_values,
    count_if(regexp_matches(v, '[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z0-9-]')) AS email,
    count_if(regexp_matches(v, '(^|[^0-9])([01]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])(\.([01]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])){3}([^0-9]|$)')) AS ip_address,
    count_if(regexp_matches(j, '(^|[^0-9])(0|90)?5[0-9]{9}([^0-9]|$)')) AS phone,
    count_if(regexp_matches(j, '(^|[^0-9])[1-9][0-9]{10}([^0-9]|$)')) AS national_id
  FROM digits GROUP BY table_name, column_name
)
SELECT table_name, column_name, kind, n_values, n_hits
FROM hits UNPIVOT (n_hits FOR kind IN (email, ip_address, phone, national_id))
WHERE n_hits > 0
