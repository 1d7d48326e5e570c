-- Monthly activity per segment of each subject's current record.
WITH cur AS (
  SELECT ID, SEGMENT FROM (
    SELECT ID, SEGMENT, row_number() OVER (PARTITION BY ID ORDER BY UPDATED_AT DESC, source_file DESC, SEGMENT DESC NULLS LAST) AS rn
    FROM person_records WHERE ID IS NOT NULL) WHERE rn = 1
), ev AS (SELECT DISTINCT ON (event_id) * FROM account_events)
SELECT c.SEGMENT, CAST(date_trunc('month', e.event_ts) AS DATE) AS month,
  count(DISTINCT e.ID) AS n_subjects, count(*) AS n_events, CAST(sum(CAST(e.amount AS DECIMAL(38,10))) AS DOUBLE) AS total_amount
FROM ev e JOIN cur c ON e.ID = c.ID
GROUP BY c.SEGMENT, date_trunc('month', e.event_ts)
