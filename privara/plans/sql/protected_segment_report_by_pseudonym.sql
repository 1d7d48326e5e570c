-- Monthly activity per subject, named by keyed pseudonym, with the segment of its current record.
WITH cur AS (
  SELECT ID, SEGMENT FROM (
    SELECT ID, SEGMENT, row_number() OVER (PARTITION BY ID ORDER BY UPDATED_AT DESC, source_file DESC, SEGMENT DESC NULLS LAST) AS rn
    FROM person_records WHERE ID IS NOT NULL) WHERE rn = 1
), ev AS (SELECT DISTINCT ON (event_id) * FROM account_events)
SELECT c.SEGMENT, CAST(date_trunc('month', e.event_ts) AS DATE) AS month,
  sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode(CAST(c.ID AS VARCHAR))))) AS subject_pseudo_id,
  count(*) AS n_events,
  CASE WHEN count_if(isnan(e.amount)) > 0 THEN CAST('NaN' AS DOUBLE)
    ELSE CAST(sum(CAST(CASE WHEN isnan(e.amount) THEN NULL ELSE e.amount END AS DECIMAL(38,10))) AS DOUBLE) END AS total_amount
FROM ev e JOIN cur c ON e.ID = c.ID
GROUP BY c.SEGMENT, date_trunc('month', e.event_ts), c.ID
