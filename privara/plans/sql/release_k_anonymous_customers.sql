-- Current customer records in groups of five or more, with as little detail given up as that takes.
WITH cur AS (
  SELECT CITY, BIRTH_DATE, SEGMENT, BALANCE, year(BIRTH_DATE) AS y, year(BIRTH_DATE) // 10 * 10 AS d FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY UPDATED_AT DESC, source_file DESC, CITY DESC NULLS LAST,
      BIRTH_DATE DESC NULLS LAST, SEGMENT DESC NULLS LAST, BALANCE DESC NULLS LAST) AS rn
    FROM person_records WHERE ID IS NOT NULL) WHERE rn = 1
),
one AS (SELECT *, count(*) OVER (PARTITION BY CITY, y, SEGMENT) AS n FROM cur),
two AS (SELECT *, count(*) OVER (PARTITION BY CITY, d, SEGMENT) AS n2 FROM one WHERE n < 5),
three AS (SELECT *, count(*) OVER (PARTITION BY d, SEGMENT) AS n3 FROM two WHERE n2 < 5)
SELECT 1 AS level, CITY, CAST(y AS VARCHAR) AS birth_period, SEGMENT, BALANCE FROM one WHERE n >= 5
UNION ALL SELECT 2, CITY, CAST(d AS VARCHAR) || 's', SEGMENT, BALANCE FROM two WHERE n2 >= 5
UNION ALL SELECT 3, '*', CAST(d AS VARCHAR) || 's', SEGMENT, BALANCE FROM three WHERE n3 >= 5
