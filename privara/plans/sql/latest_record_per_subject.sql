-- Each subject's record with the greatest UPDATED_AT, then the greatest source_file;
-- remaining ties go to the greatest row, column by column (NULL lowest).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ID
    ORDER BY UPDATED_AT DESC NULLS LAST, source_file DESC NULLS LAST,
             NAME_ DESC NULLS LAST, EMAIL DESC NULLS LAST, TCNUMBER DESC NULLS LAST, TELNR DESC NULLS LAST,
             SEGMENT DESC NULLS LAST, BALANCE DESC NULLS LAST, CITY DESC NULLS LAST, BIRTH_DATE DESC NULLS LAST,
             REMARKS DESC NULLS LAST) AS rn
  FROM person_records WHERE ID IS NOT NULL)
WHERE rn = 1
