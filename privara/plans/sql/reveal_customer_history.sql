-- Versions of every record whose subject can be protected: one row for each change, in clear text.
WITH one AS (
  SELECT p.* FROM person_records p LEFT JOIN key_store k ON p.ID = k.ID
  WHERE p.ID IS NOT NULL AND (k.ID IS NULL OR (CASE WHEN octet_length(k.encryption_key) = 32 THEN TRUE WHEN octet_length(k.encryption_key) = 44 AND octet_length(TRY(from_base64(replace(replace(TRY(decode(k.encryption_key)), '-', '+'), '_', '/')))) = 32 THEN TRUE ELSE FALSE END))
  QUALIFY row_number() OVER (PARTITION BY p.ID, p.UPDATED_AT ORDER BY p.source_file DESC NULLS LAST, p.NAME_ DESC NULLS LAST, p.EMAIL DESC NULLS LAST, p.TCNUMBER DESC NULLS LAST, p.TELNR DESC NULLS LAST, p.SEGMENT DESC NULLS LAST, p.BALANCE DESC NULLS LAST, p.CITY DESC NULLS LAST, p.BIRTH_DATE DESC NULLS LAST, p.REMARKS DESC NULLS LAST) = 1
),
compared AS (
  SELECT *, row_number() OVER w AS place, list_filter([
    CASE WHEN NAME_ IS DISTINCT FROM lag(NAME_) OVER w THEN 'NAME_' END,
    CASE WHEN EMAIL IS DISTINCT FROM lag(EMAIL) OVER w THEN 'EMAIL' END,
    CASE WHEN TCNUMBER IS DISTINCT FROM lag(TCNUMBER) OVER w THEN 'TCNUMBER' END,
    CASE WHEN TELNR IS DISTINCT FROM lag(TELNR) OVER w THEN 'TELNR' END,
    CASE WHEN SEGMENT IS DISTINCT FROM lag(SEGMENT) OVER w THEN 'SEGMENT' END,
    CASE WHEN BALANCE IS DISTINCT FROM lag(BALANCE) OVER w THEN 'BALANCE' END,
    CASE WHEN CITY IS DISTINCT FROM lag(CITY) OVER w THEN 'CITY' END,
    CASE WHEN BIRTH_DATE IS DISTINCT FROM lag(BIRTH_DATE) OVER w THEN 'BIRTH_DATE' END,
    CASE WHEN REMARKS IS DISTINCT FROM lag(REMARKS) OVER w THEN 'REMARKS' END
  ], lambda x: x IS NOT NULL) AS differs
  FROM one WINDOW w AS (PARTITION BY ID ORDER BY UPDATED_AT NULLS FIRST)
)
SELECT ID, CAST(row_number() OVER v AS INTEGER) AS version, UPDATED_AT AS valid_from, lead(UPDATED_AT) OVER v AS valid_to,
  CASE WHEN place = 1 THEN [] ELSE differs END AS changed, NAME_, EMAIL, TCNUMBER, TELNR, SEGMENT, BALANCE, CITY, BIRTH_DATE, REMARKS, source_file
FROM compared WHERE place = 1 OR len(differs) > 0
WINDOW v AS (PARTITION BY ID ORDER BY UPDATED_AT NULLS FIRST)
