-- Each distinct non-NULL TCNUMBER with its consistent fake (national_id).
SELECT value, CASE WHEN value IS NULL THEN NULL ELSE '9' || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('national_id:' || value)))), 1, 15))::BIGINT % 100 AS VARCHAR), 2, '0') || '-' || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('national_id:' || value)))), 16, 15))::BIGINT % 100 AS VARCHAR), 2, '0') || '-' || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('national_id:' || value)))), 31, 15))::BIGINT % 10000 AS VARCHAR), 4, '0') END AS fake
FROM (SELECT DISTINCT TCNUMBER AS value FROM person_records WHERE TCNUMBER IS NOT NULL)
