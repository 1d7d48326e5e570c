-- Each distinct non-NULL TELNR with its consistent fake (phone).
SELECT value, CASE WHEN value IS NULL THEN NULL ELSE lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('phone:' || value)))), 1, 15))::BIGINT % 1000 AS VARCHAR), 3, '0') || '-555-' || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('phone:' || value)))), 16, 15))::BIGINT % 10000 AS VARCHAR), 4, '0') END AS fake
FROM (SELECT DISTINCT TELNR AS value FROM person_records WHERE TELNR IS NOT NULL)
