-- Customers plus the HMAC-SHA256 pseudonym of the email.
SELECT *, sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode(EMAIL)))) AS customer_pseudo_id
FROM person_records
