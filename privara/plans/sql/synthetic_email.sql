-- Each distinct non-NULL EMAIL with its consistent fake (email).
SELECT value, CASE WHEN value IS NULL THEN NULL ELSE list_element(['amber', 'birch', 'cobalt', 'delta', 'ember', 'fjord', 'grove', 'harbor', 'indigo', 'juniper', 'kelp', 'lumen', 'maple', 'nimbus', 'onyx', 'pebble', 'quartz', 'raven', 'sable', 'tundra', 'umber', 'vesper', 'willow', 'xenon', 'yarrow', 'zephyr'], (('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('email:' || value)))), 1, 15))::BIGINT % 26) + 1) || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('email:' || value)))), 16, 15))::BIGINT % 10000 AS VARCHAR), 4, '0') || '@' || list_element(['example.com', 'example.org', 'example.net'], (('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('email:' || value)))), 31, 15))::BIGINT % 3) + 1) END AS fake
FROM (SELECT DISTINCT EMAIL AS value FROM person_records WHERE EMAIL IS NOT NULL)
