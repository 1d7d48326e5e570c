-- Fakes reached by two or more distinct values, per kind.
WITH v AS (
  SELECT DISTINCT 'name' AS kind, NAME_ AS value FROM person_records WHERE NAME_ IS NOT NULL
  UNION ALL SELECT DISTINCT 'email', EMAIL FROM person_records WHERE EMAIL IS NOT NULL
  UNION ALL SELECT DISTINCT 'national_id', TCNUMBER FROM person_records WHERE TCNUMBER IS NOT NULL
  UNION ALL SELECT DISTINCT 'phone', TELNR FROM person_records WHERE TELNR IS NOT NULL
), f AS (
  SELECT kind, CASE kind WHEN 'name' THEN CASE WHEN value IS NULL THEN NULL ELSE list_element(['Alvane', 'Bexor', 'Carilo', 'Dovena', 'Elmira', 'Faxil', 'Gorena', 'Havik', 'Ilsabe', 'Jorvan', 'Kelida', 'Lurano', 'Mavise', 'Nestor', 'Orlena', 'Pavik', 'Quilla', 'Rodane', 'Selvie', 'Tarvo', 'Ulmina', 'Vastor', 'Wenila', 'Xandro', 'Yselde', 'Zorvan', 'Amerin', 'Belvo', 'Cendra', 'Darvik', 'Evanor', 'Filsa', 'Garon', 'Helvia', 'Irvano', 'Jessil', 'Korina', 'Lemvar', 'Mirelo', 'Nadia', 'Osvaldo', 'Perla', 'Ravenna', 'Solvin', 'Tessaly', 'Umbro', 'Velina', 'Worven'], (('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('name:' || value)))), 1, 15))::BIGINT % 48) + 1) || ' ' || list_element(['Ardelmoor', 'Brennvik', 'Castrelle', 'Dunmarrow', 'Eskelund', 'Fennimore', 'Galtravin', 'Holloway', 'Isenbrook', 'Jastrow', 'Kelvanto', 'Lorrimer', 'Marvendel', 'Norcastle', 'Oakhollow', 'Pendravin', 'Quarrington', 'Rostvale', 'Selbourne', 'Thornquist', 'Ulverdal', 'Varnholt', 'Westerlin', 'Yarborough', 'Zellmont', 'Ashcombe', 'Brightwater', 'Coldharbor', 'Drummelin', 'Elverton', 'Farrowdale', 'Greymantle', 'Hartwick', 'Ironside', 'Juniperhill', 'Kestrelton'], (('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('name:' || value)))), 16, 15))::BIGINT % 36) + 1) END
    WHEN 'email' THEN CASE WHEN value IS NULL THEN NULL ELSE list_element(['amber', 'birch', 'cobalt', 'delta', 'ember', 'fjord', 'grove', 'harbor', 'indigo', 'juniper', 'kelp', 'lumen', 'maple', 'nimbus', 'onyx', 'pebble', 'quartz', 'raven', 'sable', 'tundra', 'umber', 'vesper', 'willow', 'xenon', 'yarrow', 'zephyr'], (('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('email:' || value)))), 1, 15))::BIGINT % 26) + 1) || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('email:' || value)))), 16, 15))::BIGINT % 10000 AS VARCHAR), 4, '0') || '@' || list_element(['example.com', 'example.org', 'example.net'], (('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('email:' || value)))), 31, 15))::BIGINT % 3) + 1) END
    WHEN 'national_id' THEN CASE WHEN value IS NULL THEN NULL ELSE '9' || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('national_id:' || value)))), 1, 15))::BIGINT % 100 AS VARCHAR), 2, '0') || '-' || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('national_id:' || value)))), 16, 15))::BIGINT % 100 AS VARCHAR), 2, '0') || '-' || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('national_id:' || value)))), 31, 15))::BIGINT % 10000 AS VARCHAR), 4, '0') END
    ELSE CASE WHEN value IS NULL THEN NULL ELSE lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('phone:' || value)))), 1, 15))::BIGINT % 1000 AS VARCHAR), 3, '0') || '-555-' || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('phone:' || value)))), 16, 15))::BIGINT % 10000 AS VARCHAR), 4, '0') END END AS fake
  FROM v
)
SELECT kind, fake, count(*) AS n_values FROM f GROUP BY kind, fake HAVING count(*) >= 2
