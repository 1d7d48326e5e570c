-- Anonymized customers plus the replaced clear values.
SELECT
  ID,
  CASE WHEN NAME_ IS NULL THEN NULL ELSE list_element(['Alvane', 'Bexor', 'Carilo', 'Dovena', 'Elmira', 'Faxil', 'Gorena', 'Havik', 'Ilsabe', 'Jorvan', 'Kelida', 'Lurano', 'Mavise', 'Nestor', 'Orlena', 'Pavik', 'Quilla', 'Rodane', 'Selvie', 'Tarvo', 'Ulmina', 'Vastor', 'Wenila', 'Xandro', 'Yselde', 'Zorvan', 'Amerin', 'Belvo', 'Cendra', 'Darvik', 'Evanor', 'Filsa', 'Garon', 'Helvia', 'Irvano', 'Jessil', 'Korina', 'Lemvar', 'Mirelo', 'Nadia', 'Osvaldo', 'Perla', 'Ravenna', 'Solvin', 'Tessaly', 'Umbro', 'Velina', 'Worven'], (('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('name:' || NAME_)))), 1, 15))::BIGINT % 48) + 1) || ' ' || list_element(['Ardelmoor', 'Brennvik', 'Castrelle', 'Dunmarrow', 'Eskelund', 'Fennimore', 'Galtravin', 'Holloway', 'Isenbrook', 'Jastrow', 'Kelvanto', 'Lorrimer', 'Marvendel', 'Norcastle', 'Oakhollow', 'Pendravin', 'Quarrington', 'Rostvale', 'Selbourne', 'Thornquist', 'Ulverdal', 'Varnholt', 'Westerlin', 'Yarborough', 'Zellmont', 'Ashcombe', 'Brightwater', 'Coldharbor', 'Drummelin', 'Elverton', 'Farrowdale', 'Greymantle', 'Hartwick', 'Ironside', 'Juniperhill', 'Kestrelton'], (('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('name:' || NAME_)))), 16, 15))::BIGINT % 36) + 1) END AS NAME_,
  CASE WHEN EMAIL IS NULL THEN NULL ELSE list_element(['amber', 'birch', 'cobalt', 'delta', 'ember', 'fjord', 'grove', 'harbor', 'indigo', 'juniper', 'kelp', 'lumen', 'maple', 'nimbus', 'onyx', 'pebble', 'quartz', 'raven', 'sable', 'tundra', 'umber', 'vesper', 'willow', 'xenon', 'yarrow', 'zephyr'], (('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('email:' || EMAIL)))), 1, 15))::BIGINT % 26) + 1) || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('email:' || EMAIL)))), 16, 15))::BIGINT % 10000 AS VARCHAR), 4, '0') || '@' || list_element(['example.com', 'example.org', 'example.net'], (('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('email:' || EMAIL)))), 31, 15))::BIGINT % 3) + 1) END AS EMAIL,
  CASE WHEN TCNUMBER IS NULL THEN NULL ELSE '9' || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('national_id:' || TCNUMBER)))), 1, 15))::BIGINT % 100 AS VARCHAR), 2, '0') || '-' || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('national_id:' || TCNUMBER)))), 16, 15))::BIGINT % 100 AS VARCHAR), 2, '0') || '-' || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('national_id:' || TCNUMBER)))), 31, 15))::BIGINT % 10000 AS VARCHAR), 4, '0') END AS TCNUMBER,
  CASE WHEN TELNR IS NULL THEN NULL ELSE lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('phone:' || TELNR)))), 1, 15))::BIGINT % 1000 AS VARCHAR), 3, '0') || '-555-' || lpad(CAST(('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('phone:' || TELNR)))), 16, 15))::BIGINT % 10000 AS VARCHAR), 4, '0') END AS TELNR,
  SEGMENT, BALANCE, CITY, BIRTH_DATE, REMARKS, UPDATED_AT, source_file,
  NAME_ AS Original_NAME_, EMAIL AS Original_EMAIL, TCNUMBER AS Original_TCNUMBER, TELNR AS Original_TELNR
FROM person_records
