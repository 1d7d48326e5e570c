-- Each distinct non-NULL NAME_ with its consistent fake (name).
SELECT value, CASE WHEN value IS NULL THEN NULL ELSE list_element(['Alvane', 'Bexor', 'Carilo', 'Dovena', 'Elmira', 'Faxil', 'Gorena', 'Havik', 'Ilsabe', 'Jorvan', 'Kelida', 'Lurano', 'Mavise', 'Nestor', 'Orlena', 'Pavik', 'Quilla', 'Rodane', 'Selvie', 'Tarvo', 'Ulmina', 'Vastor', 'Wenila', 'Xandro', 'Yselde', 'Zorvan', 'Amerin', 'Belvo', 'Cendra', 'Darvik', 'Evanor', 'Filsa', 'Garon', 'Helvia', 'Irvano', 'Jessil', 'Korina', 'Lemvar', 'Mirelo', 'Nadia', 'Osvaldo', 'Perla', 'Ravenna', 'Solvin', 'Tessaly', 'Umbro', 'Velina', 'Worven'], (('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('name:' || value)))), 1, 15))::BIGINT % 48) + 1) || ' ' || list_element(['Ardelmoor', 'Brennvik', 'Castrelle', 'Dunmarrow', 'Eskelund', 'Fennimore', 'Galtravin', 'Holloway', 'Isenbrook', 'Jastrow', 'Kelvanto', 'Lorrimer', 'Marvendel', 'Norcastle', 'Oakhollow', 'Pendravin', 'Quarrington', 'Rostvale', 'Selbourne', 'Thornquist', 'Ulverdal', 'Varnholt', 'Westerlin', 'Yarborough', 'Zellmont', 'Ashcombe', 'Brightwater', 'Coldharbor', 'Drummelin', 'Elverton', 'Farrowdale', 'Greymantle', 'Hartwick', 'Ironside', 'Juniperhill', 'Kestrelton'], (('0x' || substr(sha256(unhex('${OPAD}') || unhex(sha256(unhex('${IPAD}') || encode('name:' || value)))), 16, 15))::BIGINT % 36) + 1) END AS fake
FROM (SELECT DISTINCT NAME_ AS value FROM person_records WHERE NAME_ IS NOT NULL)
