-- Groups on city, birth year and segment with fewer than 5 distinct subjects.
SELECT CITY, CAST(year(BIRTH_DATE) AS INTEGER) AS birth_year, SEGMENT, count(DISTINCT ID) AS n_subjects, count(*) AS n_rows
FROM person_records WHERE ID IS NOT NULL
GROUP BY CITY, year(BIRTH_DATE), SEGMENT
HAVING count(DISTINCT ID) < 5
