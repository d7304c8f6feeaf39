WITH counts AS (
  SELECT annee, CAST(regexp_extract(place, '([0-9]+)', 1) AS INTEGER) AS arrondissement, personnes
  FROM (SELECT * EXCLUDE (parisiens_soumis_no2, parisiens_soumis_pm25) FROM air_exposure)
  UNPIVOT INCLUDE NULLS (personnes FOR place IN (COLUMNS(* EXCLUDE (annee))))),
people AS (
  SELECT annee, CAST(substr(iris, 4, 2) AS INTEGER) AS arrondissement, sum(population) AS population
  FROM (SELECT DISTINCT * FROM population WHERE iris LIKE '75%') GROUP BY ALL)
SELECT annee, arrondissement, personnes, population, personnes / nullif(population, 0) * 100 AS part_pct
FROM counts LEFT JOIN people USING (annee, arrondissement)
