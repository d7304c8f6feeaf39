WITH lines AS (SELECT DISTINCT * FROM mutations WHERE code_commune LIKE '75%'),
sales AS (
  SELECT id_mutation, date_mutation, code_commune,
    count(*) FILTER (type_local IN ('Appartement', 'Maison')) AS nb_logements,
    count(*) FILTER (type_local IS NULL OR type_local = 'Dépendance') AS nb_annexes,
    sum(surface_reelle_bati) FILTER (type_local IN ('Appartement', 'Maison')) AS surface,
    max(valeur_fonciere) AS valeur,
    bool_or(coalesce(type_local NOT IN ('Appartement', 'Maison', 'Dépendance'), false)) AS other_property,
    bool_or(coalesce(type_local IN ('Appartement', 'Maison'), false)
      AND NOT coalesce(surface_reelle_bati > 0 AND surface_reelle_bati <= 1000, false)) AS bad_area
  FROM lines GROUP BY ALL)
SELECT id_mutation, CAST(date_mutation AS DATE) AS date_mutation, code_commune,
  CAST(right(code_commune, 2) AS INTEGER) AS arrondissement, nb_logements, nb_annexes, surface, valeur,
  valeur / surface AS prix_m2
FROM sales
WHERE nb_logements > 0 AND NOT other_property AND NOT bad_area AND valeur > 0 AND valeur / surface BETWEEN 500 AND 50000
