-- Residential sale lines of the city with price per m2, district, year and month.
SELECT
    id_mutation,
    CAST(date_mutation AS DATE) AS date_mutation,
    CAST(year(CAST(date_mutation AS DATE)) AS INTEGER) AS annee,
    CAST(month(CAST(date_mutation AS DATE)) AS INTEGER) AS mois,
    TRY_CAST(right(code_commune, 2) AS INTEGER) AS arrondissement,
    code_commune, adresse_nom_voie, code_postal, type_local, surface_reelle_bati,
    nombre_pieces_principales, valeur_fonciere,
    valeur_fonciere / surface_reelle_bati AS prix_m2,
    latitude, longitude
FROM mutations
WHERE starts_with(code_commune, '75')
  AND type_local IN ('Appartement', 'Maison')
  AND valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL
  AND surface_reelle_bati > 0 AND surface_reelle_bati <= 1000 AND valeur_fonciere > 0
  AND valeur_fonciere / surface_reelle_bati BETWEEN 500 AND 50000
