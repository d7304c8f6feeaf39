WITH f AS (
    SELECT
        starts_with(code_commune, '75') AS s2,
        coalesce(type_local IN ('Appartement', 'Maison'), false) AS s3,
        coalesce(valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL AND surface_reelle_bati > 0
                 AND surface_reelle_bati <= 1000 AND valeur_fonciere > 0, false) AS s4,
        coalesce(CASE WHEN surface_reelle_bati <> 0 THEN valeur_fonciere / surface_reelle_bati END
                 BETWEEN 500 AND 50000, false) AS s5
    FROM mutations
)
SELECT 1 AS step, 'brut' AS label, count(*) AS n FROM f
UNION ALL SELECT 2, 'commune_75', count(*) FILTER (WHERE s2) FROM f
UNION ALL SELECT 3, 'type_local', count(*) FILTER (WHERE s2 AND s3) FROM f
UNION ALL SELECT 4, 'valeurs', count(*) FILTER (WHERE s2 AND s3 AND s4) FROM f
UNION ALL SELECT 5, 'prix_m2', count(*) FILTER (WHERE s2 AND s3 AND s4 AND s5) FROM f
