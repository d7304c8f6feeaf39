-- needs: cleaned_rents
SELECT arrondissement, annee, type_location, nb_pieces, epoque,
    CAST(round(CAST(avg(loyer_ref) AS DECIMAL(28,9)), 2) AS DOUBLE) AS loyer_ref_moyen, CAST(round(CAST(avg(loyer_max) AS DECIMAL(28,9)), 2) AS DOUBLE) AS loyer_max_moyen,
    CAST(round(CAST(avg(loyer_min) AS DECIMAL(28,9)), 2) AS DOUBLE) AS loyer_min_moyen
FROM cleaned_rents GROUP BY ALL ORDER BY arrondissement, annee
