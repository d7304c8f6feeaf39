-- needs: cleaned_rents
WITH g AS (
    SELECT annee, CAST(round(CAST(avg(loyer_ref) AS DECIMAL(28,9)), 2) AS DOUBLE) AS m FROM cleaned_rents WHERE arrondissement = 11
    GROUP BY arrondissement, annee, type_location, nb_pieces, epoque
)
SELECT annee, floor(avg(m) * 10 + 0.5) / 10 AS loyer FROM g GROUP BY annee ORDER BY annee
