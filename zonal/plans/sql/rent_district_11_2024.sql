-- needs: cleaned_rents
WITH g AS (
    SELECT CAST(round(CAST(avg(loyer_ref) AS DECIMAL(28,9)), 2) AS DOUBLE) AS m FROM cleaned_rents WHERE arrondissement = 11 AND annee = 2024
    GROUP BY arrondissement, annee, type_location, nb_pieces, epoque
)
SELECT floor(avg(coalesce(m, 0)) * 10 + 0.5) / 10 AS loyer_ref_median FROM g HAVING count(*) > 0
