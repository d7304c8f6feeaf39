-- needs: cleaned_sales
SELECT arrondissement, annee, type_local, CAST(round(CAST(avg(prix_m2) AS DECIMAL(28,9)), 0) AS DOUBLE) AS prix_m2_moyen,
    CAST(round(CAST(median(prix_m2) AS DECIMAL(28,9)), 0) AS DOUBLE) AS prix_m2_median, count(*) AS nb_transactions
FROM cleaned_sales GROUP BY arrondissement, annee, type_local ORDER BY arrondissement, annee
