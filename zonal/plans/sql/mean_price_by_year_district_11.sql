-- needs: cleaned_sales
SELECT annee, count(*) AS nb_transactions, CAST(round(CAST(avg(prix_m2) AS DECIMAL(28,9)), 0) AS DOUBLE) AS prix_m2_moyen
FROM cleaned_sales WHERE arrondissement = 11 GROUP BY annee ORDER BY annee
