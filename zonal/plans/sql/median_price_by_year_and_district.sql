-- needs: cleaned_sales
SELECT annee, arrondissement, CAST(round(CAST(median(prix_m2) AS DECIMAL(28,9)), 0) AS DOUBLE) AS prix_m2_median, count(*) AS nb_transactions
FROM cleaned_sales GROUP BY annee, arrondissement ORDER BY arrondissement, annee
