-- needs: cleaned_sales
SELECT arrondissement, CAST(round(CAST(median(prix_m2) AS DECIMAL(28,9)), 0) AS DOUBLE) AS prix_m2_median
FROM cleaned_sales GROUP BY arrondissement ORDER BY arrondissement
