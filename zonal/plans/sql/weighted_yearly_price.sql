-- needs: cleaned_sales
WITH evolution AS (
    SELECT annee, arrondissement, CAST(round(CAST(median(prix_m2) AS DECIMAL(28,9)), 0) AS DOUBLE) AS m, count(*) AS n
    FROM cleaned_sales GROUP BY annee, arrondissement
)
SELECT annee, floor(sum(m * n) / sum(n) + 0.5) AS prix, sum(n)::BIGINT AS nb_transactions
FROM evolution GROUP BY annee ORDER BY annee
