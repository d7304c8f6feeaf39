-- needs: cleaned_sales
WITH stats AS (
    SELECT type_local, CAST(round(CAST(median(prix_m2) AS DECIMAL(28,9)), 0) AS DOUBLE) AS m, count(*) AS n
    FROM cleaned_sales WHERE arrondissement = 11 AND annee = 2023 GROUP BY type_local
)
SELECT coalesce(max(m) FILTER (WHERE type_local = 'Appartement'), max(m) FILTER (WHERE type_local = 'Maison'))
           AS prix_m2_median,
       sum(n)::BIGINT AS nb_transactions
FROM stats HAVING count(*) > 0
