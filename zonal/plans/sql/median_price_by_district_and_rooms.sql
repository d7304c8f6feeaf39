-- needs: cleaned_sales
SELECT arrondissement, nombre_pieces_principales AS nb_pieces,
    CAST(round(CAST(median(prix_m2) AS DECIMAL(28,9)), 0) AS DOUBLE) AS prix_m2_median, count(*) AS nb_transactions
FROM cleaned_sales GROUP BY arrondissement, nombre_pieces_principales ORDER BY arrondissement, nb_pieces
