-- needs: cleaned_sales
WITH s AS (SELECT list_sort(list(prix_m2)) AS v, count(*) AS n FROM cleaned_sales)
SELECT
    (SELECT count(*) FROM cleaned_sales) AS nb_lines,
    (SELECT count(DISTINCT id_mutation) FROM cleaned_sales) AS nb_mutations,
    (SELECT min(annee) FROM cleaned_sales) AS annee_min,
    (SELECT max(annee) FROM cleaned_sales) AS annee_max,
    (SELECT list_sort(list(DISTINCT arrondissement)) FROM cleaned_sales) AS districts,
    (v[(n + 1) // 2] + v[n // 2 + 1]) / 2 AS prix_m2_median
FROM s
