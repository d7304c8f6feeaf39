-- needs: cleaned_sales
SELECT arrondissement,
    round_even((median(prix_m2)) * 10.0, 0) / 10.0 AS prix_m2_median,
    count(*) AS nb_transactions,
    round_even((median(surface_reelle_bati)) * 10.0, 0) / 10.0 AS surface_median,
    round_even(((median(prix_m2) FILTER (WHERE annee = 2024) - median(prix_m2) FILTER (WHERE annee = 2021))
               / median(prix_m2) FILTER (WHERE annee = 2021) * 100) * 10.0, 0) / 10.0 AS evol_prix_2021_2024_pct
FROM cleaned_sales WHERE arrondissement IS NOT NULL GROUP BY arrondissement
