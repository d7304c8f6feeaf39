-- needs: cleaned_rents
SELECT arrondissement, round_even((median(loyer_ref)) * 10.0, 0) / 10.0 AS loyer_ref_median,
    (SELECT list_sort(list(DISTINCT annee)) FROM cleaned_rents) AS annees
FROM cleaned_rents WHERE arrondissement IS NOT NULL GROUP BY arrondissement
