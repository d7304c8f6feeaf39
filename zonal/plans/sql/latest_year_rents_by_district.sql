-- needs: cleaned_rents
SELECT arrondissement, round_even((median(loyer_ref)) * 100.0, 0) / 100.0 AS loyer_ref_median,
    round_even((median(loyer_max)) * 100.0, 0) / 100.0 AS loyer_max_median
FROM cleaned_rents
WHERE annee = (SELECT max(annee) FROM cleaned_rents) AND arrondissement IS NOT NULL
GROUP BY arrondissement
