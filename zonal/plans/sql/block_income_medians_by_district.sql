-- needs: cleaned_income
SELECT arrondissement, round_even((median(revenu_median)) * 10.0, 0) / 10.0 AS revenu_median,
    round_even((median(taux_pauvrete)) * 10.0, 0) / 10.0 AS taux_pauvrete, round_even((median(indice_gini)) * 10.0, 0) / 10.0 AS indice_gini
FROM cleaned_income WHERE arrondissement IS NOT NULL GROUP BY arrondissement
