-- needs: cleaned_rents, cleaned_income
WITH income AS (
    SELECT arrondissement, round_even(median(revenu_median) * 10.0, 0) / 10.0 AS revenu_median
    FROM cleaned_income WHERE arrondissement IS NOT NULL GROUP BY arrondissement
), rents AS (
    SELECT arrondissement, annee, median(loyer_ref) AS m
    FROM cleaned_rents WHERE arrondissement IS NOT NULL AND annee IS NOT NULL GROUP BY arrondissement, annee
)
SELECT r.arrondissement, r.annee, round_even(r.m * 100.0, 0) / 100.0 AS loyer_ref_median, i.revenu_median,
    round_even((CASE WHEN i.revenu_median <> 0 THEN r.m * 480.0 / i.revenu_median END * 100.0) * 10.0, 0) / 10.0
        AS taux_effort_pct
FROM rents r LEFT JOIN income i USING (arrondissement)
ORDER BY r.arrondissement, r.annee
