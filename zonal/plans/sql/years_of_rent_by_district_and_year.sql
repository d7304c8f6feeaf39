-- needs: cleaned_sales, cleaned_rents
WITH price AS (
    SELECT arrondissement, annee, median(prix_m2) AS p FROM cleaned_sales
    WHERE type_local = 'Appartement' AND arrondissement IS NOT NULL AND annee IS NOT NULL
    GROUP BY arrondissement, annee
), rent AS (
    SELECT arrondissement, annee, median(loyer_ref) AS r FROM cleaned_rents
    WHERE arrondissement IS NOT NULL AND annee IS NOT NULL GROUP BY arrondissement, annee
)
SELECT arrondissement, annee, round_even(p, 0) AS prix_m2_median, round_even(r * 100.0, 0) / 100.0 AS loyer_ref_median,
    round_even((p / (r * 12.0)) * 10.0, 0) / 10.0 AS annees_de_loyer
FROM price JOIN rent USING (arrondissement, annee)
ORDER BY arrondissement, annee
