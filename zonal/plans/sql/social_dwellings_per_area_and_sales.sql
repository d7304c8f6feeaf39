-- needs: cleaned_social_housing, cleaned_sales
WITH d AS (
    SELECT arrondissement, coalesce(sum(nb_logements), 0)::BIGINT AS n FROM cleaned_social_housing
    WHERE arrondissement IS NOT NULL GROUP BY arrondissement
), s AS (
    SELECT arrondissement, count(*) AS t FROM cleaned_sales WHERE arrondissement IS NOT NULL GROUP BY arrondissement
)
SELECT z.c_ar AS arrondissement, coalesce(d.n, 0)::BIGINT AS nb_logements_sociaux,
    round_even((coalesce(d.n, 0) / (z.surface / 1e6)) * 10.0, 0) / 10.0 AS logements_par_km2,
    round_even((coalesce(d.n, 0) * 1000.0 / s.t) * 10.0, 0) / 10.0 AS logements_pour_1000_ventes
FROM districts z LEFT JOIN d ON d.arrondissement = z.c_ar LEFT JOIN s ON s.arrondissement = z.c_ar
ORDER BY arrondissement
