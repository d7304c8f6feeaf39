-- City blocks' income statistics with decimal-comma text parsed to numbers.
WITH parsed AS (
    SELECT iris,
        list_transform(
            [dec_med21, dec_tp6021, dec_q121, dec_q321, dec_d121, dec_d921, dec_rd21, dec_gi21, dec_pimp21, dec_s80s2021],
            lambda t: CASE WHEN regexp_full_match(regexp_replace(replace(t, ',', '.'), '^\s+|\s+$', '', 'g'),
                                             '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                      THEN CAST(regexp_replace(replace(t, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) END
        ) AS v
    FROM income_blocks
    WHERE starts_with(iris, '75')
)
SELECT iris AS code_iris, left(iris, 5) AS code_commune, TRY_CAST(substr(iris, 4, 2) AS INTEGER) AS arrondissement,
    v[1] AS revenu_median, v[2] AS taux_pauvrete, v[3] AS q1_revenu, v[4] AS q3_revenu, v[5] AS d1_revenu,
    v[6] AS d9_revenu, v[7] AS rapport_interdecile, v[8] AS indice_gini, v[9] AS part_imposition,
    v[10] AS ratio_s80_s20
FROM parsed
WHERE v[1] IS NOT NULL
