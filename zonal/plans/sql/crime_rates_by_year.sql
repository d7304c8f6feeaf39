-- One row per year of the department's crime rates, one text column per indicator:
-- the usable rate (not NULL, not 'NA') with the smallest line number.
WITH kept AS (
    SELECT annee, num_ligne, taux_pour_mille AS rate,
        regexp_replace(regexp_replace(lower(strip_accents(indicateur)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')
            AS ind,
        taux_pour_mille IS NOT NULL AND trim(taux_pour_mille) <> 'NA' AS ok
    FROM crime_rates WHERE code_departement = '75'
)
SELECT annee,
    arg_min(rate, num_ligne) FILTER (WHERE ok AND ind = 'coups_et_blessures_volontaires') AS coups_et_blessures_volontaires,
    arg_min(rate, num_ligne) FILTER (WHERE ok AND ind = 'vols_sans_violence_contre_des_personnes')
        AS vols_sans_violence_contre_des_personnes,
    arg_min(rate, num_ligne) FILTER (WHERE ok AND ind = 'cambriolages_de_logement') AS cambriolages_de_logement,
    arg_min(rate, num_ligne) FILTER (WHERE ok AND ind = 'vols_de_vehicules') AS vols_de_vehicules,
    arg_min(rate, num_ligne) FILTER (WHERE ok AND ind = 'destructions_et_degradations_volontaires')
        AS destructions_et_degradations_volontaires,
    arg_min(rate, num_ligne) FILTER (WHERE ok AND ind = 'escroqueries_et_fraudes_aux_moyens_de_paiement')
        AS escroqueries_et_fraudes_aux_moyens_de_paiement,
    arg_min(rate, num_ligne) FILTER (WHERE ok AND ind = 'usage_de_stupefiants') AS usage_de_stupefiants,
    arg_min(rate, num_ligne) FILTER (WHERE ok AND ind = 'violences_sexuelles') AS violences_sexuelles,
    '75' AS departement
FROM kept GROUP BY annee
