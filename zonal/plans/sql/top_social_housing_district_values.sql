-- needs: cleaned_social_housing
SELECT CAST(row_number() OVER (ORDER BY nb DESC, arrondissement) AS INTEGER) AS rang, arrondissement,
    nb AS nb_logements,
    (SELECT min(annee) FROM cleaned_social_housing) AS annee_min,
    (SELECT max(annee) FROM cleaned_social_housing) AS annee_max,
    (SELECT coalesce(sum(nb_logements), 0)::BIGINT FROM cleaned_social_housing) AS total_logements
FROM (SELECT arrondissement, coalesce(sum(nb_logements), 0)::BIGINT AS nb FROM cleaned_social_housing
      GROUP BY arrondissement)
ORDER BY nb DESC, arrondissement LIMIT 10
