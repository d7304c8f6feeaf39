-- needs: cleaned_social_housing
SELECT arrondissement, coalesce(sum(nb_logements), 0)::BIGINT AS nb_logements_sociaux,
    count(id_livraison) AS nb_programmes
FROM cleaned_social_housing GROUP BY arrondissement
