-- Social-housing programmes with the district read from the first run of digits.
SELECT * FROM (
    SELECT
        id_livraison, annee,
        TRY_CAST(NULLIF(regexp_extract(arrondissement, '([0-9]+)', 1), '') AS INTEGER) AS arrondissement,
        adresse, code_postal, bailleur, nb_logements, nb_plai, nb_plus, nb_plus_cd, nb_pls,
        mode_realisation, nature_programme,
        TRY_CAST(trim(split_part(geo_point_2d, ',', 1)) AS DOUBLE) AS latitude,
        TRY_CAST(trim(split_part(geo_point_2d, ',', 2)) AS DOUBLE) AS longitude
    FROM social_programs
) WHERE annee IS NOT NULL AND arrondissement IS NOT NULL
