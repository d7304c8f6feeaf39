-- Reference rents with district from the quarter code and the position split.
SELECT
    annee,
    TRY_CAST(substr(code_quartier_insee, 4, 2) AS INTEGER) AS arrondissement,
    id_quartier, nom_quartier, secteur, nb_pieces, epoque, type_location,
    loyer_ref, loyer_max, loyer_min, code_quartier_insee,
    TRY_CAST(trim(split_part(geo_point_2d, ',', 1)) AS DOUBLE) AS latitude,
    TRY_CAST(trim(split_part(geo_point_2d, ',', 2)) AS DOUBLE) AS longitude
FROM rent_refs
WHERE loyer_ref IS NOT NULL
