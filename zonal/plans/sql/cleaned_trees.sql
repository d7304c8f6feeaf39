-- Trees with the district read from free text and the position split.
SELECT * FROM (
    SELECT idbase AS id_arbre,
        TRY_CAST(NULLIF(regexp_extract(arrondissement, '([0-9]+)', 1), '') AS INTEGER) AS arrondissement,
        type_emplacement, domanialite, libelle_francais AS nom_commun, genre, espece, hauteur_m,
        circonference_cm AS circonf_cm, stade_developpement AS stade, remarquable,
        TRY_CAST(trim(split_part(geo_point_2d, ',', 1)) AS DOUBLE) AS latitude,
        TRY_CAST(trim(split_part(geo_point_2d, ',', 2)) AS DOUBLE) AS longitude
    FROM trees
) WHERE arrondissement IS NOT NULL
