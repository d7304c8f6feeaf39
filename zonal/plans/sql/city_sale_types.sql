SELECT type_local, count(*) AS n FROM mutations
WHERE starts_with(code_commune, '75') AND type_local IS NOT NULL
GROUP BY type_local ORDER BY n DESC, type_local
