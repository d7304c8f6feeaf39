SELECT domaine, count(*) AS n FROM facilities
WHERE starts_with(code_commune, '75') AND domaine IS NOT NULL
GROUP BY domaine ORDER BY n DESC, domaine
