SELECT CAST(row_number() OVER (ORDER BY n DESC, profession) AS INTEGER) AS rang, profession, n FROM (
    SELECT profession, count(*) AS n FROM practitioners
    WHERE starts_with(code_insee, '75') AND profession IS NOT NULL GROUP BY profession
) ORDER BY n DESC, profession LIMIT 10
