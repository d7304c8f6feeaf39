WITH valid AS (
  SELECT poll_id, polled_at, CAST(json_extract(payload, '$.results') AS JSON[]) AS results
  FROM (SELECT * FROM feed_polls WHERE feed = 'counters' AND json_valid(payload))
  WHERE json_type(payload, '$.results') = 'ARRAY'),
records AS (SELECT poll_id, polled_at, unnest(results) AS r, generate_subscripts(results, 1) AS position FROM valid),
readings AS (
  SELECT r->>'$.id_compteur' AS id_compteur, TRY_CAST(r->>'$.date' AS TIMESTAMPTZ) AS heure,
    r->>'$.nom_compteur' AS nom_compteur, TRY_CAST(r->>'$.comptage_horaire' AS BIGINT) AS passages,
    polled_at, poll_id, position
  FROM records WHERE regexp_matches(r->>'$.date', 'T.*(Z|[+-][0-9]{2}:?[0-9]{2})$'))
SELECT id_compteur, CAST(heure AS TIMESTAMP) AS heure, nom_compteur, passages
FROM readings
WHERE id_compteur IS NOT NULL AND heure IS NOT NULL AND passages IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_compteur, heure ORDER BY polled_at DESC, poll_id DESC, position DESC) = 1
