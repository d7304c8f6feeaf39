WITH r AS (
    SELECT poll_id, feed, polled_at,
        CASE WHEN NOT coalesce(json_valid(payload), false) THEN 'invalid_json'
             WHEN coalesce(json_type(payload, '$.results'), '') <> 'ARRAY' THEN 'no_results'
             WHEN json_array_length(payload, '$.results') = 0 THEN 'empty_results' END AS reason
    FROM feed_polls
)
SELECT poll_id, any_value(feed) AS feed, any_value(polled_at) AS polled_at, any_value(reason) AS reason,
    count(*) AS copies
FROM r GROUP BY poll_id HAVING any_value(reason) IS NOT NULL
