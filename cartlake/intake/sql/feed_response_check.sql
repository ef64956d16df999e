-- Every response's verdict, and whether its date may be landed.
WITH judged AS (
    SELECT response_id,
           load_date,
           CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN regexp_full_match(coalesce(response_body, ''), '[ \t\r\n]*') THEN 'empty_body'
                WHEN body IS NULL THEN 'bad_json'
                WHEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
                    THEN 'ok'
                ELSE 'wrong_shape' END AS verdict,
           CASE WHEN verdict = 'ok' THEN json_array_length(body)::BIGINT END AS record_count
    FROM (SELECT *, TRY_CAST(response_body AS JSON) AS body FROM activity_responses)
)
SELECT *, bool_and(verdict = 'ok') OVER (PARTITION BY load_date) AS day_may_land
FROM judged
