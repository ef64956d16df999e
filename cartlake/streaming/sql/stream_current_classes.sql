-- The newest record of each activity class among all good responses.
WITH judged AS (
    SELECT *,
           TRY_CAST(response_body AS JSON) AS body,
           http_status < 400 AND json_type(body) = 'ARRAY'
               AND list_has_all(['OBJECT'], json_type(body, '$[*]')) AS is_good
    FROM activity_responses
), records AS (
    SELECT *, generate_subscripts(body -> '$[*]', 1) AS record_no, unnest(body -> '$[*]') AS record
    FROM judged
    WHERE is_good
)
SELECT record ->> '$.id' AS id,
       record ->> '$.descricao' AS descricao,
       record ->> '$.grupo.id' AS grupo_id,
       record ->> '$.grupo.divisao.id' AS divisao_id,
       record ->> '$.grupo.divisao.secao.id' AS secao_id,
       response_id,
       load_date
FROM records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY load_date DESC, fetched_at DESC, response_id DESC, record_no DESC) = 1
