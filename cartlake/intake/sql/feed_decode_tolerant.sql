-- The flat records of all good responses.
WITH judged AS (
    SELECT *,
           TRY_CAST(response_body AS JSON) AS body,
           http_status < 400 AND json_type(body) = 'ARRAY'
               AND list_has_all(['OBJECT'], json_type(body, '$[*]')) AS is_good
    FROM activity_responses
), records AS (
    SELECT response_id,
           generate_subscripts(body -> '$[*]', 1)::INTEGER AS record_no,
           load_date,
           unnest(body -> '$[*]') AS record
    FROM judged
    WHERE is_good
)
SELECT response_id,
       record_no,
       load_date,
       record ->> '$.id' AS id,
       record ->> '$.descricao' AS descricao,
       record ->> '$.observacoes' AS observacoes,
       record ->> '$.grupo.id' AS grupo_id,
       record ->> '$.grupo.descricao' AS grupo_descricao,
       record ->> '$.grupo.observacoes' AS grupo_observacoes,
       record ->> '$.grupo.divisao.id' AS divisao_id,
       record ->> '$.grupo.divisao.descricao' AS divisao_descricao,
       record ->> '$.grupo.divisao.observacoes' AS divisao_observacoes,
       record ->> '$.grupo.divisao.secao.id' AS secao_id,
       record ->> '$.grupo.divisao.secao.descricao' AS secao_descricao,
       record ->> '$.grupo.divisao.secao.observacoes' AS secao_observacoes
FROM records
