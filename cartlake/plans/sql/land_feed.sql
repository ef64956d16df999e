-- The nested records of the dates whose responses are all good.
WITH judged AS (
    SELECT *,
           TRY_CAST(response_body AS JSON) AS body,
           http_status < 400 AND json_type(body) = 'ARRAY'
               AND list_has_all(['OBJECT'], json_type(body, '$[*]')) AS is_good
    FROM activity_responses
), records AS (
    SELECT load_date, unnest(body -> '$[*]') AS record
    FROM judged
    WHERE load_date NOT IN (SELECT load_date FROM judged WHERE is_good IS NOT TRUE)
), levels AS (
    SELECT *, record -> '$.grupo' AS g, g -> '$.divisao' AS d, d -> '$.secao' AS s FROM records
)
SELECT record ->> '$.id' AS id,
       record ->> '$.descricao' AS descricao,
       record ->> '$.observacoes' AS observacoes,
       CASE WHEN json_type(g) = 'OBJECT' THEN {
           id: g ->> '$.id',
           descricao: g ->> '$.descricao',
           observacoes: g ->> '$.observacoes',
           divisao: CASE WHEN json_type(d) = 'OBJECT' THEN {
               id: d ->> '$.id',
               descricao: d ->> '$.descricao',
               observacoes: d ->> '$.observacoes',
               secao: CASE WHEN json_type(s) = 'OBJECT' THEN {
                   id: s ->> '$.id',
                   descricao: s ->> '$.descricao',
                   observacoes: s ->> '$.observacoes'
               } END
           } END
       } END AS grupo,
       strftime(load_date, '%Y') AS "YEAR",
       strftime(load_date, '%m') AS "MONTH",
       strftime(load_date, '%d') AS "DAY"
FROM levels
