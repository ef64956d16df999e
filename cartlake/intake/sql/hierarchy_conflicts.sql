-- Nodes whose copies give more than one name or parent within a load.
WITH levels AS (
    SELECT load_date,
           TRY_CAST(json_line AS JSON) AS c,
           c -> '$.grupo' AS g,
           g -> '$.divisao' AS d,
           d -> '$.secao' AS s
    FROM activity_lines
), mentions AS (
    SELECT load_date,
           c ->> '$.id' AS class_id,
           unnest(['classe', 'grupo', 'divisao', 'secao']) AS node_level,
           unnest([c, g, d, s]) ->> '$.id' AS node_id,
           unnest([c, g, d, s]) ->> '$.descricao' AS descricao,
           unnest([g, d, s, NULL]) ->> '$.id' AS parent_id
    FROM levels
)
SELECT load_date,
       node_level,
       node_id,
       field_name,
       count(DISTINCT given) AS variant_count,
       count(*) AS record_count
FROM mentions UNPIVOT INCLUDE NULLS (given FOR field_name IN (descricao, parent_id))
WHERE node_id IS NOT NULL
GROUP BY ALL
HAVING variant_count >= 2
