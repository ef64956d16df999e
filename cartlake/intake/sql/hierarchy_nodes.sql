-- The nodes of all four levels, with their most frequent parent and name.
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
), counted AS (
    SELECT *,
           count(parent_id) OVER (PARTITION BY node_level, node_id, parent_id) AS parent_votes,
           count(descricao) OVER (PARTITION BY node_level, node_id, descricao) AS name_votes
    FROM mentions
    WHERE load_date = DATE '2025-05-22' AND node_id IS NOT NULL
)
SELECT node_level,
       node_id,
       first(parent_id ORDER BY parent_votes DESC, parent_id) AS parent_id,
       first(descricao ORDER BY name_votes DESC, descricao) AS descricao,
       count(DISTINCT class_id) AS class_count
FROM counted
GROUP BY node_level, node_id
