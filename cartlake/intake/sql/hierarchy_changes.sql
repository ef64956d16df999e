-- Activity classes that were added, removed, moved or renamed between two loads.
WITH classes AS (
    SELECT load_date,
           record ->> '$.id' AS class_id,
           list_sort(list(DISTINCT [
               record ->> '$.grupo.id',
               record ->> '$.grupo.divisao.id',
               record ->> '$.grupo.divisao.secao.id'])) AS places,
           list_sort(list(DISTINCT record ->> '$.descricao')) AS titles
    FROM (SELECT load_date, TRY_CAST(json_line AS JSON) AS record FROM activity_lines)
    WHERE class_id IS NOT NULL
    GROUP BY load_date, class_id
)
SELECT class_id,
       CASE WHEN a.class_id IS NULL THEN 'added'
            WHEN b.class_id IS NULL THEN 'removed'
            WHEN a.places IS DISTINCT FROM b.places THEN 'moved'
            WHEN a.titles IS DISTINCT FROM b.titles THEN 'renamed' END AS change_type
FROM (FROM classes WHERE load_date = DATE '2025-05-21') AS a
FULL JOIN (FROM classes WHERE load_date = DATE '2025-05-22') AS b USING (class_id)
WHERE change_type IS NOT NULL
