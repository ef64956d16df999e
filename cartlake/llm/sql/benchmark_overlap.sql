WITH texts AS (
  SELECT is_item, id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), phrases AS (
  SELECT id AS item_id, least(len(words), 10) AS width,
         array_to_string(words[place:place + 9], ' ') AS phrase
  FROM texts, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS places(place)
  WHERE is_item AND len(words) > 0
), runs AS (
  SELECT id AS doc_id, place,
         list(word) OVER (PARTITION BY id ORDER BY place
                          ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
  FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts WHERE NOT is_item)
), windows AS (
  SELECT doc_id, place, array_to_string(ahead[:width], ' ') AS phrase
  FROM runs, (SELECT DISTINCT width FROM phrases)
), hits AS (
  SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
  FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
        FROM windows JOIN phrases USING (phrase))
  GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
