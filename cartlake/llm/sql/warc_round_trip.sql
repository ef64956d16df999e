WITH captures AS (
  SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
         max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
  FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substring('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                                  ('0b' || substring(bits, 5 * digit + 1, 5))::INT + 1, 1)
                        FOR digit IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM captures
