-- File names that were received more than once.
SELECT table_name,
       file_name,
       count(*) AS receipt_count,
       count(DISTINCT [csv_text]) AS version_count,
       min(file_id) AS first_file_id,
       max(file_id) AS last_file_id
FROM csv_files
GROUP BY table_name, file_name
HAVING count(*) > 1
