SELECT table_name, array_to_string([coalesce(part, '(NULL)') FOR part IN key_parts], '|') AS key_text,
       CASE WHEN list_count(key_parts) < len(key_parts) THEN 'null_key' ELSE 'repeated_key' END AS violation,
       count(*) AS row_count, count(*) - 1 AS extra_rows
FROM ${delivered_rows}
WHERE flaw IS NULL AND key_parts IS NOT NULL
GROUP BY table_name, key_parts
HAVING row_count > 1 OR violation = 'null_key'
