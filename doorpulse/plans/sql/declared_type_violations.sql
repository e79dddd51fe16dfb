SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(value) - count(fitting) AS unparsable_count, count(*) FILTER (length(value) > max_length) AS overlong_count
FROM ${declared_fields}
WHERE flaw IS NULL
GROUP BY ALL
