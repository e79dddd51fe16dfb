SELECT line_id, table_name, file_name, line_no, line_text, upload_date, flaw,
       map_from_entries(list((column_name, fitting))) AS field,
       string_agg(column_name, ',' ORDER BY column_no) FILTER (mandatory AND fitting IS NULL AND flaw IS NULL)
           AS missing_columns,
       coalesce(flaw, CASE WHEN missing_columns IS NOT NULL THEN 'missing_mandatory' END) AS reason,
       list(value ORDER BY column_no) FILTER (in_key) AS key_parts
FROM ${declared_fields}
GROUP BY 1, 2, 3, 4, 5, 6, 7
