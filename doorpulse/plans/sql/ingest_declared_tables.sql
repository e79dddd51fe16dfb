SELECT table_name, coalesce(trouble, if(broken_key, 'rejected', 'loaded')) AS load_status,
       if(trouble IS NULL, t.file_rows, NULL) AS file_rows, if(trouble IS NULL, t.file_columns, NULL) AS file_columns,
       if(trouble IS NULL, t.empty_rows, NULL) AS empty_rows, if(trouble IS NULL, t.dropped_rows, NULL) AS dropped_rows,
       if(load_status = 'loaded', t.file_rows - t.empty_rows - t.dropped_rows, NULL) AS stored_rows,
       if(load_status = 'loaded', t.file_columns, NULL) AS stored_columns
FROM ${delivered_tables} t
