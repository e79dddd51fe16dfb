SELECT line_id, table_name, file_name, line_no, line_text, reason, missing_columns
FROM ${delivered_rows}
WHERE reason IS NOT NULL
