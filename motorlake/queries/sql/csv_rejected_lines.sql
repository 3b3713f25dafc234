-- uses: csv_fields
SELECT source, file_name, line_no, line_text, reason FROM csv_fields WHERE reason IS NOT NULL
