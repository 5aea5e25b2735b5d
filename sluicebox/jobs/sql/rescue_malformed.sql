-- uses: file_lines
SELECT
    file_path,
    line_no,
    len(header)::INTEGER AS header_fields,
    len(fields)::INTEGER AS line_fields,
    line_text AS rescued_data
FROM file_lines
WHERE len(fields) <> len(header)
