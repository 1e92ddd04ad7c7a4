-- uses: good_lines
SELECT * EXCLUDE (file_id, line_no, ts) FROM good_lines
