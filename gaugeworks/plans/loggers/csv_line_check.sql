-- uses: checked_lines
SELECT file_id, line_no, verdict FROM checked_lines
