-- Every CSV line with its verdict, its fields as text and those fields that are numbers.
WITH split AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda f: if(f LIKE '"%',
            replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(f, '^"(?:[^"]|"")*"?', ''),
            f)) AS fields
    FROM sensor_csv_lines
)
SELECT *,
    list_transform(fields, lambda f: if(
        regexp_full_match(f, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *'),
        TRY_CAST(f AS DOUBLE), NULL)) AS numbers,
    round_even(numbers[1] * 1000, 0) AS millis,
    CASE WHEN line_no = 1 THEN 'header'
        WHEN len(fields) < 9 THEN 'short'
        WHEN (millis BETWEEN 0 AND 253402300799999) IS NOT TRUE THEN 'time'
        WHEN list_count(list_select(numbers, [3, 4, 6, 8, 9])) < 5 THEN 'number'
        ELSE 'good' END AS verdict
FROM split
