WITH extracts AS (
    SELECT snapshot_date, count(*) AS records,
        count(*) FILTER (TRY_CAST(created AS TIMESTAMPTZ) IS NULL OR NOT regexp_full_match(
            created, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')) AS bad_records
    FROM character_snapshots
    GROUP BY snapshot_date
)
SELECT *, if(bad_records = 0, 'loaded', 'failed') AS outcome,
    coalesce(arg_max(records, snapshot_date) FILTER (bad_records = 0) OVER so_far, 0) AS table_rows,
    max(snapshot_date) FILTER (bad_records = 0) OVER so_far AS table_date
FROM extracts
WINDOW so_far AS (ORDER BY snapshot_date)
