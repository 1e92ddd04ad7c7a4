-- uses: snapshot_calendar
WITH states AS (
    SELECT id, snapshot_date, status, coalesce(location.url, '') AS location_url
    FROM character_snapshots
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY status, location_url) = 1
), runs AS (
    SELECT *,
        date_no - row_number() OVER (PARTITION BY id, status, location_url ORDER BY date_no) AS run
    FROM states JOIN snapshot_calendar USING (snapshot_date)
)
SELECT id, min(snapshot_date) AS valid_from, arg_max_null(next_date, date_no) AS valid_to,
    status, location_url, valid_to IS NULL AS is_current
FROM runs
GROUP BY id, status, location_url, run
