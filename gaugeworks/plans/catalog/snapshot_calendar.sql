-- The dates of the extracts, numbered, each with the one after it.
SELECT snapshot_date, row_number() OVER in_order AS date_no,
    lead(snapshot_date) OVER in_order AS next_date
FROM (SELECT DISTINCT snapshot_date FROM character_snapshots)
WINDOW in_order AS (ORDER BY snapshot_date)
