-- uses: checked_records
SELECT fetch_id, "position", bad_field,
    coalesce(array_to_string(list_sort(list_distinct(list_filter(json_keys(r), lambda k: k NOT IN (
        'id', 'name', 'status', 'species', 'type', 'gender', 'origin', 'location', 'image',
        'episode', 'url', 'created')))), ','), '') AS extra_keys
FROM checked_records
