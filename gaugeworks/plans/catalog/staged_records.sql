-- The staged characters with their places in flat columns.
SELECT id, name, status, species, type, gender, origin.name AS origin_name,
    origin.url AS origin_url, location.name AS location_name, location.url AS location_url,
    image, episode AS episodes, url, created
FROM staged_characters
