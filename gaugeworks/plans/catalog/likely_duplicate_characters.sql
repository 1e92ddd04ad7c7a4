-- Names are one edit apart if they agree before and after a gap of at most one character.
WITH names AS (
    SELECT DISTINCT id, species, coalesce(origin.url, '') AS origin,
        trim(regexp_replace(lower(name), '[ \t\n\r]+', ' ', 'g'), ' ') AS text
    FROM staged_characters
), gaps AS (
    SELECT id, species, origin, text, left(text, cut) AS head,
        unnest([substr(text, cut + 1), substr(text, cut + 2)]) AS tail
    FROM (SELECT *, unnest(generate_series(0, length(text))) AS cut FROM names WHERE text <> '')
)
SELECT a.id AS id_a, b.id AS id_b, min((a.text <> b.text)::INT) AS distance
FROM gaps a JOIN gaps b USING (species, origin, head, tail)
WHERE a.id < b.id
GROUP BY 1, 2
