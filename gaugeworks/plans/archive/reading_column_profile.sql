-- uses: measure_values
SELECT m.measure, count(v.measure) - count(value) AS null_count,
    count(value) - count(finite) AS non_finite_count, count(finite) AS finite_count,
    count(DISTINCT finite) AS distinct_count, min(finite) AS min_value, max(finite) AS max_value,
    avg(finite) AS mean_value, median(finite) AS median_value, stddev_samp(finite) AS stddev_value
FROM (SELECT unnest(['co', 'humidity', 'lpg', 'smoke', 'temp']) AS measure) m
LEFT JOIN (SELECT *, if(isfinite(value), value, NULL) AS finite FROM measure_values) v
    ON m.measure = v.measure
GROUP BY m.measure
