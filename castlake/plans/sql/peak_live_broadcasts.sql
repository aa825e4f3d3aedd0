WITH live AS (
    SELECT start_datetime AS s, end_datetime AS e FROM streams
    WHERE (end_datetime IS NULL OR end_datetime > start_datetime) AND start_datetime < TIMESTAMP '2026-01-01'),
days AS (
    SELECT UNNEST(generate_series((SELECT MIN(s)::DATE FROM live), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day),
instants AS (SELECT day::TIMESTAMP AS instant FROM days UNION SELECT s FROM live),
counted AS (
    SELECT instant, (SELECT COUNT(*) FROM live WHERE s <= instant AND (e IS NULL OR instant < e)) AS n FROM instants)
SELECT instant::DATE AS day, MAX(n) AS peak_count, ARG_MAX(instant, (n, -epoch_us(instant))) AS peak_at FROM counted GROUP BY instant::DATE
