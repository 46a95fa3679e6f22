-- The fields of the first ten measurement lines.
WITH records AS (
    SELECT line_id, string_split(line, ',') AS tokens
    FROM measure_lines WHERE line IS NOT NULL ORDER BY line_id LIMIT 10
)
SELECT line_id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS field_no, unnest(tokens) AS token
FROM records
