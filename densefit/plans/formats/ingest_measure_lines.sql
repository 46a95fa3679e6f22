-- Every measurement line with its status and values; good lines numbered from 0.
WITH split AS (
    SELECT line_id, line, string_split(line, ',') AS tokens FROM measure_lines
), parsed AS (
    SELECT *, [
        CAST(token AS DOUBLE) FOR token IN tokens[1:4]
        IF regexp_full_match(token, '[\t-\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*')
            AND isfinite(TRY_CAST(token AS DOUBLE))
    ] AS numbers
    FROM split
), checked AS (
    SELECT *, CASE WHEN len(numbers) = 4 THEN numbers END AS good,
        CASE
            WHEN regexp_matches(line, '[^\t-\r ]') IS NOT TRUE THEN 'blank'
            WHEN len(tokens) < 4 THEN 'too_few'
            WHEN len(numbers) < 4 THEN 'not_number'
            ELSE 'ok'
        END AS status
    FROM parsed
)
SELECT line_id, CAST(coalesce(len(tokens), 0) AS INTEGER) AS n_fields, status,
    CASE WHEN status = 'ok' THEN row_number() OVER (PARTITION BY status ORDER BY line_id) - 1 END AS row_no,
    good[1] AS f0, good[2] AS f1, good[3] AS f2, good[4] AS f3
FROM checked
