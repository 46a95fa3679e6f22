-- Every wide line with its status and values.
WITH split AS (
    SELECT line_id, line, regexp_extract_all(line, '[^\t-\r ]+') AS tokens FROM wide_lines
), parsed AS (
    SELECT *, [
        CAST(token AS DOUBLE) FOR token IN tokens[1:11]
        IF regexp_full_match(token, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(token AS DOUBLE))
    ] AS numbers
    FROM split
), checked AS (
    SELECT *, CASE WHEN len(numbers) = 11 THEN numbers END AS good,
        CASE
            WHEN regexp_matches(line, '[^\t-\r ]') IS NOT TRUE THEN 'blank'
            WHEN len(tokens) < 11 THEN 'too_few'
            WHEN len(numbers) < 11 THEN 'not_number'
            ELSE 'ok'
        END AS status
    FROM parsed
)
SELECT line_id, status,
    good[1] AS f0, good[2] AS f1, good[3] AS f2, good[4] AS f3,
    good[5] AS f4, good[6] AS f5, good[7] AS f6, good[8] AS f7,
    good[9] AS f8, good[10] AS f9, good[11] AS label
FROM checked
