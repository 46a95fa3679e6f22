-- Every non-blank line of the x-y files with its position, status and values.
WITH bodies AS (
    SELECT file_name, regexp_split_to_array(body, '\r\n|\r|\n') AS lines FROM xy_files
), split AS (
    SELECT file_name, generate_subscripts(lines, 1) AS line_no,
        regexp_extract_all(unnest(lines), '[^\t-\r ]+') AS tokens
    FROM bodies
), parsed AS (
    SELECT *, [
        CAST(token AS DOUBLE) FOR token IN tokens[1:2]
        IF regexp_full_match(token, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(token AS DOUBLE))
    ] AS numbers
    FROM split
), checked AS (
    SELECT *, CASE WHEN len(numbers) = 2 THEN numbers END AS good,
        CASE
            WHEN len(tokens) < 2 THEN 'too_few'
            WHEN len(numbers) < 2 THEN 'not_number'
            ELSE 'ok'
        END AS status
    FROM parsed
)
SELECT file_name, line_no, status, good[1] AS x, good[2] AS y FROM checked WHERE len(tokens) > 0
