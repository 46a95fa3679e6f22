-- The good measurement lines, numbered from 0 in reading order.
WITH split AS (
    SELECT line_id, line, string_split(line, ',') AS tokens FROM measure_lines
), parsed AS (
    SELECT *, [
        CAST(token AS DOUBLE) FOR token IN tokens[1:4]
        IF regexp_full_match(token, '[\t-\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*')
            AND isfinite(TRY_CAST(token AS DOUBLE))
    ] AS numbers
    FROM split
)
SELECT row_number() OVER (ORDER BY line_id) - 1 AS row_no,
    numbers[1] AS c0, numbers[2] AS c1, numbers[3] AS c2, numbers[4] AS c3
FROM parsed WHERE len(numbers) = 4
