-- Every non-blank labeled line with its status and values.
WITH cut AS (
    SELECT line_id, string_split(
        regexp_replace(regexp_extract(line, '^[^,]*,?[^,]*'), '^[\t-\r ]+|[\t-\r ]+$', '', 'g'), ','
    ) AS halves
    FROM labeled_lines WHERE regexp_matches(line, '[^\t-\r ]')
), split AS (
    SELECT line_id, list_concat(halves[1:1], string_split(halves[2], ' ')) AS tokens FROM cut
), parsed AS (
    SELECT *, [
        CAST(token AS DOUBLE) FOR token IN tokens[1:9]
        IF regexp_full_match(token, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(token AS DOUBLE))
    ] AS numbers
    FROM split
), checked AS (
    SELECT line_id, CASE WHEN len(tokens) = 9 AND len(numbers) = 9 THEN numbers END AS good FROM parsed
)
SELECT line_id, if(good IS NULL, 'bad', 'ok') AS status, good[1] AS label,
    good[2] AS f0, good[3] AS f1, good[4] AS f2, good[5] AS f3,
    good[6] AS f4, good[7] AS f5, good[8] AS f6, good[9] AS f7
FROM checked
