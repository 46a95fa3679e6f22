WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang
), occurrences AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM split, range(1, 5) sizes(size)
), frequent AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS f
    FROM occurrences GROUP BY lang, words HAVING count(*) >= 30
), cuts AS (
    SELECT lang, phrase, f AS a, k, words[:k] AS head, words[k + 1:] AS tail
    FROM frequent, range(1, 4) places(k) WHERE k < len(words)
), scored AS (
    SELECT c.lang, c.phrase, a, h.f AS l, t.f AS r, (2000000::HUGEINT * a // (h.f + t.f))::BIGINT AS score
    FROM cuts c
    JOIN frequent h ON h.lang = c.lang AND h.words = c.head
    JOIN frequent t ON t.lang = c.lang AND t.words = c.tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), held AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, f
    FROM frequent, range(1, 5) starts(i), range(1, 5) ends(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored s JOIN totals USING (lang)
WHERE NOT EXISTS (FROM held WHERE held.lang = s.lang AND held.phrase = s.phrase AND 100 * held.f >= 80 * s.a)
QUALIFY rank <= 2000
