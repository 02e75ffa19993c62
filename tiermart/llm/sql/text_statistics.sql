WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 7)) AS start,
        unnest(list_transform(range(len(words) - 7),
            lambda i: array_to_string(words[i + 1:i + 8], ' '))) AS passage
    FROM split
),
repeated AS (
    SELECT doc_id, unnest(range(start, start + 8)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
),
covered AS (SELECT doc_id, count(DISTINCT place) AS places FROM repeated GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
