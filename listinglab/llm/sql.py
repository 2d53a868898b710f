"""DuckDB reference implementations of the corpus queries that can be fully expressed in SQL."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_LOWERED = f"translate(coalesce(text, ''), '{_ALPHABET.upper()}', '{_ALPHABET}')"

QUALITY_VERDICTS = f"""
WITH split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
        range(3) steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(body) - length(regexp_replace(body, {_WORD}, '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        base_failed OR 10 * n_symbols > word_chars OR 2 * n_dup_lines > len(lines) AS failed, host
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS pages, avg(failed::INT) AS rate
    FROM measured WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT avg(rate) AS mean, avg(1 / pages) AS chance,
        (var_samp(rate) / (mean * (1 - mean)) - chance) / (1 - chance) AS correlation,
        CASE WHEN var_samp(rate) > 0 AND chance < 1
            THEN greatest(2, 1 / greatest(correlation, 1 / (1e6 + 1)) - 1) ELSE 2 END AS strength
    FROM hosts
), shrunk AS (
    SELECT host, (pages * rate + strength * mean) / (pages + strength) AS host_failure_rate
    FROM hosts, prior
)
SELECT measured.* EXCLUDE (failed, host),
    NOT failed AND coalesce(host_failure_rate, 0) <= 0.5 AS kept, failed, host, host_failure_rate
FROM measured LEFT JOIN shrunk USING (host)
"""

JACCARD_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start + 1 : start + 5], ' ')
        FOR start IN range(greatest(len(words) - 4, sign(len(words))))
    ]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b
    )
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

# Bytes are hex-encoded because DuckDB strings must be valid UTF-8.
REPEATED_PASSAGES = """
WITH bytes AS (
    SELECT doc_id, unnest([
        {'place': place, 'byte': substring(digits, 2 * place + 1, 2),
            'passage': if(2 * place + 400 <= strlen(digits),
                md5_number(substring(digits, 2 * place + 1, 400)), NULL)}
        FOR place IN range(strlen(digits) // 2)
    ], recursive := true)
    FROM (SELECT doc_id, hex(encode(text)) AS digits FROM documents)
), marked AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS goes
    FROM (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS recurs FROM bytes)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed,
    count(*) FILTER (goes AND NOT continues) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), '')))
        AS kept_sha256
FROM documents
LEFT JOIN (
    SELECT *, lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS continues FROM marked
) USING (doc_id)
GROUP BY doc_id
"""
