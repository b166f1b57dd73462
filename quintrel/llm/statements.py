"""DuckDB reference queries for the parts of `queries` expressible in plain SQL. The tests compare their results."""

CONVERSATION_DIGESTS_SQL = r"""
WITH plain AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
        '(<)(\\*(?:/?s>|\|(?:im_start|im_sep|im_end|image|audio|document|endoftext)\|>))|(\[)(\\*/?INST\])' AS control
    FROM conversations
), rendered AS (
    SELECT *, '<|im_start|>' || regexp_replace(role, control, '\1\3\\\2\4', 'g')
        || '<|im_sep|>' || regexp_replace(text, control, '\1\3\\\2\4', 'g') || '<|im_end|>' AS written
    FROM plain
), joined AS (
    SELECT conv_id, count(*) AS n_turns, sum(length(written))::BIGINT AS formatted_chars,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, written) AS transcript,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, written) AS trained
    FROM rendered GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(trained) AS loss_chars,
    sha256(trained) AS loss_sha256, formatted_chars
FROM joined
"""

BASE_QUALITY_RULES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(body, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), triples AS (
    SELECT doc, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM words WINDOW w AS (PARTITION BY doc ORDER BY place)
), repeated AS (
    SELECT doc, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, triple) > 1
), covered AS (
    SELECT doc, count(DISTINCT place + step) AS total FROM repeated, range(3) AS steps(step) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(total, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc)
"""

SITE_RULE_MATCHES_SQL = """
WITH rules(site, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
), parsed AS (
    SELECT page_id, parts.path,
        translate(parts.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM (SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages)
)
SELECT page_id, host, path, (
    SELECT max_by(site || prefix, length(site || prefix)) FROM rules
    WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
) AS rule
FROM parsed
"""
