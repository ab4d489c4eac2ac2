"""DuckDB reference queries for the corpus queries that can be expressed in SQL."""

from basketlens.llm.stop_words import STOP_WORDS

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_STOP_WORDS_SQL = ", ".join(
    f"$${form}$$" for word in STOP_WORDS for form in (word, word.capitalize())
)

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
item_windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0),
text_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT width FROM items WHERE width > 0)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM text_windows JOIN item_windows USING (run)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found FROM hit_words GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^{_WHITESPACE_CHARS}]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY 1),
shared AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY 1, 2),
links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * common >= 75 * (one.n_shingles + other.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(origin) AS component_id,
    doc_id = min(origin) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""

TEXTS_WITHOUT_REPEATS = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
places AS (SELECT doc_id, data, unnest(range(octet_length(data) - 49)) AS place FROM texts),
windows AS (SELECT doc_id, place, data[place + 1:place + 50] AS content FROM places),
owners AS (SELECT content, min(doc_id) AS earliest FROM windows GROUP BY 1 HAVING max(doc_id) > earliest),
repeats AS (
    SELECT doc_id, place, lag(place + 50) OVER (PARTITION BY doc_id ORDER BY place) AS covered
    FROM windows JOIN owners USING (content) WHERE doc_id > earliest),
cuts AS (
    SELECT doc_id, max(place) + 50 AS last_cut,
        list([coalesce(covered, 0), place] ORDER BY place) FILTER (covered IS NULL OR place > covered) AS gaps
    FROM repeats GROUP BY 1),
remains AS (
    SELECT doc_id, octet_length(data) AS n_bytes, coalesce(len(gaps), 0) AS n_spans,
        unhex(coalesce(array_to_string([hex(data[gap[1] + 1:gap[2]]) FOR gap IN gaps], ''), ''))
            || data[coalesce(last_cut, 0) + 1:octet_length(data)] AS remainder
    FROM texts LEFT JOIN cuts USING (doc_id))
SELECT doc_id, n_bytes, n_bytes - octet_length(remainder) AS n_removed, n_spans, sha256(remainder) AS kept_sha256
FROM remains"""

RULE_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^{_WHITESPACE_CHARS}]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^{_WHITESPACE_CHARS}]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
        unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS run
    FROM texts),
twins AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM twins) GROUP BY 1),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[{_WHITESPACE_CHARS}]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        nullif(n_words, 0) AS per_word, nullif(len(lines), 0) AS per_line,
        length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
        len([word FOR word IN words IF list_contains([{_STOP_WORDS_SQL}], word)]) AS n_stop_words,
        len([line FOR line IN lines IF regexp_matches(line, '^[{_WHITESPACE_CHARS}]*[-*•‣◦]')]) AS n_bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[{_WHITESPACE_CHARS}]*$')]) AS n_ellipses
    FROM texts LEFT JOIN repeats USING (doc_id)),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 20, 'too_short', NULL),
        if(n_repeat_words / per_word > 0.3, 'repeated_passages', NULL),
        if(word_chars / per_word NOT BETWEEN 2.5 AND 12, 'odd_word_length', NULL),
        if(n_symbols / per_word > 0.1, 'many_symbols', NULL),
        if(n_stop_words / per_word < 0.04, 'few_stop_words', NULL),
        if(n_letters / nullif(word_chars, 0) < 0.6, 'few_letters', NULL),
        if(n_capitals / nullif(n_letters, 0) > 0.5, 'shouting', NULL),
        if(n_dup_lines / per_line > 0.3, 'duplicate_lines', NULL),
        if(n_bullets / per_line > 0.9, 'bullet_list', NULL),
        if(n_ellipses / per_line > 0.3, 'cut_off_lines', NULL)) AS failed_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged"""
