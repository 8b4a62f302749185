"""DuckDB SQL reference implementations of the corpus queries, used to compute expected results in tests."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_ROWS = f"""split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split)"""


def _ngram_sql(width: int) -> str:
    frame = f"PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING"
    return f"string_agg(word, ' ') OVER ({frame})"


SUBSTRING_DEDUP = f"""WITH {_WORD_ROWS},
runs AS (SELECT *, {_ngram_sql(13)} AS run FROM words),
judged AS (SELECT *, place + 12 <= n AND min(doc_id) OVER (PARTITION BY run) < doc_id AS is_copy FROM runs),
marked AS (SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

EXACT_COPIES = r"""
WITH normal AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM normal WINDOW equal AS (PARTITION BY text)"""

NEAR_COPIES = f"""WITH RECURSIVE {_WORD_ROWS},
runs AS (SELECT *, translate({_ngram_sql(4)}, {_LOWER_CASE}) AS shingle FROM words),
shingles AS (SELECT DISTINCT doc_id, shingle FROM runs WHERE place + 3 <= n OR place = 1),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT overlap.doc_id, other_id FROM overlap JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
