"""Brute-force reference implementations of the corpus jobs in DuckDB SQL."""

_COMPONENTS_CTE = """
reach(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT id, second FROM reach JOIN links ON other = first
), components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

DOCUMENT_CLUSTERS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT id, array_to_string(words[place : place + 4], ' ') AS shingle
    FROM split, unnest(generate_series(1, greatest(len(words) - 4, least(len(words), 1)))) AS places(place)
), nodes AS (
    SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id
), links AS (
    SELECT first, second
    FROM (SELECT a.id AS first, b.id AS second, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN nodes a ON a.id = first JOIN nodes b ON b.id = second
    WHERE 100 * common >= 85 * (a.size + b.size - common)
), {_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)"""

VECTOR_CLUSTERS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector, label FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS (
    SELECT a.id AS first, b.id AS second FROM usable a JOIN usable b USING (label)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), {_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE first = id) AS n_links, component_id,
       id = component_id AS kept
FROM components"""

RESPONSES_AND_REVISITS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), paired AS (
    SELECT *, nullif(min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest), page_id)
              AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type,
       refers_to
FROM paired"""

BASE_PHRASE_POSITIONS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), found AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND lead(word) OVER reading = 'by' THEN 'cc-by'
        WHEN word = 'general' AND lead(word) OVER reading = 'public'
             AND lead(word, 2) OVER reading = 'license' THEN 'gpl'
        WHEN word = 'all' AND lead(word) OVER reading = 'rights'
             AND lead(word, 2) OVER reading = 'reserved' THEN 'reserved' END AS label
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id) GROUP BY doc_id, n_words"""


_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _kmeans_round_sql(round_no: int) -> str:
    """Build the CTEs for one k-means iteration: assign the nearest centroids, then update the codebooks."""
    return f"""
nearest_{round_no} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS error
    FROM components JOIN codebooks_{round_no} USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
), codebooks_{round_no + 1} AS MATERIALIZED (
    SELECT part, place, entry, coalesce(floor(sum(value) / count(value))::BIGINT, centre) AS centre
    FROM codebooks_{round_no} LEFT JOIN (FROM nearest_{round_no} JOIN components USING (vec_id, part))
        USING (part, place, entry)
    GROUP BY part, place, entry, centre
)"""


VECTOR_CODES = f"""
WITH usable AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS seniority FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, place, 8 * place // len(embedding) AS part,
           floor(4096 * embedding[place + 1]::DOUBLE)::BIGINT AS value
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM usable)
), codebooks_0 AS (
    SELECT part, place, seniority AS entry, value AS centre
    FROM components JOIN usable USING (vec_id) WHERE seniority < 16
), {",".join(map(_kmeans_round_sql, range(7)))}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(error)::BIGINT AS error,
       (sum(sum(error)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM codebooks_6) AS codebooks_sha256
FROM nearest_6 JOIN usable USING (vec_id) GROUP BY vec_id, label"""

# Water-filling: sources hit the repeat cap in order of size / weight. The level is the max over all cutoffs.
SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_EXPR}) AS size FROM documents), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER stopping - source_size))
           / (sum(weight) OVER () - sum(weight) OVER stopping + weight) AS level
    FROM sources WINDOW stopping AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

DOCUMENT_WORDS = f"SELECT doc_id, {_WORDS_EXPR} AS words FROM documents"


def run_report(words_query: str) -> str:
    """Build the periodic run report query. Runs repeat at least six words, so equal 6-grams give all periods."""
    return f"""
WITH split AS MATERIALIZED ({words_query}), placed AS MATERIALIZED (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), passages AS MATERIALIZED (
    SELECT doc_id, place, string_agg(word, ' ') OVER six AS passage FROM placed
    WINDOW six AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
    QUALIFY count(*) OVER six = 6
), stretches AS (
    SELECT doc_id, min(place) AS start, count(*) + 5 + period AS length, period
    FROM (SELECT doc_id, a.place, b.place - a.place AS period,
                 a.place - row_number() OVER (PARTITION BY doc_id, period ORDER BY a.place) AS stretch
          FROM passages a JOIN passages b USING (doc_id, passage) WHERE a.place < b.place)
    GROUP BY doc_id, period, stretch
), runs AS MATERIALIZED (
    SELECT doc_id, start, length, min(period) AS period FROM stretches
    WHERE length >= greatest(12, 2 * period) GROUP BY ALL
), listed AS (
    SELECT doc_id, count(*) AS n_runs, first(runs ORDER BY length DESC, start, period) AS longest,
           string_agg(concat(start, ',', length, ',', period, chr(10)), '' ORDER BY start, period) AS lines
    FROM runs GROUP BY doc_id
), collapsed AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS text FROM placed
    ANTI JOIN (SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_runs, 0) AS n_runs, longest.start, longest.length, longest.period,
       1000 * longest.length // longest.period AS exponent_milli,
       sha256(coalesce(lines, '')) AS runs_sha256, sha256(coalesce(text, '')) AS collapsed_sha256
FROM split LEFT JOIN listed USING (doc_id) LEFT JOIN collapsed USING (doc_id)"""


PERIODIC_RUNS = run_report(DOCUMENT_WORDS)


def transcript_digests(turns_query: str) -> str:
    return rf"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM ({turns_query})
), numbered AS (
    SELECT *, row_number() OVER in_order AS place, role IS DISTINCT FROM lag(role) OVER in_order AS opens_block
    FROM turns WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
       CAST(sum(IF(role = 'assistant', length(text), 0)) AS bigint) AS loss_chars,
       sha256(string_agg(IF(role = 'assistant', text, ''), '' ORDER BY place)) AS loss_sha256,
       CAST(sum(length(text) + len(regexp_extract_all(text, '<\\*\|'))
                + IF(opens_block, length('<|im_start|>' || role || '<|im_end|>') + 2, length('<|im_sep|>')))
            AS bigint) AS formatted_chars
FROM numbered GROUP BY conv_id"""


CONVERSATION_DIGESTS = transcript_digests("FROM conversations")
