"""Brute-force DuckDB SQL reference implementations of the queries that don't use a model."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 1], ' ') FOR i IN range(1, greatest(len(words), 2))]) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        AS passage
    FROM words
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest(range(1, 6)) AS size FROM pieces
), occurrences AS (
    SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words FROM split
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), candidates AS MATERIALIZED (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1 AND f >= 100
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates own
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.a >= own.a
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), weakest AS (
    SELECT cuts.lang, phrase, a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[: k]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM weakest
QUALIFY rank <= 2000
"""

INFILLING_DIGESTS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || sha256('7:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(lines[1 : low], ''), '') AS prefix,
           coalesce(array_to_string(lines[low + 1 : high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1 :], ''), '') AS suffix,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form
           WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
           WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
           ELSE whole
       END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
