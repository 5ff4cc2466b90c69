"""DuckDB reference queries for the results, or result columns, that can be expressed exactly in SQL."""

TOP_K_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM pairs
QUALIFY rank <= 20
"""

LONGEST_URL_RULES_SQL = """
WITH rules(host, path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
"""

EXACT_DUPLICATES_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM contents
"""

_WORDS_SQL = r"""
SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
) AS words
FROM documents
"""

BIGRAM_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id,
            unnest([array_to_string(words[i:i + 1], ' ') FOR i IN range(1, greatest(2, len(words)))]) AS shingle
        FROM ({_WORDS_SQL}) WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

# DuckDB has no built-in CRC-32, so compute it bit by bit with the reflected polynomial 0xEDB88320.
_ID_CRC32_SQL = """
xor(4294967295, list_reduce(
    flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * 3988292384),
    4294967295::BIGINT
))
"""

ADD_ONE_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token
    FROM (SELECT *, {_ID_CRC32_SQL} % 7 = 2 AS held_out FROM ({_WORDS_SQL}))
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""


def build_trie_nodes_sql(paths_relation: str) -> str:
    """Build the prefix trie query for a relation with ``conv_id`` and ``turns``, a list of [role, text] pairs."""
    return rf"""
    WITH members AS MATERIALIZED (
        SELECT conv_id AS member, depth, depth = len(turns) AS ends,
            min(conv_id) OVER (PARTITION BY turns[:depth]) AS conv_id,
            coalesce(len(regexp_extract_all(turns[depth][2], '[^\x20\x09-\x0D]+')), 0) AS n_words
        FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM {paths_relation})
    ), nodes AS MATERIALIZED (
        SELECT own.conv_id, own.depth, min(above.conv_id) AS parent_conv_id, count(*) AS n_convs,
            bool_and(own.ends) AS is_leaf, (count(*) - 1) * min(own.n_words) AS saved,
            sha256(coalesce(string_agg(own.member, ',' ORDER BY own.member) FILTER (own.ends), '')) AS ends_sha256
        FROM members own LEFT JOIN members above ON above.member = own.member AND above.depth = own.depth - 1
        GROUP BY own.conv_id, own.depth
    ), subtrees AS (
        SELECT top.conv_id, top.depth, count_if(below.depth = top.depth + 1)::BIGINT AS n_children,
            count_if(below.is_leaf)::BIGINT AS n_leaves, sum(below.saved)::BIGINT AS saved_tokens
        FROM nodes below JOIN members top ON top.member = below.conv_id AND top.depth <= below.depth
        GROUP BY top.conv_id, top.depth
    )
    SELECT conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256
    FROM nodes JOIN subtrees USING (conv_id, depth)"""


TRIE_NODES_SQL = build_trie_nodes_sql("""(
    SELECT conv_id, list([coalesce(role, ''), coalesce(text, '')] ORDER BY turn NULLS FIRST) AS turns
    FROM conversations GROUP BY conv_id)""")


def build_hard_negatives_sql(embeddings_relation: str) -> str:
    """Build a brute-force hard-negative triplet query over labelled embeddings, using every 100th ID as an anchor."""
    return f"""
    WITH usable AS MATERIALIZED (
        SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM {embeddings_relation}
        WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS MATERIALIZED (
        SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_positive,
            list_dot_product(anchor.vector, other.vector)::BIGINT AS score
        FROM usable anchor, usable other WHERE anchor.vec_id % 100 = 0 AND anchor.vec_id <> other.vec_id
    ), positives AS (
        SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE is_positive
        QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
    )
    SELECT anchor_id, positive_id,
        row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT AS rank,
        vec_id AS negative_id, positive_score, score AS negative_score
    FROM positives JOIN scored USING (anchor_id)
    WHERE NOT is_positive AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score
    QUALIFY rank <= 5"""


HARD_NEGATIVE_TRIPLETS_SQL = build_hard_negatives_sql("embeddings")
