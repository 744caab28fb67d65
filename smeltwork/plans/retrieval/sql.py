"""DuckDB reference SQL for the exact retrieval queries. Compares all pairs by brute force, so use small tables."""

from __future__ import annotations

from smeltwork.plans.documents.sql import CHUNKS, with_hashed_vector

IS_VALID_EMBEDDING = """coalesce(len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0, false)"""


def select_valid_embeddings(table: str) -> str:
    """Build a subquery for the distinct rows with a valid embedding, cast to a double array as `vector`."""
    return f"(SELECT DISTINCT *, embedding::DOUBLE[] AS vector FROM {table} WHERE {IS_VALID_EMBEDDING})"


def _cosine_score(left: str, right: str) -> str:
    return f"round(list_cosine_similarity({left}, {right}), 6)"


def _rank_by_score(relation: str, partition_by: str) -> str:
    return f"""(SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, chunk_id)::INT AS hit_rank
        FROM {relation})"""


RANKED_CHUNKS = _rank_by_score(
    f"""(SELECT question_id, c.* EXCLUDE (embedding, vector), {_cosine_score("q.vector", "c.vector")} AS score
    FROM {select_valid_embeddings("questions")} q, {select_valid_embeddings("chunk_vectors")} c)""",
    "question_id",
)

RANKED_WITHIN_DOCUMENT = _rank_by_score(
    f"""(SELECT ask_id, chunk_id, page_number, {_cosine_score("q.vector", "c.vector")} AS score
    FROM {select_valid_embeddings("document_questions")} q JOIN {select_valid_embeddings("chunk_vectors")} c USING (filename))""",
    "ask_id",
)


def _rank_by_hashing(algorithm: str) -> str:
    scored = f"""(SELECT question_id, chunk_id, chunk_text, {_cosine_score("q.sums", "c.sums")} AS score
        FROM {with_hashed_vector("questions", "question_text", algorithm)} q, {with_hashed_vector(CHUNKS, "chunk_text", algorithm)} c
        WHERE list_dot_product(q.sums, q.sums) > 0 AND list_dot_product(c.sums, c.sums) > 0)"""
    return _rank_by_score(scored, "question_id")


def _collect_hit_lists(algorithm: str, output_col: str) -> str:
    return f"""(SELECT question_id, coalesce(list(chunk_id ORDER BY hit_rank) FILTER (hit_rank <= 5), []) AS {output_col}
        FROM questions LEFT JOIN {_rank_by_hashing(algorithm)} USING (question_id) GROUP BY question_id)"""


_RANKED_BY_HASHING = _rank_by_hashing("md5")

_TERM_PATTERN = r"'[\p{L}\p{Nd}]+'"
_RANKED_BY_KEYWORDS = _rank_by_score(
    f"""(WITH texts AS (
        SELECT chunk_id, regexp_extract_all(chunk_text, {_TERM_PATTERN}) AS terms, count(*) OVER () AS n,
            len(terms) / avg(len(terms)) OVER () AS relative_length
        FROM {CHUNKS}),
    postings AS (
        SELECT *, count(*) AS f, count(*) OVER (PARTITION BY term) AS d
        FROM (SELECT chunk_id, n, relative_length, lower(unnest(terms)) AS term FROM texts)
        GROUP BY chunk_id, n, relative_length, term),
    asked AS (
        SELECT DISTINCT question_id, lower(unnest(regexp_extract_all(question_text, {_TERM_PATTERN}))) AS term FROM questions)
    SELECT question_id, chunk_id,
        round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative_length))), 6)
            AS score
    FROM asked JOIN postings USING (term) GROUP BY ALL)""",
    "question_id",
)

UNIT_VECTORS = """
    SELECT chunk_id, dim, status, norm,
        CASE WHEN norm NOT NULL
            THEN list_transform(vector, lambda x: if(norm = 0, x, x / norm))::FLOAT[] END AS embedding
    FROM (SELECT chunk_id, embedding::DOUBLE[] AS vector, len(embedding)::INT AS dim,
            CASE WHEN embedding IS NULL THEN 'missing'
                WHEN len(list_filter(embedding, lambda x: isfinite(x))) < dim THEN 'invalid'
                WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero'
                WHEN dim <> 384 THEN 'wrong_dim' ELSE 'ok' END AS status,
            CASE WHEN status NOT IN ('missing', 'invalid')
                THEN sqrt(coalesce(list_sum(list_transform(vector, lambda x: x * x)), 0)) END AS norm
        FROM chunk_vectors)"""

TOP_PASSAGES = f"SELECT question_id, hit_rank, chunk_id, score FROM {RANKED_CHUNKS} WHERE hit_rank <= 5"

_TOP_CHUNK_PER_DOCUMENT = f"""(SELECT * EXCLUDE (hit_rank) FROM {RANKED_CHUNKS}
    QUALIFY hit_rank = min(hit_rank) OVER (PARTITION BY question_id, filename))"""

TOP_DOCUMENTS = f"""
    SELECT question_id, hit_rank, filename, chunk_id, score
    FROM {_rank_by_score(_TOP_CHUNK_PER_DOCUMENT, "question_id")} WHERE hit_rank <= 5"""

TOP_PASSAGES_WITHIN_DOCUMENT = f"""
    SELECT ask_id, hit_rank, chunk_id, page_number, score FROM {RANKED_WITHIN_DOCUMENT} WHERE hit_rank <= 5"""

KEY_PASSAGES = f"""
    WITH elements AS (
        SELECT filename, generate_subscripts(vector, 1) AS i, unnest(vector) / norm AS x
        FROM (SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM {select_valid_embeddings("chunk_vectors")})),
    centres AS (
        SELECT filename, list(x ORDER BY i) AS centre FROM (SELECT filename, i, avg(x) AS x FROM elements GROUP BY ALL)
        GROUP BY filename HAVING bool_or(x <> 0)),
    scored AS (
        SELECT filename, chunk_id, {_cosine_score("centre", "vector")} AS score
        FROM centres JOIN {select_valid_embeddings("chunk_vectors")} USING (filename))
    SELECT filename, hit_rank, chunk_id, score FROM {_rank_by_score("scored", "filename")} WHERE hit_rank <= 3"""

MERGED_SPANS = f"""
    WITH hits AS (SELECT * FROM {RANKED_CHUNKS} WHERE hit_rank <= 5),
    covered AS (
        SELECT DISTINCT question_id, filename, page_number, unnest(range(c.start_word, c.end_word + 1)) AS word
        FROM hits JOIN chunk_vectors c USING (filename, page_number) WHERE abs(c.chunk_index - hits.chunk_index) <= 1),
    spans AS (
        SELECT question_id, filename, page_number, min(word)::INT AS start_word, max(word)::INT AS end_word
        FROM (SELECT *, word - row_number() OVER (PARTITION BY question_id, filename, page_number ORDER BY word) AS run
            FROM covered)
        GROUP BY question_id, filename, page_number, run)
    SELECT s.*, count(score)::INT AS n_hits, max(score) AS best_score
    FROM spans s LEFT JOIN hits h ON s.question_id = h.question_id AND s.filename = h.filename
        AND s.page_number = h.page_number AND h.start_word BETWEEN s.start_word AND s.end_word
    GROUP BY ALL"""

PASSAGES_WITHIN_BUDGET = f"""
    SELECT question_id, hit_rank, chunk_id, score,
        sum(word_count) OVER (PARTITION BY question_id ORDER BY hit_rank)::BIGINT AS words_so_far
    FROM {RANKED_CHUNKS} QUALIFY words_so_far <= 1000"""

TEXT_ANSWERS = f"""
    SELECT question_id, hit_rank, chunk_id, chunk_text, score FROM {_RANKED_BY_HASHING} WHERE hit_rank <= 5"""

MIGRATION_HIT_COMPARISON = f"""
    SELECT *, len(list_intersect(old_hits, new_hits))::INT AS n_shared
    FROM {_collect_hit_lists("md5", "old_hits")} JOIN {_collect_hit_lists("sha256", "new_hits")} USING (question_id)"""

KEYWORD_HITS = f"SELECT question_id, hit_rank, chunk_id, score FROM {_RANKED_BY_KEYWORDS} WHERE hit_rank <= 5"

FUSED_HITS = f"""
    WITH fused AS (
        SELECT question_id, chunk_id, v.hit_rank AS vector_rank, k.hit_rank AS keyword_rank,
            round(coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + keyword_rank), 0), 9) AS score
        FROM (SELECT * FROM {_RANKED_BY_HASHING} WHERE hit_rank <= 50) v
        FULL JOIN (SELECT * FROM {_RANKED_BY_KEYWORDS} WHERE hit_rank <= 50) k USING (question_id, chunk_id))
    SELECT question_id, hit_rank, chunk_id, vector_rank, keyword_rank, score
    FROM {_rank_by_score("fused", "question_id")} WHERE hit_rank <= 5"""

RANKING_QUALITY = f"""
    WITH verdicts AS (
        SELECT question_id, chunk_id, arg_max(relevant, label_id) AS relevant
        FROM relevance_labels WHERE relevant NOT NULL GROUP BY ALL),
    placed AS (
        SELECT question_id, relevant, row_number() OVER w AS place, sum(relevant::INT) OVER w AS found
        FROM verdicts JOIN {RANKED_CHUNKS} USING (question_id, chunk_id)
        WINDOW w AS (PARTITION BY question_id ORDER BY hit_rank))
    SELECT question_id, count(*) AS n_judged, count(*) FILTER (relevant) AS n_relevant,
        count(*) FILTER (relevant AND place <= 5) / 5 AS precision_at_5,
        coalesce(1 / min(place) FILTER (relevant), 0) AS reciprocal_rank,
        coalesce(avg(found / place) FILTER (relevant), 0) AS average_precision
    FROM placed GROUP BY question_id"""
