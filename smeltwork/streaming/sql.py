"""DuckDB reference queries over the input tables for the final output of streams with no batch equivalent."""

from smeltwork.plans.retrieval.sql import (
    IS_VALID_EMBEDDING,
    RANKED_CHUNKS,
    RANKED_WITHIN_DOCUMENT,
)
from smeltwork.plans.tabular.sql import (
    FIELDS,
    IS_COMPLETE,
    IS_GOLD,
    NUMERIC_COLUMNS,
    encode_flags,
    iso_date,
)

DISTINCT_GOLD = f"""
    SELECT t, person_id, rec_date, {NUMERIC_COLUMNS}, {encode_flags("DOUBLE")}
    FROM (SELECT DISTINCT t, {FIELDS} FROM person_records WHERE {IS_GOLD})"""

DAILY_QUALITY = f"""
    SELECT rec_day, count(*) AS n_rows, count(*) FILTER (NOT {IS_COMPLETE}) AS n_incomplete,
        count(*) FILTER ({IS_COMPLETE} AND NOT {IS_GOLD}) AS n_outliers, count(*) FILTER ({IS_GOLD}) AS n_kept,
        count(*) FILTER (make_timestamp(epoch_us(arrived_at))::DATE - rec_day > 7) AS n_late
    FROM (SELECT *, {iso_date("rec_date")} AS rec_day FROM person_records)
    WHERE rec_day NOT NULL GROUP BY rec_day"""

READER_ANSWERS = f"""
    SELECT ask_id, asked_at,
        CASE WHEN NOT is_usable THEN 'bad_question' WHEN chunk_id IS NULL THEN 'no_passages'
            ELSE 'answered' END AS status, chunk_id, score
    FROM (SELECT DISTINCT ask_id, asked_at, {IS_VALID_EMBEDDING} AS is_usable FROM document_questions)
    LEFT JOIN (SELECT * FROM {RANKED_WITHIN_DOCUMENT} WHERE hit_rank = 1) USING (ask_id)"""

STANDING_HITS = f"""
    SELECT question_id, hit_rank, chunk_id, score,
        count(*) FILTER (score >= 0.7) OVER (PARTITION BY question_id) AS n_strong
    FROM {RANKED_CHUNKS} QUALIFY hit_rank <= 5"""
