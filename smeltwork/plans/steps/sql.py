"""DuckDB reference SQL for the single-step queries, computed from the input tables."""

from smeltwork.plans.documents.sql import (
    CHUNKS,
    DECODED_PAGES,
    IS_PAPER,
    clean_pages,
    with_embedding,
    words,
)
from smeltwork.plans.retrieval.sql import select_valid_embeddings
from smeltwork.plans.tabular import sql as tabular

_FITS = tabular.group_fit_statistics(tabular.GOLD, "t")

DATASET_LISTING = f"{tabular.parse_files_cte()} SELECT t, file_path, size_bytes FROM files WHERE t NOT NULL"

PAPER_CHECKSUMS = f"""
    SELECT filename, octet_length(file_bytes)::INT AS size_bytes, md5(file_bytes) AS checksum
    FROM pdf_files WHERE {IS_PAPER}"""

ALL_PAGES = f"SELECT * FROM {DECODED_PAGES}"

GOLD_COUNTS = f"SELECT t, count(*) AS n_gold FROM {tabular.GOLD} GROUP BY t"

ROWS_BY_QUALITY = f"""
    SELECT quality, t, count(*) AS n_rows
    FROM (SELECT t, unnest(if({tabular.IS_GOLD}, ['bronze', 'silver', 'gold'], ['bronze'])) AS quality
        FROM person_records)
    GROUP BY ALL"""

BRONZE_ROWS_BY_QUALITY = f"SELECT * FROM ({ROWS_BY_QUALITY}) WHERE quality = 'bronze'"

ROWS_BY_FOLDER = (
    "SELECT 't=' || t AS folder, count(*) AS n_rows FROM person_records GROUP BY t"
)

RAW_RECORDS = f"SELECT record_id, t, {tabular.FIELDS} FROM person_records"

STAMP_COUNTS = "SELECT t, count(*) AS n_stamped, 1::BIGINT AS n_stamps FROM person_records GROUP BY t"

COMPLETE_RECORDS = (
    f"SELECT * EXCLUDE (arrived_at) FROM person_records WHERE {tabular.IS_COMPLETE}"
)

HEIGHTS_WITHIN_BOUNDS = (
    "SELECT record_id, height FROM person_records WHERE height BETWEEN 10 AND 90"
)

EDUCATION_FLAGS = f"SELECT * EXCLUDE (sex_m) FROM (SELECT record_id, {tabular.encode_flags('INT')} FROM person_records)"

SEX_FLAGS = "SELECT record_id, (sex = 'M')::INT AS sex_m FROM person_records"

DATE_PARTS = f"""
    SELECT record_id, month(day)::INT AS rec_month, year(day)::INT AS rec_year
    FROM (SELECT record_id, {tabular.iso_date("rec_date")} AS day FROM person_records)"""

SILVER_WITHOUT_METADATA = f"""
    SELECT t, {tabular.NUMERIC_COLUMNS}, {tabular.encode_flags("INT")} FROM person_records WHERE {tabular.IS_GOLD}"""

GOLD_DOUBLES = f"SELECT t, {tabular.GOLD_COLUMNS} FROM {tabular.GOLD}"

LAYER_COUNTS = f"""
    SELECT t, count(*) AS n_bronze, count(*) FILTER ({tabular.IS_GOLD}) AS n_silver, n_silver AS n_gold
    FROM person_records GROUP BY t"""

RETENTION = f"SELECT *, round_even(1e4 * n_silver / n_bronze, 0) / 100 AS pct_silver FROM ({LAYER_COUNTS})"

FEATURE_ARRAYS = f"SELECT * EXCLUDE (scaled) FROM ({tabular.STANDARDIZED_VECTORS})"

FIT_SIZES = f"SELECT t, n, rank, sse FROM {_FITS}"

FIT_ERRORS = f"SELECT t, mse FROM {_FITS}"

UNBIASED_VARIANCES = f"""
    SELECT t, rank, CASE WHEN n > rank THEN round_even(round(mse * 1e4) * n / (n - rank), 0) / 1e4 END AS var_estimate
    FROM {_FITS}"""

STATISTICS_PREVIEW = (
    f"SELECT * FROM ({tabular.STATISTICS_FROM_RECORDS}) ORDER BY t LIMIT 20"
)

CLEAN_PAGES = f"SELECT * FROM {clean_pages('pdf_pages')}"

PAGE_WORDS = (
    f"SELECT filename, page_number, {words('raw_text')} AS words FROM pdf_pages"
)

WINDOW_STARTS = f"""
    SELECT filename, page_number, starts FROM pdf_pages
    LEFT JOIN (SELECT filename, page_number, list(start_word ORDER BY start_word) AS starts FROM {CHUNKS} GROUP BY ALL)
    USING (filename, page_number)"""

WINDOW_ROWS = f"SELECT * EXCLUDE (chunk_id, total_pages) FROM {CHUNKS}"

CHUNK_KEYS = f"SELECT chunk_id, filename, page_number, chunk_index FROM {CHUNKS}"

CHUNKS_PREVIEW = f"SELECT chunk_id, filename, page_number, word_count FROM {CHUNKS} ORDER BY chunk_id LIMIT 5"

HASHED_CHUNKS = f"SELECT chunk_id, embedding FROM {with_embedding(CHUNKS)}"

UNIT_DOUBLES = f"""
    SELECT chunk_id, list_transform(vector, lambda x: x / norm) AS embedding
    FROM (SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM {select_valid_embeddings("chunk_vectors")})"""

UNIT_FLOATS = f"SELECT chunk_id, embedding::FLOAT[] AS embedding, len(embedding)::INT AS dim FROM ({UNIT_DOUBLES})"
