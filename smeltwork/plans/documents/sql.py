"""DuckDB SQL equivalents of the document queries, defined over the input tables."""

from __future__ import annotations

_SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
IS_PAPER = "(filename LIKE '%.pdf' AND filename NOT LIKE '%/%')"


def strip_whitespace(text: str) -> str:
    """Return a SQL expression that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')"


def words(text: str) -> str:
    """Return a SQL expression that splits text into words on whitespace."""
    return f"regexp_extract_all(coalesce({text}, ''), '[^{_SPACE}]+')"


def _explode_windows(relation: str, size: str = "150", overlap: str = "30") -> str:
    """Return SQL that explodes `words` into sliding windows, stopping at the first window to reach the end."""
    return f"""(SELECT *, words[start + 1:start + {size}] AS piece
        FROM (SELECT *, unnest(range(0, len(words), {size} - {overlap})) AS start FROM {relation})
        WHERE start = 0 OR start + {overlap} < len(words))"""


def split_into_chunks(pages: str) -> str:
    """Return SQL that splits each page into overlapping chunks."""
    return f"""(SELECT concat_ws('_', filename, page_number, start // 120) AS chunk_id, filename, page_number,
        total_pages, (start // 120)::INT AS chunk_index, array_to_string(piece, ' ') AS chunk_text,
        len(piece)::INT AS word_count, start::INT AS start_word, (start + len(piece) - 1)::INT AS end_word
        FROM {_explode_windows(f"(SELECT *, {words('raw_text')} AS words FROM {pages})")})"""


def with_hashed_vector(relation: str, text: str, hash_fn: str = "md5") -> str:
    """Return SQL that adds `sums`, the hashing encoder's unnormalised vector for `text`."""
    bucket = f"('0x' || {hash_fn}(word)[:8])::BIGINT % 384 + 1"
    sign = f"1 - ('0x' || {hash_fn}(word)[9])::INT % 2 * 2"
    return f"""(SELECT * EXCLUDE (counts), list_transform(range(1, 385),
            lambda i: coalesce(counts[i], 0)::DOUBLE - coalesce(counts[-i], 0)::DOUBLE) AS sums
        FROM (SELECT *, list_histogram(list_transform({words(text)}, lambda word: ({bucket}) * ({sign}))) AS counts
            FROM {relation}))"""


def with_embedding(chunks: str) -> str:
    """Return SQL that adds an L2-normalised `embedding` to each chunk."""
    return f"""(SELECT * EXCLUDE (sums, norm),
            list_transform(sums, lambda x: x / greatest(norm, 1))::FLOAT[] AS embedding
        FROM (SELECT *, sqrt(list_dot_product(sums, sums)) AS norm FROM {with_hashed_vector(chunks, "chunk_text")}))"""


def clean_pages(pages: str) -> str:
    """Return SQL that trims page text, drops blank pages and adds `char_count`."""
    return f"""(SELECT *, length(raw_text)::INT AS char_count
        FROM (SELECT * REPLACE ({strip_whitespace("raw_text")} AS raw_text) FROM {pages}) WHERE raw_text <> '')"""


def _remove_bibliography(pages: str) -> str:
    is_heading = f"lower({strip_whitespace('line')}) IN ('references', 'bibliography')"
    return f"""(SELECT filename, page_number, total_pages, coalesce(page_number = last_page, false) AS was_cut,
            if(was_cut, array_to_string(lines[:heading - 1], chr(10)), raw_text) AS raw_text
        FROM (SELECT *, max(page_number) FILTER (heading NOT NULL) OVER (PARTITION BY filename) AS last_page
            FROM (SELECT *, string_split(raw_text, chr(10)) AS lines,
                    list_max(list_transform(lines, lambda line, i: if({is_heading}, i, NULL))) AS heading
                FROM {pages}))
        WHERE last_page IS NULL OR page_number <= last_page)"""


_VALID_FILES = rf"""(
    SELECT filename, regexp_extract_all(content, '(?s)\nstream\r?\n(.*?)\nendstream', 1) AS streams
    FROM (SELECT filename, try(decode(file_bytes)) AS content FROM pdf_files WHERE {IS_PAPER})
    WHERE starts_with(content, '%PDF-') AND contains(content, '%%EOF'))"""

DECODED_PAGES = rf"""(
    SELECT filename, page_number, total_pages,
        array_to_string(list_transform(regexp_extract_all(shown, '\\[0-7]{{3}}|\\.|[^\\]+'), lambda piece:
            CASE WHEN piece[1] <> '\' THEN piece WHEN length(piece) = 2 THEN piece[2]
                ELSE chr(piece[2]::INT * 64 + piece[3]::INT * 8 + piece[4]::INT) END), '') AS raw_text
    FROM (SELECT *, array_to_string(regexp_extract_all(stream, '\((.*)\) Tj T\*', 1), chr(10)) AS shown
        FROM (SELECT filename, generate_subscripts(streams, 1)::INT AS page_number, len(streams)::INT AS total_pages,
                unnest(streams) AS stream
            FROM {_VALID_FILES})))"""

CHUNKS = split_into_chunks("pdf_pages")
_SEARCH_COLUMNS = "chunk_id, filename, page_number, chunk_text, embedding"

PAGES_FROM_FILES = f"SELECT * FROM {clean_pages(DECODED_PAGES)}"

CHUNKS_FROM_FILES = f"SELECT * FROM {split_into_chunks(DECODED_PAGES)}"

CHUNKS_FROM_PAGES = f"SELECT * FROM {CHUNKS}"

EMBEDDINGS_FROM_PAGES = f"SELECT * FROM {with_embedding(CHUNKS)}"

EMBEDDINGS_FROM_FILES = (
    f"SELECT {_SEARCH_COLUMNS} FROM {with_embedding(split_into_chunks(DECODED_PAGES))}"
)

EMBEDDINGS_FROM_TRIMMED_FILES = f"SELECT {_SEARCH_COLUMNS} FROM {with_embedding(split_into_chunks(_remove_bibliography(DECODED_PAGES)))}"

_PAGES_AFTER_REVISIONS = """(
    SELECT * FROM pdf_pages ANTI JOIN page_revisions USING (filename, page_number)
    UNION ALL
    SELECT filename, page_number, total_pages, raw_text FROM page_revisions
    QUALIFY row_number() OVER (PARTITION BY filename, page_number ORDER BY revised_at DESC, revision_id DESC) = 1)"""

EMBEDDINGS_AFTER_REVISIONS = f"""
    SELECT chunk_id, revised.chunk_text, embedding,
        CASE WHEN original.chunk_text IS NULL THEN 'new' WHEN original.chunk_text <> revised.chunk_text THEN 'changed'
            ELSE 'kept' END AS change_kind
    FROM {with_embedding(split_into_chunks(_PAGES_AFTER_REVISIONS))} revised LEFT JOIN {CHUNKS} original USING (chunk_id)"""

FILE_AUDIT = f"""
    SELECT filename, octet_length(file_bytes) AS size_bytes,
        CASE WHEN NOT {IS_PAPER} THEN 'ignored' WHEN streams IS NULL THEN 'damaged'
            WHEN with_text IS NULL THEN 'no_text' ELSE 'ok' END AS status,
        len(streams)::INT AS total_pages, if(streams IS NULL, NULL, coalesce(with_text, 0))::INT AS text_pages
    FROM pdf_files LEFT JOIN {_VALID_FILES} USING (filename)
    LEFT JOIN (SELECT filename, count(*) AS with_text FROM {clean_pages(DECODED_PAGES)} GROUP BY ALL) USING (filename)"""

PAGES_WITHOUT_BIBLIOGRAPHY = f"""
    SELECT filename, page_number, total_pages, raw_text, char_count, was_cut FROM {clean_pages(_remove_bibliography("pdf_pages"))}"""

DOCUMENT_COUNTS = f"""
    SELECT * REPLACE (coalesce(n_chunks, 0) AS n_chunks, coalesce(n_chunk_words, 0)::BIGINT AS n_chunk_words)
    FROM (SELECT filename, count(*) AS n_pages, count(*) FILTER (len({words("raw_text")}) > 0) AS n_text_pages,
            coalesce(sum(length({strip_whitespace("raw_text")})), 0)::BIGINT AS n_chars,
            sum(len({words("raw_text")}))::BIGINT AS n_words
        FROM pdf_pages GROUP BY ALL)
    LEFT JOIN (SELECT filename, count(*) AS n_chunks, sum(word_count) AS n_chunk_words FROM {CHUNKS} GROUP BY ALL)
    USING (filename)"""

CHUNK_SHAPE_SWEEP = f"""
    WITH shapes AS (SELECT *, unnest([0, 30, 60]) AS overlap_words FROM (SELECT unnest([75, 150, 300]) AS chunk_size)),
    texts AS (SELECT {words("raw_text")} AS words FROM pdf_pages),
    variants AS (SELECT * FROM shapes, texts)
    SELECT chunk_size, overlap_words, count(piece) AS n_chunks, coalesce(sum(len(piece)), 0)::BIGINT AS n_chunk_words,
        count(*) FILTER (len(piece) < chunk_size / 2) AS n_short,
        sum(len(piece)) / (SELECT sum(len(words)) FROM texts) AS overhead
    FROM shapes LEFT JOIN {_explode_windows("variants", "chunk_size", "overlap_words")} USING (chunk_size, overlap_words)
    GROUP BY chunk_size, overlap_words"""

DOCUMENT_CHUNKS = f"""
    WITH whole AS (
        SELECT filename, flatten(list(words ORDER BY page_number)) AS words,
            flatten(list(list_transform(words, lambda word: page_number) ORDER BY page_number)) AS pages
        FROM (SELECT *, {words("raw_text")} AS words FROM pdf_pages) GROUP BY filename)
    SELECT filename, (start // 120)::INT AS chunk_index, array_to_string(piece, ' ') AS chunk_text, start AS start_word,
        start + len(piece) - 1 AS end_word, pages[start + 1] AS first_page, pages[start + len(piece)] AS last_page
    FROM {_explode_windows("whole")}"""
