"""Check that each query expressible in SQL matches its reference SQL result."""

import pytest

from smeltwork.operators import search
from smeltwork.plans.steps import queries as steps
from smeltwork.plans.steps import sql as steps_sql
from smeltwork.plans.tabular import sql as tabular_sql
from tests.compare import assert_matches_sql

STEPS = {
    steps.file_manifest: steps_sql.DATASET_LISTING,
    steps.csv_scan: tabular_sql.BRONZE_FROM_FILES,
    steps.csv_sink: tabular_sql.EXPORTED_RECORDS,
    steps.document_scan: steps_sql.PAPER_CHECKSUMS,
    steps.page_extract: steps_sql.ALL_PAGES,
    steps.table_family_scan: steps_sql.GOLD_COUNTS,
    steps.union_tagged: tabular_sql.GOLD_FROM_RECORDS,
    steps.table_overwrite: steps_sql.LAYER_COUNTS,
    steps.partitioned_sink: steps_sql.ROWS_BY_FOLDER,
    steps.table_scan: steps_sql.RAW_RECORDS,
    steps.layer_table: steps_sql.BRONZE_ROWS_BY_QUALITY,
    steps.tabular_layers: steps_sql.ROWS_BY_QUALITY,
    steps.ingest_metadata: steps_sql.STAMP_COUNTS,
    steps.drop_missing: steps_sql.COMPLETE_RECORDS,
    steps.range_filter: steps_sql.HEIGHTS_WITHIN_BOUNDS,
    steps.one_hot: steps_sql.EDUCATION_FLAGS,
    steps.binary_flag: steps_sql.SEX_FLAGS,
    steps.date_parts: steps_sql.DATE_PARTS,
    steps.drop_columns: steps_sql.SILVER_WITHOUT_METADATA,
    steps.cast_double: steps_sql.GOLD_DOUBLES,
    steps.layer_counts: steps_sql.LAYER_COUNTS,
    steps.retention_pct: steps_sql.RETENTION,
    steps.assemble_features: steps_sql.FEATURE_ARRAYS,
    steps.grouped_ols: steps_sql.FIT_SIZES,
    steps.training_mse: steps_sql.FIT_ERRORS,
    steps.residual_variance: steps_sql.UNBIASED_VARIANCES,
    steps.ordered_report: steps_sql.STATISTICS_PREVIEW,
    steps.page_clean: steps_sql.CLEAN_PAGES,
    steps.word_tokenize: steps_sql.PAGE_WORDS,
    steps.chunk_windows: steps_sql.WINDOW_STARTS,
    steps.explode_chunks: steps_sql.WINDOW_ROWS,
    steps.chunk_id: steps_sql.CHUNK_KEYS,
    steps.preview: steps_sql.CHUNKS_PREVIEW,
    steps.embed_text: steps_sql.HASHED_CHUNKS,
    steps.l2_normalize: steps_sql.UNIT_DOUBLES,
    steps.vector_cast: steps_sql.UNIT_FLOATS,
}


@pytest.mark.parametrize("query", STEPS)
def test_step_matches_sql(result_on, data_dir, query):
    assert_matches_sql(result_on(data_dir), STEPS[query], data_dir)
