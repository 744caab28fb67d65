"""Test that queries handle empty input tables without unexpected errors or spurious rows."""

import inspect

import pytest

from smeltwork.plans.documents import queries as documents
from smeltwork.plans.regression import queries as regression
from smeltwork.plans.retrieval import queries as retrieval
from smeltwork.plans.tabular import queries as tabular
from smeltwork.plans.tabular.layers import NoDatasetError
from smeltwork.sources.store import MissingTableError
from smeltwork.streaming import queries as streaming
from tests import samples

# These queries raise when a required table, dataset or model is missing.
EXPECTED_ERRORS = {
    tabular.gold_main: MissingTableError,
    tabular.csv_to_numbered_tables: NoDatasetError,
    tabular.csv_inferred_columns_to_stats: NoDatasetError,
    documents.sentence_model_embeddings: LookupError,
}
QUERIES = [
    function
    for module in (tabular, regression, documents, retrieval, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and function not in EXPECTED_ERRORS
]
FIXED_ROW_COUNTS = {regression.pooled_weighted_fit: 9, documents.chunk_size_sweep: 9}


@pytest.mark.parametrize("query", QUERIES)
def test_query_runs_on_empty_tables(result_on, empty_dir, query):
    assert len(result_on(empty_dir)) == FIXED_ROW_COUNTS.get(query, 0)


@pytest.mark.parametrize(
    "query",
    [retrieval.hybrid_retrieval],
)
def test_retrieval_without_questions_returns_no_rows(spark, tmp_path, query):
    input_dir = samples.write_tables(
        tmp_path,
        chunk_vectors=samples.edge_case_chunk_vectors(),
        pdf_pages=samples.edge_case_pages(),
    )
    assert query(spark, input_dir).collect() == []


@pytest.mark.parametrize("query", EXPECTED_ERRORS)
def test_query_raises_when_required_dataset_or_model_is_missing(
    spark, empty_dir, query
):
    with pytest.raises(EXPECTED_ERRORS[query]):
        query(spark, empty_dir)
