import hashlib
import zlib

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from smeltwork.llm import queries, sql
from smeltwork.llm.bin_completion import bin_count_lower_bound
from smeltwork.llm.tables import SCHEMAS
from tests.compare import assert_same_tables, rows, run_sql
from tests.llm.corpora import near_duplicate_groups, repeated_spans


def read_document_texts(data_dir):
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, sql.NEAREST_VECTORS),
        (queries.benchmark_contamination, sql.CONTAMINATED_WORDS),
        (queries.license_mentions, sql.LICENSE_NAMES),
        (queries.url_verdicts, sql.URL_RULE_MATCHES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(result_on, data_dir, query, statement):
    expected = run_sql(statement, data_dir, SCHEMAS)
    assert_same_tables(result_on(data_dir).select(expected.column_names), expected)


def test_repeated_passages_match_brute_force(spark, tiny_dir):
    texts = read_document_texts(tiny_dir)
    assert rows(queries.repeated_passages(spark, tiny_dir)) == [
        (
            n,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for n, (text, (spans, retained)) in enumerate(
            zip(texts, repeated_spans(texts, 200))
        )
    ]


def test_near_duplicate_groups_match_brute_force(spark, data_dir):
    assert rows(
        queries.near_duplicate_groups(spark, data_dir)
    ) == near_duplicate_groups(read_document_texts(data_dir), 4)


def test_packing_reaches_lower_bound(spark, data_dir):
    packed = queries.packed_pieces(spark, data_dir).toArrow()
    assert len(packed["sequence_id"].unique()) == bin_count_lower_bound(
        packed["length"].to_pylist(), 2048
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_has_high_per_class_recall_on_held_out_documents(
    result_on, data_root, query, label
):
    path = data_root / "sf0.1"
    scored = result_on(str(path)).join(
        pq.read_table(path / "labels.parquet"), "doc_id", join_type="inner"
    )
    held_out = scored.filter(pc.field("held_out"))
    for value in (0, 1):
        assert (
            pc.mean(
                pc.equal(held_out.filter(pc.field(label) == value)["predicted"], value)
            ).as_py()
            > 0.9
        )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tiny_dir, tmp_path, query, label, folds, fold
):
    labels = pq.read_table(f"{tiny_dir}/labels.parquet")
    flipped = [
        (
            row | {label: 1 - row[label]}
            if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
            else row
        )
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{tiny_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert rows(query(spark, str(tmp_path))) == rows(query(spark, tiny_dir))
