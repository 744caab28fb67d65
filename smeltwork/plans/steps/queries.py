"""Single-step queries over the tables in a data directory, for debugging dropped rows and tracing data lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    length,
    lit,
    md5,
    regexp_extract,
    size,
)

from smeltwork.functions import text, vectors
from smeltwork.functions.draws import RandomStreams
from smeltwork.operators import chunking, cleaning, encoders, pages, regression, reports
from smeltwork.operators.vectors import filter_valid_embeddings
from smeltwork.plans.documents.layers import PAGE_COLUMNS, PREVIEW_COLUMNS
from smeltwork.plans.documents.queries import land_papers, read_pages
from smeltwork.plans.tabular import layers, records, statistics, synthetic
from smeltwork.plans.tabular.queries import (
    dataset_sizes,
    land_datasets,
    read_records,
    store_gold_per_dataset,
)
from smeltwork.sources import csv_files, pdf_files
from smeltwork.sources.landing import Landing
from smeltwork.sources.store import Store, Table, repartition_for_write
from smeltwork.sources.tables import read_table


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dataset files in the landing directories without reading them."""
    return csv_files.file_manifest(
        land_datasets(Store.scratch(spark), data_dir), records.LAYOUT
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed dataset files as typed rows without writing a table."""
    return csv_files.CsvFiles.from_landing(
        land_datasets(Store.scratch(spark), data_dir), records.LAYOUT
    ).rows()


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records to CSV and read the export as a landing directory, as a downstream consumer would."""
    export_dir = Store.scratch(spark).folder("export")
    csv_files.export_datasets(read_records(spark, data_dir), records.LAYOUT, export_dir)
    return (
        csv_files.CsvFiles.from_landing(
            Landing(spark, export_dir), records.EXPORTED_LAYOUT
        )
        .rows()
        .drop("file_path")
    )


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the PDF files and return the size and checksum of each."""
    files = pdf_files.scan_documents(land_papers(Store.scratch(spark), data_dir))
    return files.select(
        "filename",
        length("file_bytes").alias("size_bytes"),
        md5("file_bytes").alias("checksum"),
    )


def page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw text of every PDF page, including blank pages."""
    papers = read_table(spark, data_dir, "pdf_files").filter(
        pdf_files.is_paper(col("filename"))
    )
    return (
        pdf_files.extract_pages(papers)
        .dropna(subset="page_number")
        .select(*PAGE_COLUMNS)
    )


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the per-dataset gold tables, tagging each row with its dataset number, without writing the result."""
    store = Store.scratch(spark)
    store_gold_per_dataset(store, read_records(spark, data_dir))
    return reports.union_tagged(store.numbered_tables(layers.GOLD.name))


def table_family_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the per-dataset gold tables in the catalog and return row counts for the non-empty ones."""
    return reports.layer_counts({"gold": union_tagged(spark, data_dir)})


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-dataset row counts to the summary namespace, overwriting any existing data and schema."""
    counts_table = Table("row_counts", "The rows of each dataset in each layer")
    return layers.summary_store(Store.scratch(spark)).write(
        counts_table, layer_counts(spark, data_dir)
    )


def _create_bronze_store(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    store.write(
        layers.BRONZE,
        cleaning.add_ingestion_time(
            repartition_for_write(read_records(spark, data_dir), "t")
        ),
    )
    return store


def partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records partitioned by dataset and count the rows in each partition directory."""
    partition_dir = regexp_extract(input_file_name(), "/(t=[^/]+)/[^/]+$", 1).alias(
        "folder"
    )
    bronze = _create_bronze_store(spark, data_dir).read(layers.BRONZE)
    return (
        bronze.select(partition_dir).groupBy("folder").agg(count("*").alias("n_rows"))
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze table and read it back by name."""
    return (
        _create_bronze_store(spark, data_dir)
        .read(layers.BRONZE)
        .select("record_id", "t", *records.FIELDS)
    )


def _count_rows_by_quality(store: Store, *tables: Table) -> DataFrame:
    tagged_dfs = [
        store.read(table).select(lit(store.quality(table)).alias("quality"), "t")
        for table in tables
    ]
    return (
        reports.union_all(tagged_dfs)
        .groupBy("quality", "t")
        .agg(count("*").alias("n_rows"))
    )


def layer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze table and count its rows by dataset and catalog quality tag."""
    return _count_rows_by_quality(_create_bronze_store(spark, data_dir), layers.BRONZE)


def tabular_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze, silver and gold layers and count their rows by dataset and quality tag."""
    store = _create_bronze_store(spark, data_dir)
    layers.build_silver(store)
    layers.build_gold(store)
    return _count_rows_by_quality(store, layers.BRONZE, layers.SILVER, layers.GOLD)


def ingest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ingestion timestamp and count the timestamped rows and distinct timestamps per dataset."""
    timestamped = cleaning.add_ingestion_time(read_records(spark, data_dir))
    timestamp_col = cleaning.INGESTION_TIME
    return timestamped.groupBy("t").agg(
        count(timestamp_col).alias("n_stamped"),
        count_distinct(timestamp_col).alias("n_stamps"),
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records that contain a null or NaN."""
    return cleaning.drop_missing(read_records(spark, data_dir)).drop("arrived_at")


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records whose height is within the default bounds."""
    heights = read_records(spark, data_dir).select("record_id", "height")
    return cleaning.filter_by_range(heights, "height", *records.DEFAULT_HEIGHT_BOUNDS)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the education level."""
    return cleaning.one_hot_encode(
        read_records(spark, data_dir).select("record_id", "edu"),
        "edu",
        records.EDU_LEVELS,
    )


def binary_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode `sex` as a binary indicator."""
    return cleaning.binary_encode(
        read_records(spark, data_dir).select("record_id", "sex"), "sex", "M"
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month and year from the recording date."""
    dates = read_records(spark, data_dir).select("record_id", "rec_date")
    return cleaning.extract_date_parts(dates, "rec_date", "rec_month", "rec_year")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the identifier and date metadata columns from silver."""
    return cleaning.drop_columns(
        records.to_silver(read_records(spark, data_dir)), records.METADATA
    )


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert silver to gold by dropping metadata and casting the features and target to double."""
    return cleaning.cast_double(drop_columns(spark, data_dir), exclude=["t"])


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's bronze, silver and gold rows."""
    bronze = read_records(spark, data_dir)
    silver = records.to_silver(bronze)
    return reports.layer_counts(
        {"bronze": bronze, "silver": silver, "gold": records.to_gold(silver)}
    )


def retention_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-dataset row counts and the percentage retained in silver."""
    return reports.add_retention_pct(layer_counts(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each gold row's features into an array."""
    gold = records.bronze_to_gold(read_records(spark, data_dir))
    return regression.assemble_features(gold, records.TARGET, keep=["record_id", "t"])


def _fit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.grouped_ols(cast_double(spark, data_dir), ["t"], records.TARGET)


def grouped_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS model per dataset and return its row count, design matrix rank and sum of squared residuals."""
    return _fit_models(spark, data_dir).select("t", "n", "rank", "sse")


def training_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training mean squared error per dataset."""
    return regression.add_training_mse(_fit_models(spark, data_dir)).select("t", "mse")


def residual_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate residual variance per dataset, correcting for design matrix rank rather than feature count."""
    models = regression.add_training_mse(_fit_models(spark, data_dir))
    return regression.add_residual_variance(models, col("rank")).select(
        "t", "rank", "var_estimate"
    )


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the first 20 datasets."""
    return reports.ordered_report(
        statistics.summarize_records(read_records(spark, data_dir))
    )


def synth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic person records without a target, matching each dataset's row count."""
    return synthetic.generate_features(dataset_sizes(spark, data_dir))


def synth_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic target from the ground-truth model for real records with no missing values."""
    with_target = synthetic.generate_target(
        cleaning.drop_missing(read_records(spark, data_dir)),
        RandomStreams(["record_id"]),
    )
    return with_target.select("record_id", "t", *records.FIELDS)


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records after the first corruption step, which sets 3% of numeric values to null."""
    return synthetic.blank_cells(
        read_records(spark, data_dir), RandomStreams(["record_id"])
    )


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject nulls and then height outliers into the records. An outlier may overwrite an injected null."""
    return synthetic.spoil_heights(
        inject_nulls(spark, data_dir), RandomStreams(["record_id"])
    )


def page_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim page text, drop blank pages and count characters."""
    return pages.clean_pages(read_table(spark, data_dir, "pdf_pages"))


def word_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each page into words."""
    return read_pages(spark, data_dir).select(
        *chunking.PAGE_KEY, text.word_tokenize("raw_text").alias("words")
    )


def chunk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting word offsets of each page's chunks, or null for a page with no words."""
    start_offsets = text.chunk_windows(size("words")).alias("starts")
    return word_tokenize(spark, data_dir).select(*chunking.PAGE_KEY, start_offsets)


def explode_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode pages into one row per chunk, including its text."""
    return chunking.explode_chunks(
        read_pages(spark, data_dir), "raw_text", keep=chunking.PAGE_KEY
    )


def chunk_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk ID with the key columns it is derived from."""
    key_cols = [*chunking.PAGE_KEY, "chunk_index"]
    return explode_chunks(spark, data_dir).select(
        text.chunk_id(*key_cols).alias("chunk_id"), *key_cols
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of five chunks."""
    return reports.preview(
        chunking.chunk_pages(read_pages(spark, data_dir)), PREVIEW_COLUMNS
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each chunk with the hashing encoder without writing the result."""
    return encoders.embed_text(
        chunking.chunk_pages(read_pages(spark, data_dir))
    ).select("chunk_id", "embedding")


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize the valid chunk embeddings in double precision."""
    chunks = filter_valid_embeddings(read_table(spark, data_dir, "chunk_vectors"))
    return chunks.select(
        "chunk_id", vectors.l2_normalize(col("embedding")).alias("embedding")
    )


def vector_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the unit vectors to float32 and add their dimension."""
    float_vectors = l2_normalize(spark, data_dir).withColumn(
        "narrowed", vectors.to_embedding_struct(col("embedding"))
    )
    return float_vectors.select("chunk_id", "narrowed.*")
