"""Persisted vector search structures: an inverted file (IVF) index and a PCA projection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltwork.operators.batches import from_matrix
from smeltwork.operators.clustering import kmeans
from smeltwork.operators.projection import PCAProjection
from smeltwork.operators.vectors import filter_valid_embeddings
from smeltwork.sources.store import Store, Table, repartition_for_write

CELL_CENTROIDS = Table(
    "cell_centres", "The mean unit vector of each cell of the index", "gold"
)
CELL_VECTORS = Table(
    "cell_vectors", "The chunks' unit vectors, stored by cell", "gold", ("cell",)
)
PROJECTION = Table(
    "projection",
    "The mean and the principal directions of the chunks' unit vectors",
    "gold",
)
NUM_CELLS = 16
REDUCED_DIM = 32


def build_ivf_index(
    store: Store, chunks: DataFrame, n_cells: int = NUM_CELLS
) -> DataFrame:
    """Cluster chunk embeddings with k-means, store the centroids, and store and return the vectors by cell."""
    vectors = filter_valid_embeddings(chunks).select("chunk_id", "embedding")
    model = kmeans(vectors, "chunk_id", n_cells)
    centroids = pa.table(
        {
            "cell": np.arange(len(model.centres), dtype=np.int32),
            "centre": from_matrix(model.centres),
        }
    )
    store.write(CELL_CENTROIDS, store.spark.createDataFrame(centroids).coalesce(1))
    return store.write(
        CELL_VECTORS, repartition_for_write(model.assign(vectors), "cell")
    )


def fit_projection(
    store: Store, chunks: DataFrame, n_components: int = REDUCED_DIM
) -> None:
    """Fit a PCA projection on the chunk embeddings and store it."""
    store.write(
        PROJECTION,
        PCAProjection.fit(filter_valid_embeddings(chunks), n_components)
        .to_frame(store.spark)
        .coalesce(1),
    )


def project(store: Store, df: DataFrame) -> DataFrame:
    """Reduce the dimensionality of valid chunk or question embeddings using the stored PCA projection."""
    return PCAProjection.from_frame(store.read(PROJECTION)).apply(
        filter_valid_embeddings(df)
    )
