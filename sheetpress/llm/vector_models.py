"""Save and load fitted vector models, so that later jobs can encode, assign and search without refitting.

Each model is stored as Parquet tables in a ``TableStore``, and a folder can hold one model of each type. A model's
tables are committed atomically, so an interrupted save leaves the previous model in place, and jobs that have loaded it
can keep reading it. Models fitted on empty tables can be saved too. Loading a model that was never saved raises
``KeyError``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from sheetpress.llm.clustering import Clustering, Rotation
from sheetpress.llm.neighbour_graph import NeighbourGraph, VectorCodec
from sheetpress.llm.vector_codes import Codebooks
from sheetpress.sources.store import TableStore
from sheetpress.workspace import run_concurrently


def save_codebooks(spark: SparkSession, codebooks: Codebooks, folder: str) -> None:
    """Save the codebooks, which are required to decode stored codes."""
    _commit_arrays(TableStore(spark, folder), "codebooks", entries=codebooks.entries)


def load_codebooks(spark: SparkSession, folder: str) -> Codebooks:
    """Load the latest saved codebooks, which produce the same codes as the originals."""
    return Codebooks(_read_arrays(TableStore(spark, folder), "codebooks")["entries"])


def save_clustering(spark: SparkSession, clustering: Clustering, folder: str) -> None:
    """Save the centroids and the rotation used to compute their distance bounds."""
    rotation = clustering.rotation
    arrays = {"mean": rotation.mean, "axes": rotation.axes, "leading": rotation.leading}
    _commit_arrays(
        TableStore(spark, folder),
        "clustering",
        centroids=clustering.centroids,
        **arrays,
    )


def load_clustering(spark: SparkSession, folder: str) -> Clustering:
    """Load the latest saved clustering, which produces the same assignments as the original."""
    arrays = _read_arrays(TableStore(spark, folder), "clustering")
    return Clustering(
        arrays["centroids"],
        Rotation(arrays["mean"], arrays["axes"], int(arrays["leading"])),
    )


def save_graph(spark: SparkSession, graph: NeighbourGraph, folder: str) -> None:
    """Save a graph for use in later sessions. Executors write its tables without collecting them to the driver."""
    store = TableStore(spark, folder)
    run_concurrently(
        spark,
        lambda: store.replace("graph_rows", graph.rows),
        lambda: store.replace("graph_points", graph.points),
        lambda: store.replace("graph_links", graph.links),
    )
    codec_params = {
        "width": graph.packing.width,
        "component_bytes": np.dtype(graph.packing.kind).itemsize,
    }
    _commit_arrays(store, "graph", size=graph.size, blocks=graph.blocks, **codec_params)


def load_graph(spark: SparkSession, folder: str) -> NeighbourGraph:
    """Load the latest saved graph as lazy table scans. Searches return the same rows as on the original."""
    store = TableStore(spark, folder)
    metadata = {
        name: int(value) for name, value in _read_arrays(store, "graph").items()
    }
    rows, points, links = (
        store.read(f"graph_{name}") for name in ("rows", "points", "links")
    )
    codec = VectorCodec(
        metadata["width"], np.dtype(f"f{metadata['component_bytes']}").type
    )
    return NeighbourGraph(
        rows, points, links, metadata["size"], metadata["blocks"], codec
    )


def _commit_arrays(store: TableStore, table: str, **arrays: np.ndarray | int) -> None:
    """Write one row with each array's ``shape`` and flattened ``values``, then commit all pending store changes."""
    row = {
        name: pa.StructArray.from_arrays(
            [
                pa.array([np.shape(array)], pa.list_(pa.int64())),
                pa.ListArray.from_arrays(
                    [0, np.size(array)], pa.array(np.ravel(array))
                ),
            ],
            ["shape", "values"],
        )
        for name, array in arrays.items()
    }
    store.replace(table, store.spark.createDataFrame(pa.table(row)))
    store.commit()


def _read_arrays(store: TableStore, table: str) -> dict[str, np.ndarray]:
    row = store.read(table).toArrow()
    structs = {name: row[name][0] for name in row.column_names}
    return {
        name: array["values"].values.to_numpy().reshape(array["shape"].as_py())
        for name, array in structs.items()
    }
