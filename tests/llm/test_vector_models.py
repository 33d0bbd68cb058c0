from dataclasses import replace

import numpy as np
import pytest

from sheetpress.llm import vector_models as models
from sheetpress.llm.clustering import assign_clusters, fit_clusters
from sheetpress.llm.graph_search import search_graph
from sheetpress.llm.neighbour_graph import build_graph
from sheetpress.llm.vector_codes import Codebooks, encode_vectors
from sheetpress.sources.store import TableStore
from tests.llm import vectors
from tests.support import collect_sorted_rows

POINTS = np.random.default_rng(1).integers(-99, 99, (60, 6))


def make_vector_df(spark, points, element_type="long", first_id=0):
    df = spark.createDataFrame(
        list(enumerate(points.tolist(), first_id)), "vec_id long, vector array<long>"
    )
    return df.withColumn("vector", df["vector"].cast(f"array<{element_type}>"))


def test_loaded_codebooks_encode_new_vectors(spark, tmp_path):
    entries = np.stack([POINTS[:9, :3], POINTS[:9, 3:]])
    models.save_codebooks(spark, Codebooks(entries), str(tmp_path))
    encoded_df = encode_vectors(
        make_vector_df(spark, POINTS), models.load_codebooks(spark, str(tmp_path))
    )
    nearest = (
        np.square(POINTS.reshape(60, 2, 1, 3) - entries).sum(axis=3).argmin(axis=2)
    )
    assert collect_sorted_rows(encoded_df, "vec_id", "code") == list(
        enumerate(map(bytes, nearest.tolist()))
    )


def test_loads_latest_codebooks_and_preserves_extreme_and_empty_entries(
    spark, tmp_path
):
    with pytest.raises(KeyError):
        models.load_codebooks(spark, str(tmp_path))
    for entries in (
        np.array([[[vectors.LONG_MAX, -(2**63)]]]),
        np.zeros((4, 0, 0), np.int64),
    ):
        models.save_codebooks(spark, Codebooks(entries), str(tmp_path))
        np.testing.assert_array_equal(
            models.load_codebooks(spark, str(tmp_path)).entries, entries, strict=True
        )


def test_loaded_clustering_assigns_new_vectors(spark, tmp_path):
    fitted = fit_clusters(
        make_vector_df(spark, POINTS[:30]), dimensions=6, clusters=5, rounds=1
    )
    models.save_clustering(spark, fitted, str(tmp_path))
    loaded = models.load_clustering(spark, str(tmp_path))
    np.testing.assert_array_equal(
        loaded.rotation.summarise(POINTS), fitted.rotation.summarise(POINTS)
    )
    distances = np.square(POINTS[:, None] - fitted.centroids).sum(axis=2)
    expected = list(zip(range(60), distances.argmin(axis=1), distances.min(axis=1)))
    assert (
        collect_sorted_rows(assign_clusters(make_vector_df(spark, POINTS), loaded))
        == expected
    )


def test_saved_graph_is_intact_and_searchable_after_failed_overwrite(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise OSError("disk full")

    graph = build_graph(
        make_vector_df(spark, POINTS[:55], "float"), degree=8, max_rounds=1, blocks=2
    )
    models.save_graph(spark, graph, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "commit", fail_commit)
        models.save_graph(
            spark, replace(graph, links=graph.links.limit(0)), str(tmp_path)
        )

    loaded = models.load_graph(spark, str(tmp_path))
    assert (loaded.size, loaded.blocks, loaded.packing) == (55, 2, graph.packing)
    assert collect_sorted_rows(loaded.links) == collect_sorted_rows(graph.links)
    results_df = search_graph(
        loaded, make_vector_df(spark, POINTS[55:], "float", first_id=55), k=3
    )
    nearest = np.argsort(
        np.square(POINTS[55:, None] - POINTS[:55]).sum(axis=2), kind="stable"
    )[:, :3]
    expected = [
        (55 + i, rank, vec_id)
        for i, neighbours in enumerate(nearest)
        for rank, vec_id in enumerate(neighbours, 1)
    ]
    assert collect_sorted_rows(results_df, "query_id", "rank", "vec_id") == expected
