"""Comparing vectors in blocks bounds the memory a task needs."""

from __future__ import annotations

import tracemalloc

import numpy as np

from salesmart.llm.neighbours import neighbour_graph, unit


def test_neighbour_graph_holds_few_rows_of_similarities_at_once():
    vectors = unit(np.random.default_rng(1).standard_normal((4096, 8))).astype(np.float32)
    tracemalloc.start()
    graph = neighbour_graph(vectors, 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert graph.shape == (4096, 10)
    assert peak < 32e6
