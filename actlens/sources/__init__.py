"""Readers: Parquet tables, text-line formats and stream sources."""
from actlens.sources.tables import read_table
from actlens.sources.text import (
    edge_list_from_lines,
    installs_from_lines,
    check_examples,
    labeled_dense_from_lines,
    labels_from_lines,
    libsvm_from_lines,
    read_dense_vectors,
    read_edge_list,
    read_installs,
    read_labeled_dense,
    read_labels,
    read_libsvm,
    read_lines,
    read_points,
    read_ratings,
    read_vertices,
    dense_vectors_from_lines,
    vertices_from_lines,
)

__all__ = [
     "read_table",
    "check_examples", "edge_list_from_lines", "installs_from_lines", "labeled_dense_from_lines",
    "labels_from_lines", "libsvm_from_lines", "read_dense_vectors", "read_edge_list",
    "read_installs", "read_labeled_dense", "read_labels", "read_libsvm", "read_lines",
    "read_points", "read_ratings", "read_vertices", "dense_vectors_from_lines",
    "vertices_from_lines",
]
