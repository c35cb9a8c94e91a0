"""Similarity search, clustering and projection for embedding tables."""

from chartloom.plans.embeddings.vectors import (
    approx_nearest_vectors,
    calinski_harabasz,
    class_similarity,
    cluster_embeddings,
    embedding_neighbour_map,
    linear_layer_scores,
    nearest_vectors,
    odd_one_out,
    project_embeddings,
    update_nearest_vectors,
)

__all__ = [
    "approx_nearest_vectors",
    "calinski_harabasz",
    "class_similarity",
    "cluster_embeddings",
    "embedding_neighbour_map",
    "linear_layer_scores",
    "nearest_vectors",
    "odd_one_out",
    "project_embeddings",
    "update_nearest_vectors",
]
