"""Jobs for molecular graphs."""

from chartloom.plans.molecules.compounds import (
    molecule_embeddings,
    molecule_graph_stats,
    mutagenicity_model,
    propagate_node_features,
)

__all__ = [
    "molecule_embeddings",
    "molecule_graph_stats",
    "mutagenicity_model",
    "propagate_node_features",
]
