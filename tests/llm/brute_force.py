"""Brute-force connected components, used as a reference in the deduplication tests."""

import numpy as np


def min_per_component(adjacency, values):
    """Return the minimum non-null value in each node's connected component, given a boolean adjacency matrix."""
    labels = np.arange(len(values))
    while (
        (
            new_labels := np.minimum(
                labels, np.where(adjacency, labels, len(values)).min(axis=1)
            )
        )
        != labels
    ).any():
        labels = new_labels
    min_by_label = {}
    for label, value in zip(labels.tolist(), values):
        if value is not None:
            min_by_label[label] = min(value, min_by_label.get(label, value))
    return [min_by_label.get(label) for label in labels.tolist()]
