"""Brute-force reference implementations of the operators."""

import itertools
from collections.abc import Callable


def label_connected_components(ids: list, items: list, has_edge: Callable) -> list:
    """Label each item with the smallest ID in its connected component, comparing all pairs."""
    components = [{i} for i in range(len(items))]
    for i, j in itertools.combinations(range(len(items)), 2):
        if components[i] is not components[j] and has_edge(items[i], items[j]):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
