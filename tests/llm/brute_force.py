"""Brute-force reference implementations shared by the operator tests."""

from collections.abc import Callable, Hashable, Iterable
from itertools import combinations


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each distinct node to its connected component by comparing all pairs."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in combinations(list(components), 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def words_of(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
