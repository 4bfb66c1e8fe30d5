import itertools
from collections import defaultdict

import pytest


@pytest.fixture(scope="session")
def reachable():
    """The smallest node each node reaches over links, by plain search."""

    def search(nodes, links):
        beside = defaultdict(set)
        for a, b in links:
            beside[a].add(b)
            beside[b].add(a)
        found = {}
        for start in sorted(nodes):
            todo = [start]
            while todo:
                node = todo.pop()
                if node not in found:
                    found[node] = start
                    todo.extend(beside[node])
        return found

    return search


@pytest.fixture(scope="session")
def all_pairs():
    return lambda items: itertools.combinations(items, 2)
