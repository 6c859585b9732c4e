import random

import pytest

from kestrel.llm.components import connected_components


def _plain(links):
    """Each linked node's smallest reachable node, by following links one at a time."""
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    roots = {}
    for node in sorted(near):
        open_nodes = [] if node in roots else [node]
        while open_nodes:
            at = open_nodes.pop()
            if at not in roots:
                roots[at] = node
                open_nodes.extend(near[at])
    return {node: root for node, root in roots.items() if node != root}


_random = random.Random(5)
GRAPHS = {
    "chain": [(i, i + 1) for i in range(60)],
    "hub with repeated links": [(500, i) for i in range(300)] + [(i, 500) for i in range(0, 300, 7)],
    "random": [(_random.randrange(400), _random.randrange(400)) for _ in range(260)],
    "stars already": [(9, 1), (8, 1), (7, 2)],
    "only to themselves": [(3, 3), (4, 4)],
    "empty": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_every_node_gets_the_smallest_it_can_reach(spark, name):
    links = spark.createDataFrame(GRAPHS[name], "a long, b long")
    found = connected_components(links).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == _plain(GRAPHS[name])
