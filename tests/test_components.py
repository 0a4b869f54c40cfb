"""Tests for connected components on graphs with known components."""

import pytest

from farelens.operators import components


@pytest.mark.parametrize("finish_links", [0, 1000])
def test_finds_components_with_chain_star_and_duplicate_edges(
    table, monkeypatch, finish_links
):
    monkeypatch.setattr(components, "FINISH_LINKS", finish_links)
    chain = [(n, n + 1) for n in range(40)]
    star = [(-1, -n) for n in range(2, 200)]
    edges = table(
        [*chain, *star, (70, 71), (71, 70), (80, 80)], "left BIGINT, right BIGINT"
    )
    result = components.connected_components(edges).toPandas()
    assert result.node.is_unique
    node_sets = set(result.groupby("component").node.agg(frozenset))
    assert node_sets == set(map(frozenset, [range(41), range(-199, 0), [70, 71], [80]]))
