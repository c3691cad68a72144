import numpy as np
import pytest

from tessera.operators.importance import node_scores
from tessera.plans.pages import page_importance
from tessera.sources.tables import read_table


def exact_scores(links, follow=0.85):
    """Solve the equations of all nodes; ``links`` maps each node to the nodes it names."""
    at = {n: i for i, n in enumerate(links)}
    steps = np.zeros((len(at), len(at)))
    for n, named in links.items():
        known = {at[x] for x in named if x in at and x != n}
        steps[list(known) or slice(None), at[n]] = 1 / (len(known) or len(at))
    scores = np.linalg.solve(np.eye(len(at)) - follow * steps, np.full(len(at), (1 - follow) / len(at)))
    return dict(zip(at, scores))


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_stored_pages(spark, request, folder):
    tables, links = request.getfixturevalue(folder), {}
    for r in read_table(spark, tables, "page_links").collect():
        links.setdefault(r.url, set()).update(r.links or [])
    got = {r.url: r.score for r in page_importance(spark, tables).collect()}
    assert got == pytest.approx(exact_scores(links), rel=1e-4)
    assert sum(got.values()) == pytest.approx(1)


def test_long_rings_and_graphs_without_links(spark):
    ring = {str(i): [str((i + 1) % 30), "0"] for i in range(30)} | {"end": [], "start": ["0", "end", "start", "gone", "end"]}
    nodes = spark.createDataFrame([(n,) for n in [*ring, "end"]], "node string")
    links = spark.createDataFrame([(a, b) for a, named in ring.items() for b in named], "src string, dst string")
    assert {r.node: r.score for r in node_scores(nodes, links).collect()} == pytest.approx(exact_scores(ring), rel=1e-4)
    assert {r.score for r in node_scores(nodes, links.limit(0)).collect()} == {1 / 32}
    assert node_scores(nodes.limit(0), links).count() == 0


def test_no_table_is_gathered_for_a_join(spark, monkeypatch):
    from tessera.operators import importance
    plans, store = [], importance.Scratch.table

    def planned(tables, df, name):
        if name != "nodes":  # numbering them gathers a row for each partition
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(tables, df, name)
    monkeypatch.setattr(importance.Scratch, "table", planned)
    nodes = spark.createDataFrame([(x,) for x in "abc"], "node string")
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "b")], "src string, dst string")
    assert importance.node_scores(nodes, links).count() == 3
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)
