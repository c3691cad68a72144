import json
from collections import Counter

import pytest

from tessera.plans import social, vocabulary
from tests.helpers import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feeds_and_retired_vocabularies_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(social.friend_feed(spark, tables), social.FRIEND_FEED_SQL, tables)
    assert_same(vocabulary.vocabulary_retire(spark, tables), vocabulary.VOCABULARY_RETIRE_SQL, tables)


def test_communities_match_a_search(spark, sf001):
    people = {r.id for r in spark.read.parquet(f"{sf001}/graph_vertices.parquet").where("label = 'Person'").collect()}
    near = {p: set() for p in people}
    for e in spark.read.parquet(f"{sf001}/graph_edges.parquet").where("rel = 'FRIEND'").collect():
        if e.src in people and e.dst in people:
            near[e.src].add(e.dst)
            near[e.dst].add(e.src)
    found = {}
    for start in sorted(people):
        todo = [start] if start not in found else []
        while todo:
            p = todo.pop()
            if p not in found:
                found[p] = start
                todo += near[p]
    sizes = Counter(found.values())
    got = {(r.person_id, r.community_id, r.members) for r in social.friend_communities(spark, sf001).collect()}
    assert got == {(p, c, sizes[c]) for p, c in found.items()}
