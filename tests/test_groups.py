"""Connected groups and similar titles against plain searches of all pairs. All titles are made up."""

import random

from marquee.operators.groups import connected_groups
from marquee.operators.titles import alias_candidates, similar_titles
from marquee.plans import queries as Q
from marquee.sources.tables import read_table
from tests import fixtures as fx


def _groups(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_groups_equal_a_union_of_links(spark):
    source = random.Random(4)
    hub = [(f"{source.randrange(900):03d}", "hub") for _ in range(300)]
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(200)]
    mixed = [(f"m{source.randrange(300):03d}", f"m{source.randrange(300):03d}") for _ in range(220)]
    links = hub + chain + mixed + mixed[:20] + [("alone", "alone")]
    source.shuffle(links)
    table = spark.createDataFrame([*links, (None, "m000"), ("m001", None)], "a string, b string")
    found = {r.node: r.root for r in connected_groups(table).collect()}
    assert found == _groups(links)
    assert connected_groups(table.limit(0)).collect() == []


def _alike(a, b):
    """Whether one non-digit character makes the difference."""
    if min(len(a), len(b)) < 4 or a == b:
        return False
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    same = {0: a[start + 1:] == b[start + 1:], 1: a[start + 1:] == b[start:], -1: a[start:] == b[start + 1:]}
    changed = a[start:start + 1] * (len(a) >= len(b)) + b[start:start + 1] * (len(b) >= len(a))
    return same.get(len(a) - len(b), False) and not any(c in "0123456789" for c in changed)


def _linked(titles):
    return _groups([(a, b) for a in titles for b in titles if _alike(a, b)])


def test_similar_titles_link_the_same_groups_as_all_pairs(spark):
    source = random.Random(8)
    titles = {"".join(source.choices("ab星1", k=source.randint(1, 7))) for _ in range(400)}
    links = similar_titles(spark.createDataFrame([(t,) for t in titles], "title string")).collect()
    assert all(_alike(r.a, r.b) for r in links)
    assert _groups([(r.a, r.b) for r in links]) == _linked(sorted(titles))


def test_candidates_take_the_most_frequent_spelling(spark):
    shown = ["远山来信"] * 3 + ["远山来信！", "远山来信2", "远山", "远山！", "Night Harbor", "Night Harbour", None]
    rows = fx.screenings(spark, [("POS-A", t, *fx.SESSION_ROWS[0][2:]) for t in shown])
    assert sorted(tuple(r) for r in alias_candidates(rows).collect()) == [
        ("NightHarbour", "NightHarbor", 1, 1), ("远山来信！", "远山来信", 1, 3)]


def test_known_aliases_are_found_without_their_table(spark, sf001):
    """Recall on the curated list is 1; everything proposed is linked by single characters."""
    titles = {r.film for r in Q.clean_titles(spark, sf001).collect() if r.film}
    known = {r.variant: r.film for r in read_table(spark, sf001, "title_aliases").collect() if r.variant in titles}
    found = {r.title: r.main_title for r in Q.alias_candidates(spark, sf001).collect()}
    assert known and {variant: found.get(variant) for variant in known} == known
    groups = _linked(sorted(titles))
    assert len(found) == len(groups) - len(set(groups.values()))
    assert all(groups[title] == groups[main] for title, main in found.items())
