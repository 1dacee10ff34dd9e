import re

import pytest

from scenelake.llm.components import connected_components
from scenelake.llm.near_duplicates import near_duplicates


def shingles(text, n):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize(("n", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_brute_force(make_docs, odd_texts, n, percent):
    sets = {i: shingles(text, n) for i, text in odd_texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(sets, links)
    got = {r.id: (r.n_shingles, r.component) for r in near_duplicates(make_docs(odd_texts), shingle=n, percent=percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(set(want.values())) < len(want)


def test_rows_without_id_and_empty_table(make_docs):
    same = "some words that are the same"
    got = near_duplicates(make_docs([(None, same), (3, same), (3, same), (2, same)])).collect()
    assert sorted((r.id or 0, r.component or 0) for r in got) == [(0, 2), (2, 2), (3, 2), (3, 2)]
    assert near_duplicates(make_docs([])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (2, 1), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}
