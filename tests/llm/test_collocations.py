import re
from collections import Counter

import pytest

from scenelake.llm.collocations import collocations

SCHEMA = "doc_id long, lang string, text string, word string, n int, id string"


def strongest(rows, longest, least, most):
    """Phrases by language, counted one by one from (lang, text) pairs."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    want = {}
    for (lang, *words), a in found.items():
        inside = lambda longer: any(longer[i:i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(other[0] == lang and len(other) > len(words) + 1 and 2 * b >= a and inside(list(other[1:])) for other, b in found.items()):
            continue
        cuts = [(10**6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        want.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
            for lang, phrases in sorted(want.items()) for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:most], 1)]


@pytest.mark.parametrize(("longest", "least", "most"), [(3, 10, 2000), (5, 4, 20)])
def test_phrases_equal_brute_force(spark, odd_texts, longest, least, most):
    rows = [(doc, ("en", "fr", None, "", "und")[doc % 5], text, "x", 1, "y") for doc, text in odd_texts] * 3
    rows += [(1, "en", "New York City! new york, NEW york state\n" * 9, "x", 1, "y"), (2, None, "a b c d e " * 50, "x", 1, "y")]
    got = collocations(spark.createDataFrame(rows, SCHEMA), longest=longest, least=least, most=most)
    assert sorted(map(tuple, got.collect())) == strongest([r[1:3] for r in rows], longest, least, most)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, "en", None, "x", 1, "y"), (2, None, " .\n", "x", 1, "y")], SCHEMA)).count() == 0
