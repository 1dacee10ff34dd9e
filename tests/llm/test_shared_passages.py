import random
import re

from scenelake.llm.shared_passages import remove_shared_passages
from scenelake.llm.suffix_automaton import SuffixAutomaton


def test_match_lengths_equal_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        words, other = ([rng.randrange(3) for _ in range(rng.randrange(30))] for _ in range(2))
        inside = {tuple(words[i:j]) for i in range(len(words)) for j in range(i, len(words) + 1)} | {()}
        want = [max(n for n in range(i + 2) if tuple(other[i + 1 - n:i + 1]) in inside) for i in range(len(other))]
        assert SuffixAutomaton(words).match_lengths(other) == want


def without_shared(rows, length):
    """Word counts, removed words and remaining text of (id, text) pairs, window by window."""
    first = {}
    split = [(doc, re.findall(r"[^ \t-\r]+", text or "")) for doc, text in rows]
    for doc, words in split:
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            first[window] = min(doc, first.get(window, doc))
    want = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < doc:
                gone.update(range(i, i + length))
        want.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(want)


def removed(found):
    return sorted((r.id, r.n_words, sum(s.high - s.low for s in r.removed), r.kept) for r in found.collect())


def test_kept_words_equal_brute_force(make_docs, odd_texts):
    for length in (50, 12):
        assert removed(remove_shared_passages(make_docs(odd_texts), length=length)) == without_shared(odd_texts, length)
    assert sum(bool(w[2]) for w in without_shared(odd_texts, 50)) > 10


def test_passages_that_many_documents_share_in_part(make_docs):
    rng = random.Random(8)
    own = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    passage, tail = own(70), own(30)
    rows = [(i, f"{own(30)} {passage} {tail if i % 3 else own(30)} {own(5)}") for i in range(2500)]
    rows += [(3000 + i, " ".join(["same"] * (40 + i))) for i in range(30)]
    assert removed(remove_shared_passages(make_docs(rows))) == without_shared(rows, 50)


def test_rows_that_share_an_id_and_empty_table(make_docs):
    text, other = " ".join(map(str, range(60))), " ".join(map(str, range(100, 200)))
    got = remove_shared_passages(make_docs([(1, text), (1, text), (1, other), (2, f"{text} {other}"), (None, text)]))
    assert removed(got.fillna({"id": 9})) == [(1, 60, 0, text), (1, 60, 0, text), (1, 100, 0, other), (2, 160, 160, ""), (9, 60, 60, "")]
    assert remove_shared_passages(make_docs([])).count() == 0
