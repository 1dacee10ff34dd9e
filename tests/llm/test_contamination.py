import re

from scenelake.llm.contamination import covered_words, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_spans_equal_brute_force(spark, make_docs, odd_texts):
    source = words(odd_texts[5][1]) + words(odd_texts[65][1])
    items = [(1, " ".join(source[3:40])), (2, " ".join(source[90:160]).upper().replace("É", "é").replace("Ñ", "ñ")), (3, " ".join(source[10:13])),
             (4, "one"), (5, "two, words!"), (6, None), (7, ""), (8, " ".join(source[20:40])), (8, " ".join(source[20:40]))]
    windows = {}
    for item, text in items:
        found = words(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[i:i + size]), set()).add(item)
    want = {}
    for doc, text in odd_texts:
        found, hit, named = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if items_of := windows.get(tuple(found[i:i + size])):
                    hit.update(range(i, i + size))
                    named |= items_of
        want[doc] = (len(found), len(hit), named)
    documents, spans = find_passages(make_docs(odd_texts), spark.createDataFrame(items, "item_id long, text string"))
    covered = {r.id: r.n_covered for r in covered_words(spans).collect()}
    named = {}
    for row in spans.collect():
        named.setdefault(row.id, set()).add(row.item)
    assert {r.id: (r.n_words, covered.get(r.id, 0), named.get(r.id, set())) for r in documents.collect()} == want
    assert sum(bool(w[1]) for w in want.values()) > 5


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    documents, spans = find_passages(make_docs([(1, "some words")]), none)
    assert (documents.count(), spans.count()) == (1, 0)
    documents, spans = find_passages(make_docs([]), none)
    assert (documents.count(), spans.count()) == (0, 0)
