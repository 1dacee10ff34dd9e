import re

from scenelake.llm.repeated_text import remove_repeats


def test_removed_bytes_equal_brute_force(make_docs, odd_texts):
    seen, want = set(), {}
    for doc, text in odd_texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        want[doc] = (len(data), [m.span() for m in re.finditer(b"\1+", gone)], bytes(c for c, x in zip(data, gone, strict=True) if not x))
    got = {r.id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeats(make_docs(odd_texts)).collect()}
    assert got == want
    assert sum(bool(w[1]) for w in want.values()) > 10


def test_rows_that_share_an_id_and_empty_table(make_docs):
    text = "".join(map(str, range(100)))
    got = remove_repeats(make_docs([(1, text), (1, text), (2, text), (None, text)])).collect()
    assert sorted((r.id or 9, len(r.kept)) for r in got) == [(1, 190), (1, 190), (2, 0), (9, 0)]
    assert remove_repeats(make_docs([])).count() == 0
