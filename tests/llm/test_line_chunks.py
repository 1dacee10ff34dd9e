import re
from collections import Counter

from scenelake.llm.line_chunks import remove_repeated_chunks


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}


def without_repeated_lines(rows):
    """Texts of (id, text) pairs without near copies and without runs of line pairs that occur earlier, one by one."""
    seen, want, texts = {}, {}, dict(rows)
    words = lambda text: len(re.findall(r"[^ \t-\r]+", text))
    for doc, text in rows:
        lines = (text or "").split("\n")
        places = [i for i, line in enumerate(lines) if re.search(r"[^ \t-\r]", line)]
        runs, sources = [], Counter()
        for low, high in zip(places, places[1:], strict=False):
            pair = "\n".join(lines[low:high + 1])
            if pair in seen:
                sources[seen[pair]] += words(pair) if seen[pair] != doc else 0
                if runs and runs[-1][1] == low:
                    runs[-1][1] = high
                else:
                    runs.append([low, high])
            seen.setdefault(pair, doc)
        gone = {i for low, high in runs if words("\n".join(lines[low:high + 1])) >= 10 for i in range(low, high + 1)}
        want[doc] = None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in gone)
        source = max(sources, key=lambda other: (sources[other], other), default=doc)
        if source != doc and sources[source]:
            own, other = shingles(text), shingles(texts[source])
            if 100 * len(own & other) >= 80 * len(own | other):
                want[doc] = ""
    return want


def test_removed_lines_equal_brute_force(make_docs, odd_texts):
    texts = odd_texts + [(1000, "a b\n\n \nc\na b\n\n \nc\na b"), (1001, "x\na b\n\n \nc\n"), (1002, "a b\nc"), (1004, "a b c d e f g h\ni j\nk"), (1005, "own words of this\na b c d e f g h\ni j\nk\nc\nand more of its own"), (1003, "same\n" * 5)]
    docs = make_docs(texts)
    cleaned = remove_repeated_chunks(docs)
    assert cleaned.columns == [*docs.columns, "chunks_removed"]
    rows = cleaned.collect()
    assert {r.doc_id: r.text for r in rows} == without_repeated_lines(sorted(texts))
    assert all((r.chunks_removed > 0) == (r.text != text) for r, (_, text) in zip(sorted(rows, key=lambda r: r.doc_id), sorted(texts), strict=True))
    assert remove_repeated_chunks(make_docs([])).count() == 0


def test_shared_lines_go_whole_wherever_they_stand(make_docs):
    shared = {n: [f"line {i} of a passage of {n}" for i in range(n)] for n in (2, 3, 5, 8, 40)}
    first = [(n, "\n".join([f"before {n}", *lines, f"after {n}"])) for n, lines in shared.items()]
    own = {n: "\n".join(f"line {n} of text {i} that no other has" for i in range(n)) for n in shared}
    later = [(100 + n, "\n".join([own[n], "second", *lines, f"end {n}"])) for n, lines in shared.items()]
    got = {r.doc_id: (r.text, r.chunks_removed) for r in remove_repeated_chunks(make_docs(first + later)).collect()}
    assert got == {n: (text, 0) for n, text in first} | {100 + n: (f"{own[n]}\nsecond\nend {n}", 1) for n in shared}


def test_lines_of_rows_that_share_an_id_or_have_none(make_docs):
    text = "one line of a text\nand another line of it"
    got = remove_repeated_chunks(make_docs([(1, text), (1, text), (1, "new\n" + text), (2, text)])).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, "new"), (1, text), (1, text), (2, "")]
    got = remove_repeated_chunks(make_docs([(None, text), (None, text), (1, text)])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, text), (0, text), (1, "")]


def test_source_code_keeps_its_brackets(make_docs):
    code = "int {0}(int x) {{\n    if (x > {1}) {{\n        return {0}{1};\n    }}\n}}\n\nint twice_{0}(int y) {{\n    while (y < {1}) {{\n        y = y * {1};\n    }}\n}}\n"
    rows = [(1, code.format("first", 3)), (2, code.format("second", 7))]
    assert {r.doc_id: r.text for r in remove_repeated_chunks(make_docs(rows)).collect()} == dict(rows)


def test_near_copies_go_whole_and_shared_passages_alone(make_docs):
    lines = [" ".join(f"w{i}x{j}" for j in range(15)) for i in range(12)]
    copy = [line.replace("x7", "x7y") if i in (2, 9) else line for i, line in enumerate(lines)]
    part = [f"another {line[::-1]}" for line in lines[:9]]
    got = remove_repeated_chunks(make_docs([(1, "\n".join(lines)), (2, "\n".join(copy)), (3, "\n".join(part + lines[6:]))])).collect()
    assert {r.doc_id: r.text for r in got} == {1: "\n".join(lines), 2: "", 3: "\n".join(part)}


def test_texts_are_shuffled_once(spark, make_docs, tmp_path):
    lines = [" ".join(f"w{i}x{j}" for j in range(15)) for i in range(12)]
    rows = [(n, "\n".join([*lines, f"end {n}"])) for n in range(7)]
    make_docs(rows).write.parquet(str(tmp_path / "docs"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = remove_repeated_chunks(spark.read.parquet(str(tmp_path / "docs")).select("doc_id", "text"))
        assert {r.doc_id: r.text for r in cleaned.collect()} == {0: rows[0][1]} | dict.fromkeys(range(1, 7), "")
        plan = cleaned._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"ReusedExchange \[\w+#\d+L?, \w+#\d+, _doc#", plan)


def test_copies_meet_their_source_in_every_group(make_docs, monkeypatch):
    monkeypatch.setattr("scenelake.llm.line_chunks.GROUP_COPIES", 2)
    lines = [" ".join(f"w{i}x{j}" for j in range(15)) for i in range(12)]
    rows = [(n, "\n".join([*lines, f"end {n}"])) for n in range(9)]
    assert {r.doc_id: r.text for r in remove_repeated_chunks(make_docs(rows)).collect()} == {0: rows[0][1]} | dict.fromkeys(range(1, 9), "")
