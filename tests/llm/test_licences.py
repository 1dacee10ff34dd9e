import re

from scenelake.llm.licences import TEMPLATES, needed_words, scan_licences, word_pairs


def test_matches_equal_brute_force(make_docs, odd_texts):
    grant = next(text for _, text in TEMPLATES if text.startswith("Permission is"))
    texts = [(1000, "Some text.\nReleased under the MIT License.\nMore."), (1001, "Intro\n\n" + grant.replace(", to", ",\nto").replace("merge, ", "") + "\n\nEnd"),
             (1002, "LICENSED UNDER CC BY-NC 4.0!"), (1003, "The licensed version of the public software")]
    known = [(name, set(word_pairs(text))) for name, text in TEMPLATES]
    want = {}
    for doc, text in odd_texts + texts:
        want[doc] = set()
        for passage in {*(text or "").split("\n"), *re.split(r"\n[ \t\r]*\n\s*", text or "")}:
            pairs = set(word_pairs(passage))
            percent, name = max((200 * len(pairs & t) / (len(pairs) + len(t)), name) for name, t in known)
            if percent >= 80:
                want[doc].add((name, passage))
    got = scan_licences(make_docs(odd_texts + texts)).collect()
    assert {r.doc_id: {(m.licence, m.passage) for m in r.licences} for r in got} == want
    assert [len(want[i]) for i in range(1000, 1004)] == [1, 1, 1, 0]
    assert scan_licences(make_docs([])).count() == 0


def test_every_similar_passage_holds_a_needed_word():
    pairs = word_pairs("Licensed under the Apache License, Version 2.0.")
    needed = needed_words(pairs, 80)
    without = [p for p in pairs if needed.isdisjoint(p.split())]
    assert 200 * len(without) / (len(pairs) + len(without)) < 80


def test_statements_inside_longer_text(make_docs):
    grant = next(text for _, text in TEMPLATES if text.startswith("Permission is"))
    words = grant.split(" ")
    lines = [" ".join(words[i:i + 9]) for i in range(0, len(words), 9)]
    comment = lambda mark: "\n".join([f"{mark} Copyright 2020 Example Ltd.", mark, *(f"{mark} {line}" for line in lines), mark, *(f"{mark} Note {i} on file {i} of part {i}." for i in range(20)), "int x;"])
    short = "Copyright 2020 Example Ltd. All rights reserved. Released under the MIT License. See LICENSE for details."
    two = "The code is licensed under the Apache License, Version 2.0, and all of its pictures are licensed under CC BY-SA 4.0 if not marked."
    other = "All of the code in here is licensed under the Apache License, Version 1.1 and nothing else."
    got = {r.doc_id: r.licences for r in scan_licences(make_docs([(1, comment(" *")), (2, comment("#")), (3, short), (4, two), (5, other), (6, short + "\n" + short)])).collect()}
    assert {i: sorted(m.licence for m in found) for i, found in got.items()} == {
        1: ["MIT"], 2: ["MIT"], 3: ["MIT"], 4: ["Apache-2.0", "CC-BY-SA-4.0"], 5: [], 6: ["MIT", "MIT"]}
    assert got[3][0].passage == "Released under the MIT License" and got[3][0].percent == 100
    assert word_pairs(got[1][0].passage) == word_pairs(grant)


def test_related_licences_keep_their_names(make_docs):
    notice = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    work = "This work is licensed under a Creative Commons {} License."
    texts = {
        "AGPL-3.0-or-later": notice.format("program", "Affero ", "3"), "LGPL-3.0-or-later": notice.format("library", "Lesser ", "3"),
        "LGPL-2.1-or-later": notice.format("library", "Lesser ", "2.1"), "GPL-3.0-or-later": notice.format("program", "", "3"), "GPL-2.0-or-later": notice.format("program", "", "2"),
        "CC-BY-3.0": work.format("Attribution 3.0 Unported"), "CC-BY-4.0": work.format("Attribution 4.0 International"), "CC-BY-SA-3.0": work.format("Attribution-ShareAlike 3.0 Unported"),
    }
    got = {r.doc_id: {m.licence for m in r.licences} for r in scan_licences(make_docs(list(enumerate(texts.values())))).collect()}
    assert got == {i: {name} for i, name in enumerate(texts)}
