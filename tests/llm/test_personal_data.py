import random
import re

from pyspark.sql import functions as F

from scenelake.llm import personal_data
from scenelake.llm.personal_data import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_checked_spans_equal_plain_patterns(make_docs, odd_texts):
    # addresses and numbers made up for the test
    parts = ["a", "b1", "@", ".", "-", " ", "+", "1", "25", "256", "0", "(", ")", "é", "4111 1111 1111 1111", "+1 (555) 010-9999", "x.y@z.example", "_", "%", "10.0.0.1", "😀"]
    rng = random.Random(2)
    texts = odd_texts + [(1000 + i, "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))) for i in range(1500)]
    want = {i: [(kind, *m.span()) for kind, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(kind, m[0])] for i, text in texts}
    long = [(5000, "1" * 100_000), (5001, "a" * 100_000), (5002, "1 " * 50_000)]
    got = find_personal_data(make_docs(texts + long)).collect()
    assert {r.id: [tuple(s) for s in r.checked] for r in got} == want | {i: [] for i, _ in long}


def test_trees_find_keys_and_leave_prose(make_docs):
    rng = random.Random(3)  # secrets made up for the test
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    texts = [(i, f'in the year {rng.randint(1000, 2000)} a token = "{key()}" was sent to box-number{i}x') for i in range(300)]
    found = find_personal_data(make_docs(texts)).collect()
    spans = {r.id: [texts[r.id][1][s.start:s.end] for s in r.selected] for r in found}
    assert sum(len(s) == 1 and len(s[0]) == 40 for s in spans.values()) > 290


def test_trees_and_threshold_take_all_candidates(spark, monkeypatch):
    counts = []
    keep = personal_data.stored

    def stored(df, name):
        table = keep(df, name)
        if name == "candidate_counts":
            counts.append(table.agg(F.sum("weight")).first()[0])
        return table

    monkeypatch.setattr(personal_data, "stored", stored)
    # secrets and words made up for the test
    letters = F.translate(F.sha2(F.col("id").cast("string"), 256), "0123456789", "ghijklmnop")
    text = F.when(F.col("id") % 2 == 0, F.format_string('token = "k1%s"', letters)).otherwise(F.format_string("box-number%dx", "id"))
    found = find_personal_data(spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert counts == [30_000]
    assert found.where("size(selected) = 1").agg(F.count("*"), F.max(F.col("id") % 2)).first()[:] == (15_000, 0)


def test_nothing_to_learn_from(make_docs):
    assert find_personal_data(make_docs([])).count() == 0
    assert [(r.checked, r.selected) for r in find_personal_data(make_docs([(1, None), (None, "")])).collect()] == [([], []), ([], [])]
