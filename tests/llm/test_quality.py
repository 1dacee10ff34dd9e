import re
from collections import Counter

from scenelake.llm.quality import judge

CLEAN = """The old house stood at the end of a narrow lane, and its windows looked out over the river.
Every morning a boat came by with letters, bread and news from the town.
My aunt would walk down to the landing, talk with the skipper for a while, and carry everything back up in one basket.
In winter, when ice closed the water, we had to wait for weeks until somebody crossed the hills on skis."""


def test_measures_equal_brute_force(make_docs, odd_texts):
    want = {}
    for doc, text in odd_texts:
        words = re.findall(r"[^ \t-\r]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        counts, repeated = Counter(windows), set()
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated.update((i, i + 1, i + 2))
        lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[doc] = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed)
    judged = judge(make_docs(odd_texts)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in judged} == want
    assert not any(r.kept and r.base_failed for r in judged)


def test_verdicts(make_docs):
    rows = [(1, CLEAN), (2, CLEAN.replace(" ", "### ")), (3, "ganz " * 80), (4, "too short"), (5, None)]
    broken = {r.doc_id: r.broken_rules for r in judge(make_docs(rows)).collect()}
    assert broken[1] == [] and "symbols" in broken[2] and "repeated_words" in broken[3]
    assert "too_short" in broken[4] and "too_short" in broken[5]
    assert judge(make_docs([])).count() == 0
