"""Quality rules: a table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.llm.tables import computed_once

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be by this are from or an at not "
    "der die das und zu den von mit ist des für auf nicht ein eine im dem sich auch "
    "le la les de du et un une que qui est pour dans par sur au pas avec "
    "el los las y en por con para se del al no lo como más"
).split()

_SPACES = " \t\n\x0b\f\r"
_SPACE_RUN = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A document fails when ``100 * part`` is out of ``least`` to ``most`` times ``whole``.

    Documents of fewer than ``from_words`` words are too short to judge by it.
    """

    name: str
    part: str
    whole: str
    least: float = 0
    most: float = float("inf")
    from_words: int = 0


#: Rules that every kept document satisfies, whatever the table below says.
BASE_RULES = (
    Rule("too_short", "n_words", "_unit", least=5000),
    Rule("repeated_words", "n_repeat_words", "n_words", most=50),
)
#: Ratios in percent.  Clean prose of any of the four languages passes with room to spare.
RULES = (
    Rule("word_length", "word_chars", "n_words", least=250, most=1200),
    Rule("symbols", "n_symbols", "n_words", most=20),
    Rule("exclamations", "n_exclamations", "n_words", most=50),
    Rule("stop_words", "n_stop_words", "n_words", least=4, from_words=100),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=50),
)


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _sorted_windows(words: Column) -> Column:
    """Hash and place of every three-word window, with equal windows side by side."""
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    pairs = F.zip_with(words, following, lambda a, b: F.xxhash64(a, b))
    after = F.slice(words, 3, F.greatest(F.size(words), F.lit(1)))
    windows = F.slice(F.zip_with(pairs, after, lambda pair, word: F.xxhash64(pair, word)), 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))


def _covered(starts: Column) -> Column:
    """Words covered by three-word windows that begin at these sorted places."""
    gaps = F.zip_with(starts, F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))), lambda a, b: F.least(b - a, F.lit(3)))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.coalesce(gap, F.lit(3)))


def measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts that rules refer to, all as ``long`` columns.

    A null text has no words, and all its counts are 0.  Columns of the same
    names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, _SPACES, "")) > 0)
    split = docs.withColumn("_words", F.filter(F.split(text, _SPACE_RUN), lambda word: word != ""))
    split = split.withColumn("_lines", lines).withColumn("_windows", _sorted_windows(F.col("_words")))
    windows = F.col("_windows")
    twins = F.flatten(F.zip_with(
        windows, F.slice(windows, 2, F.greatest(F.size(windows), F.lit(1))),
        lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))))
    split = split.withColumn("_repeated", F.sort_array(F.array_distinct(twins)))
    counts = {
        "_unit": F.lit(1),
        "n_words": F.size("_words"),
        "word_chars": F.length(F.translate(text, _SPACES, "")),
        "n_symbols": _without(text, _SYMBOLS),
        "n_exclamations": _without(text, "!"),
        "n_stop_words": F.size(F.filter("_words", lambda word: F.lower(F.rtrim(word, F.lit(".,;:!?"))).isin(STOP_WORDS))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _covered(F.col("_repeated")),
    }
    counted = split.withColumns({name: value.cast("long") for name, value in counts.items()})
    return computed_once(counted.drop("_words", "_lines", "_windows", "_repeated"), *counts)


def broken(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a measured document breaks."""

    def breaks(rule: Rule) -> Column:
        part, whole = 100 * F.col(rule.part), F.col(rule.whole)
        fails = part < rule.least * whole
        if rule.most != float("inf"):
            fails = fails | (part > rule.most * whole)
        return F.when(fails & (F.col("n_words") >= rule.from_words), F.lit(rule.name))

    return F.array_compact(F.array(*map(breaks, rules)))


def judge(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the measures, ``base_failed``, ``broken_rules`` and ``kept`` to each document.

    Every row is judged by itself, so repeated rows get equal verdicts.  A null
    or empty text has no words and is not kept.  Columns that have one of these
    names are replaced.
    """
    judged = measures(docs, text_column).withColumn("base_failed", F.size(broken(BASE_RULES)) > 0)
    judged = judged.withColumn("broken_rules", broken(BASE_RULES + RULES))
    return judged.withColumn("kept", F.size("broken_rules") == 0).drop("_unit")
