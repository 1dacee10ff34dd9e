"""Licence scans: passages compared with licence statements by shared word pairs."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.llm.tables import computed_once

#: One characteristic paragraph or sentence of each licence, by SPDX identifier.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)


def word_pairs(text: str) -> list[str]:
    """Distinct pairs of neighbouring words of a text, as Spark's side finds them."""
    words = re.findall(r"[0-9a-z]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def needed_words(pairs: list[str], percent: int) -> set[str]:
    """Words of which a passage must hold one to be similar enough to a template.

    A Dice coefficient of ``percent`` needs this share of the template's own
    pairs: ``d / (2 - d)``.  Words are taken, rarest kind (longest) first, until
    the pairs without any of them are too few.
    """
    needed = math.ceil(len(pairs) * percent / (200 - percent))
    chosen: set[str] = set()
    for word in sorted({w for pair in pairs for w in pair.split()}, key=lambda w: (-len(w), w)):
        if sum(chosen.isdisjoint(pair.split()) for pair in pairs) < needed:
            break
        chosen.add(word)
    return chosen


def needed_pairs(pairs: list[str], percent: int) -> list[str]:
    """Word pairs, longest first, of which a passage must hold one to be similar enough to a template."""
    needed = math.ceil(len(pairs) * percent / (200 - percent))
    return sorted(pairs, key=lambda pair: (-len(pair), pair))[:len(pairs) - needed + 1]


def _with_pairs(passages: Column) -> Column:
    """Each passage with its distinct word pairs and their number.

    One step hands its values to the next, so that nothing is computed twice.
    """
    words = F.transform(passages, lambda passage: F.struct(
        passage.alias("passage"), F.filter(F.split(F.lower(passage), "[^0-9a-z]+"), lambda word: word != "").alias("words")))
    pairs = F.transform(words, lambda x: F.struct(x["passage"].alias("passage"), F.array_distinct(F.array_compact(F.zip_with(
        x["words"], F.slice(x["words"], 2, F.greatest(F.size(x["words"]), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b))))).alias("pairs")))
    return F.transform(pairs, lambda x: F.struct(x["passage"].alias("passage"), x["pairs"].alias("pairs"), F.size(x["pairs"]).alias("n")))


def _best(pairs: Column, n: Column, templates: Column, percent: int) -> Column:
    """The closest template's coefficient and licence; size bounds rule out most templates."""
    fitting = F.filter(templates, lambda t: (200 - percent) * F.least(t["n"], n) >= percent * F.greatest(t["n"], n))
    return F.array_max(F.transform(fitting, lambda t: F.struct(
        (200 * F.size(F.array_intersect(t["pairs"], pairs)) / (t["n"] + n)).alias("percent"), t["licence"].alias("licence"))))


def _windows(text: Column, found: DataFrame, templates: Column, known: list[str], percent: int) -> DataFrame:
    """Replace ``licences``, the matches so far, by a struct of them and of matching windows.

    A window has as many words as the template.  Enough shared pairs must lie
    close together; a window then begins at the first of them.
    """
    step = lambda df, **fields: computed_once(df.withColumn("licences", F.struct(*(value.alias(name) for name, value in fields.items()))), "licences")
    now = F.col("licences")
    # Each token is a word with what stands before it, so that tokens join to the text again.
    cut = step(found, whole=now["whole"], tokens=F.when(now["likely"], F.regexp_extract_all(text, F.lit("[^0-9A-Za-z]*[0-9A-Za-z]+"), F.lit(0))))
    worded = step(cut, whole=now["whole"], tokens=now["tokens"], words=F.transform(now["tokens"], lambda token: F.lower(F.regexp_replace(token, "[^0-9A-Za-z]+", ""))))
    n = F.greatest(F.size(now["words"]) - 1, F.lit(0))
    paired = step(worded, whole=now["whole"], tokens=now["tokens"], pairs=F.zip_with(F.slice(now["words"], 1, n), F.slice(now["words"], 2, n), lambda a, b: F.concat_ws(" ", a, b)))
    shared = F.array_compact(F.transform(now["pairs"], lambda pair, at: F.when(pair.isin(known), F.struct(at.alias("at"), pair.alias("pair")))))
    placed = step(paired, whole=now["whole"], tokens=now["tokens"], pairs=now["pairs"], shared=shared)
    hits = F.transform(templates, lambda t: F.struct(t.alias("t"), F.transform(
        F.filter(now["shared"], lambda x: F.array_contains(t["pairs"], x["pair"])), lambda x: x["at"]).alias("at")))
    hit = step(placed, whole=now["whole"], tokens=now["tokens"], pairs=now["pairs"], hits=F.when(F.size(now["shared"]) > 0, hits))

    def starts(x: Column) -> Column:
        dense = F.filter(x["at"], lambda at, i: F.get(x["at"], i + x["t"]["needed"] - 1) <= at + x["t"]["words"] - 2)
        return F.array_distinct(F.transform(dense, lambda at: F.least(at, F.size(now["tokens"]) - x["t"]["words"])))

    def window(t: Column, start: Column) -> Column:
        pairs = F.array_distinct(F.slice(now["pairs"], start + 1, t["words"] - 1))
        return F.struct((200 * F.size(F.array_intersect(t["pairs"], pairs)) / (t["n"] + F.size(pairs))).alias("percent"),
                        t["words"].alias("words"), (-start).alias("before"), t["licence"].alias("licence"))

    windows = F.flatten(F.transform(now["hits"], lambda x: F.transform(F.filter(starts(x), lambda start: start >= 0), lambda start: window(x["t"], start))))
    scored = step(hit, whole=now["whole"], tokens=now["tokens"], windows=windows)
    close = F.reverse(F.array_sort(F.filter(now["windows"], lambda w: w["percent"] >= percent)))
    none = F.filter(close, lambda w: F.lit(False))
    apart = lambda a, b: (a["words"] - a["before"] <= -b["before"]) | (b["words"] - b["before"] <= -a["before"])
    chosen = F.aggregate(close, none, lambda kept, w: F.when(F.forall(kept, lambda k: apart(k, w)), F.concat(kept, F.array(w))).otherwise(kept))
    best = step(scored, whole=now["whole"], tokens=now["tokens"], windows=chosen)
    return step(best, whole=now["whole"], windows=F.transform(now["windows"], lambda w: F.struct(
        w["percent"].alias("percent"), w["licence"].alias("licence"),
        F.regexp_replace(F.array_join(F.slice(now["tokens"], 1 - w["before"], w["words"]), ""), "^[^0-9A-Za-z]+", "").alias("passage"))))


def scan_licences(docs: DataFrame, text_column: str = "text", percent: int = 80) -> DataFrame:
    """Add ``licences``: passages whose word pairs match a licence statement.

    Each line, and each paragraph between blank lines, is a passage.  It is
    normalised to lower-case words and takes the template of the highest Dice
    coefficient, if that is at least ``percent``.  Statements inside longer
    text are found as windows of as many words as their template; of windows
    that overlap, the closest counts, unless a line or paragraph already shows
    the same.  Every match holds ``percent``, ``licence`` and ``passage``; equal
    passages of one text count once.  A null or empty text has no matches.  A
    column named ``licences`` is replaced.
    """
    known = [(name, word_pairs(text), len(re.findall(r"[0-9a-z]+", text.lower()))) for name, text in TEMPLATES]
    templates = F.array(*(F.struct(
        F.lit(name).alias("licence"), F.array(*map(F.lit, pairs)).alias("pairs"), F.lit(len(pairs)).alias("n"), F.lit(words).alias("words"),
        F.lit(math.ceil(len(pairs) * percent / (200 - percent))).alias("needed")) for name, pairs, words in known))
    needed = "|".join(sorted(set().union(*(needed_words(pairs, percent) for _, pairs, _ in known))))
    together = "|".join(sorted({pair.replace(" ", "[^0-9a-z]+") for _, pairs, _ in known for pair in needed_pairs(pairs, percent)}))
    text = F.coalesce(F.col(text_column), F.lit(""))
    passages = F.concat(F.split(text, "\n"), F.split(text, r"\n[\x20\t\r]*\n\s*"))
    likely = F.array_distinct(F.filter(passages, lambda passage: F.lower(passage).rlike(rf"(?<![0-9a-z])(?:{needed})(?![0-9a-z])")))

    source = computed_once(docs.withColumn("licences", F.struct(text.alias("text"), likely.alias("likely"))), "licences")
    closest = F.transform(_with_pairs(F.col("licences.likely")), lambda x: F.struct(x["passage"].alias("passage"), _best(x["pairs"], x["n"], templates, percent).alias("best")))
    whole = F.transform(F.filter(closest, lambda x: x["best"]["percent"] >= percent), lambda x: F.struct(
        x["best"]["percent"].alias("percent"), x["best"]["licence"].alias("licence"), x["passage"].alias("passage")))
    found = computed_once(source.withColumn("licences", F.struct(
        F.col("licences.text").alias("text"), whole.alias("whole"),
        ((F.size("licences.likely") > 0) & F.lower("licences.text").rlike(rf"(?<![0-9a-z])(?:{together})(?![0-9a-z])")).alias("likely"))), "licences")
    both = _windows(F.col("licences.text"), found, templates, sorted(set().union(*(pairs for _, pairs, _ in known))), percent)
    shown = lambda w: F.exists("licences.whole", lambda x: (x["licence"] == w["licence"]) & (F.contains(x["passage"], w["passage"]) | F.contains(w["passage"], F.trim(x["passage"]))))
    inside = F.coalesce(F.filter("licences.windows", lambda w: ~shown(w)), F.filter("licences.whole", lambda x: F.lit(False)))
    return computed_once(both.withColumn("licences", F.concat("licences.whole", inside)), "licences")
