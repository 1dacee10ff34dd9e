"""Personal data in texts: checked formats, and boosted trees over further candidates.

Four kinds have formats that can be checked.  For what those leave out, such as
keys and numbers in other notations, generators propose many overlapping spans;
trees score them by format and surroundings, and a calibrated threshold selects.
Every candidate takes part in both, always held out from the trees that score it.
All of it runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.llm.tables import stored

_LOCAL = "A-Za-z0-9._%+-"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Kinds with a checked format, in order.  Repetitions don't backtrack and no
#: match is tried from inside a run, so long runs of one character class take linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9](?:[\x20().-]*+[0-9])++",
}
_TOKEN = "A-Za-z0-9_+/=@.-"
#: Generators of candidates: long numbers in any notation, and long words with a digit or an @.
GENERATORS = {
    "number": r"[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+",
    "key": rf"(?:\G|(?<![{_TOKEN}]))(?=[A-Za-z_+/=.-]*+[0-9@])[{_TOKEN}]{{8,}}+",
}
#: Parts of the candidates; each is scored by trees that the others fit.
FOLDS = 2
#: Share of selected candidates that must be personal data.
PRECISION = 0.98

_CONTEXT = 24
_ASSIGNED = r"""(?i)(?:token|key|secret|password|passwd)["']?\s*[=:]\s*["']?$"""
_FEATURES = ("size", "digits", "letters", "capitals", "separators", "at_signs", "dots", "quoted", "assigned", "named", "letter_after")


def _located(text: Column, pattern: str) -> Column:
    """Matches of a pattern: ``start`` and ``end`` in characters, ``value``, ``before`` and ``after``.

    What lies between the matches gives their places.
    """
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda gap, value: F.struct(
        gap.alias("gap"), value.alias("value"), F.length(gap).alias("ahead"), F.length(value).alias("size")))
    parts = F.zip_with(parts, F.slice(gaps, 2, F.size(values)), lambda part, after: F.struct(part.alias("part"), F.left(after, F.lit(1)).alias("after")))
    empty = F.from_json(F.lit("[]"), "array<struct<start: int, end: int, value: string, before: string, after: string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def add(total: Column, x: Column) -> Column:
        part, begin = x["part"], total["at"] + x["part"]["ahead"]
        found = F.struct(begin.alias("start"), (begin + part["size"]).alias("end"), part["value"].alias("value"),
                         F.right(part["gap"], F.lit(_CONTEXT)).alias("before"), x["after"].alias("after"))
        return F.struct((begin + part["size"]).alias("at"), F.concat(total["found"], F.array(found)).alias("found"))

    return F.when(F.size(values) > 0, F.aggregate(parts, start, add)["found"]).otherwise(empty)


def _count(value: Column, characters: str) -> Column:
    return F.length(value) - F.length(F.regexp_replace(value, f"[{characters}]", ""))


def _passes_luhn(digits: Column) -> Column:
    turned = F.reverse(digits)
    doubled = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(turned, i, 1).cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = F.translate(value, " -", "")
        return F.length(digits).between(16, 19) & _passes_luhn(digits)
    if kind == "phone":
        return _count(value, "0-9").between(8, 15)
    return F.lit(True)


def _no_spans() -> Column:
    return F.from_json(F.lit("[]"), "array<struct<kind: string, start: int, end: int>>")


def _scan(docs: DataFrame) -> DataFrame:
    """Per row: ``checked`` spans of the four kinds and ``candidates`` of the generators."""
    for kind, pattern in (PATTERNS | GENERATORS).items():
        # a cheap test first: most texts hold no @ and few hold long numbers
        likely = F.contains("text", F.lit("@" if kind == "email" else "+")) if kind in ("email", "phone") else F.col("text").rlike("[0-9@]")
        docs = docs.withColumn(f"_{kind}", F.when(likely, _located(F.col("text"), pattern)))

    def checked(kind: str) -> Column:
        valid = F.filter(f"_{kind}", lambda x: _valid(kind, x["value"]))
        spans = F.transform(valid, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
        return F.coalesce(spans, _no_spans())

    def proposed(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("at")))

    candidates = F.flatten(F.array_compact(F.array(*map(proposed, GENERATORS))))
    return docs.select("row", "id", F.concat(*map(checked, PATTERNS)).alias("checked"), candidates.alias("candidates"))


def _features(found: DataFrame) -> DataFrame:
    """One row per candidate that no checked span covers or meets, or that is one: features and a weak label.

    A candidate counts as personal data if a checked span overlaps it or if
    it is assigned to a name such as ``token``.  Copies of a candidate and what
    precedes it share a ``fold``.
    """
    rows = found.select("row", "checked", F.explode("candidates").alias("c")).select("row", "checked", "c.kind", "c.at.*")
    checked = F.exists("checked", lambda x: (x["start"] < F.col("end")) & (x["end"] > F.col("start")))
    value, before = F.col("value"), F.col("before")
    fold = F.pmod(F.xxhash64("value", "before"), F.lit(FOLDS)).cast("int").alias("fold")
    rows = rows.select("row", "kind", "start", "end", fold, checked.alias("known"), F.struct(
        F.length(value).alias("size"), _count(value, "0-9").alias("digits"), _count(value, "A-Za-z").alias("letters"), _count(value, "A-Z").alias("capitals"),
        _count(value, r"\x20()-").alias("separators"), _count(value, "@").alias("at_signs"), _count(value, ".").alias("dots"),
        before.rlike("[\"']$").cast("int").alias("quoted"), before.rlike("[=:]\\s*[\"']?$").cast("int").alias("assigned"),
        before.rlike("(?i)(?:token|key|secret|pass|tel|phone|fax|call|card|iban|account|mail)").cast("int").alias("named"),
        F.col("after").rlike("[A-Za-z]").cast("int").alias("letter_after")).alias("f"), before.rlike(_ASSIGNED).alias("secret"))
    return rows.select("row", "kind", "start", "end", "fold", "known", (F.col("known") | F.col("secret")).cast("double").alias("label"), "f.*")


def _fit(rows: DataFrame) -> tuple[list[GBTClassificationModel], float] | None:
    """Trees for each fold of the candidates, fitted on all others, and the threshold that all candidates calibrate.

    Candidates with equal features and label are one row with their number as weight.
    """
    keys = ["fold", *_FEATURES, "label"]
    counted = stored(_assembled(rows.groupBy(*keys).agg(F.count("*").cast("double").alias("weight")).sortWithinPartitions(*keys)), "candidate_counts")
    if counted.select("fold", "label").distinct().count() < 2 * FOLDS:
        return None
    trees = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=12, maxDepth=4, stepSize=0.3, seed=1)
    models = [trees.fit(counted.where(F.col("fold") != fold)) for fold in range(FOLDS)]
    level = F.floor(100 * vector_to_array("probability")[1])
    levels = _scored(counted, models).groupBy(level.alias("level")).agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).collect()
    right = chosen = 0
    threshold = None
    for row in sorted(levels, key=lambda row: -row["level"]):
        right, chosen = right + row["right"], chosen + row["n"]
        if right >= PRECISION * chosen:
            threshold = row["level"] / 100
    return None if threshold is None else (models, threshold)


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(rows).drop(*_FEATURES)


def _scored(rows: DataFrame, models: list[GBTClassificationModel]) -> DataFrame:
    """Score each candidate by the trees that were fitted without its fold."""
    return reduce(DataFrame.unionByName, (model.transform(rows.where(F.col("fold") == fold)) for fold, model in enumerate(models)))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in each text, in characters with the end exclusive.

    Returns ``id``, ``checked`` (kinds email, ip, card and phone, whose format
    holds) and ``selected`` (kinds number and key, from the trees, none of which
    overlaps a checked span), each by kind and start, for each input row.  A
    null or empty text has no spans.  If a corpus has no candidates of both
    sorts to learn from, nothing is selected.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = stored(_scan(source), "spans")
    rows = _features(found)
    fitted = _fit(rows)
    if fitted is None:
        return found.select("id", "checked", _no_spans().alias("selected"))
    models, threshold = fitted
    chosen = _scored(_assembled(rows.where("NOT known")), models).where(vector_to_array("probability")[1] >= threshold)
    selected = chosen.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("selected"))
    return found.join(selected, "row", "left").select("id", "checked", F.coalesce("selected", _no_spans()).alias("selected"))
