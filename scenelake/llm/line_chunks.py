"""Line dedup: runs of lines that occur earlier in the corpus are removed.

Every pair of neighbouring lines is looked up, so a shared run is found whole,
wherever it stands.  Runs of few words stay: lines such as closing brackets
recur in any source code, and cutting them would break it.  A document that is
a near copy of an earlier one goes as a whole, so that no fragment is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.llm.tables import computed_once, stored

#: Matches a line that holds more than white space.
NOT_BLANK = r"[^\x20\x09-\x0D]"
#: Words that a run must hold to be removed.
LEAST_WORDS = 10
#: Words of a shingle, and the share of shingles that a near copy has in common with its original.
SHINGLE_WORDS = 5
COPY_PERCENT = 80
#: Documents that are compared with their common source in one group.
GROUP_COPIES = 1000


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(NOT_BLANK + "+"))


def _line_pairs(source: DataFrame, value: Callable[[Column, Column, Column, Column], Column]) -> DataFrame:
    """One ``pair`` for each line pair: ``value`` of its text, its first and last line number and the text's words by line.

    A pair is a line and the next one that isn't blank, with the blank lines between.
    """
    lines = computed_once(source.withColumn("lines", F.split("text", "\n")).drop("text"), "lines")
    counted = computed_once(lines.withColumn("words", F.transform("lines", _count_words)), "words")
    placed = computed_once(counted.withColumn("at", F.array_compact(F.transform("words", lambda n, at: F.when(n > 0, at)))), "at")
    n = F.greatest(F.size("at") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("at", 1, n), F.slice("at", 2, n), lambda low, high: value(
        F.array_join(F.slice("lines", low + 1, high - low + 1), "\n"), low, high, F.col("words")))
    return placed.select("id", "doc", F.explode(pairs).alias("pair"))


def _repeated_pairs(source: DataFrame) -> DataFrame:
    """Places of all line pairs that occur twice or more, with the SHA-256 digest of their text, and their words."""
    hashes = _line_pairs(source, lambda text, low, high, words: F.xxhash64(text)).select(F.col("pair").alias("hash"))
    repeated = stored(hashes.groupBy("hash").count().where("count > 1").select("hash"), "repeated_hashes")
    pairs = _line_pairs(source, lambda text, low, high, words: F.struct(
        F.xxhash64(text).alias("hash"), F.unhex(F.sha2(text, 256)).alias("digest"), low.alias("low"), high.alias("high"),
        F.get(words, low).alias("low_words"), F.get(words, high).alias("high_words")))
    return stored(pairs.select("id", "doc", "pair.*").join(repeated, "hash", "left_semi").drop("hash"), "repeated_pairs")


def _long_runs(later: DataFrame, least_words: int) -> DataFrame:
    """Join repeated line pairs into runs and keep those of enough words: first and last line number."""
    in_text = Window.partitionBy("id", "doc").orderBy("low")
    begins = F.coalesce(F.lag("high").over(in_text) != F.col("low"), F.lit(True)).cast("int")
    numbered = later.dropDuplicates(["id", "doc", "low"]).withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_text))
    runs = numbered.groupBy("id", "doc", "run").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), (F.sum("low_words") + F.max_by("high_words", "low")).alias("words"))
    return runs.where(F.col("words") >= least_words)


def _joined(keyed: DataFrame, id_column: str, marks: DataFrame, how: str) -> DataFrame:
    """Join documents with what is known of their ``id`` and ``doc``.

    Rows without an id are left out and no column is renamed before the join,
    so that all such joins of a query read the same shuffled texts.
    """
    marks = marks.withColumnsRenamed({"id": "_id", "doc": "_of"})
    return keyed.where(F.col(id_column).isNotNull()).join(marks, (F.col(id_column) == F.col("_id")) & (F.col("_doc") == F.col("_of")), how)


def _near_copies(keyed: DataFrame, id_column: str, text_column: str, later: DataFrame) -> DataFrame:
    """Documents that are nearly the same as the earlier one that most of their repeated lines stand in."""
    words = F.sum(F.col("low_words") + F.col("high_words")).alias("words")
    shared = later.where(F.col("first.id") < F.col("id")).groupBy("id", "doc", F.struct("first.id", "first.doc").alias("source")).agg(words)
    main = stored(shared.groupBy("id", "doc").agg(F.max_by("source", F.struct("words", "source")).alias("source")), "main_sources")
    equal = F.col("doc") == F.col("source.doc")

    # A document meets its source in a group; a source of many is sent to several groups.
    sizes = main.where(~equal).groupBy("source").agg(F.ceil(F.count("*") / GROUP_COPIES).alias("parts"))
    copies = main.where(~equal).join(sizes, "source").select("id", "doc", F.struct("source", F.pmod(F.xxhash64("id"), "parts").alias("part")).alias("group"), F.lit(1).alias("place"))
    sources = sizes.select("source.*", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda part: F.struct("source", part.alias("part")))).alias("group"), F.lit(0).alias("place"))
    groups = stored(copies.unionByName(sources).groupBy("id", "doc").agg(F.collect_list(F.struct("group", "place")).alias("groups")), "compared")

    words = _joined(keyed, id_column, groups, "inner").select(F.col("_id").alias("id"), F.col("_of").alias("doc"), "groups", _words(F.col(text_column)).alias("words"))
    words = computed_once(words, "words")
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    own = F.array_distinct(F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice("words", i + 1, SHINGLE_WORDS))))
    sets = computed_once(words.select("id", "doc", "groups", own.alias("own")), "own").select("id", "doc", "own", F.inline("groups"))
    both = sets.withColumn("other", F.first("own").over(Window.partitionBy("group").orderBy("place"))).where("place = 1")
    sized = computed_once(both.select("id", "doc", F.size(F.array_intersect("own", "other")).alias("common"), (F.size("own") + F.size("other")).alias("sizes")), "common", "sizes")
    near = sized.where(100 * F.col("common") >= COPY_PERCENT * (F.col("sizes") - F.col("common"))).select("id", "doc")
    return near.unionByName(main.where(equal).select("id", "doc")).distinct()


def remove_repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove runs of lines that also occur earlier, byte for byte.

    A run has two lines and ``least_words`` words at least.  Earlier means in a
    document of smaller id, or further ahead in the same document; runs are
    judged on the input, and blank lines don't count as lines of a run.  The
    first occurrence of every run stays.  A document whose text is nearly that
    of an earlier one, with which it shares most of its repeated lines, is left
    empty.  All columns stay; ``chunks_removed``, the number of gaps, is added
    or replaced.  A null or empty text stays as it is.  Rows that share an id
    and a text keep the same lines; rows without an id come first and are left
    whole.
    """
    docs = docs.drop("chunks_removed")
    columns, id_column, text_column = docs.columns, *(f"c{docs.columns.index(c)}" for c in (id_column, text_column))
    docs = docs.toDF(*(f"c{i}" for i in range(len(columns))))  # no name can clash with those used below
    keyed = docs.withColumn("_doc", F.xxhash64(text_column))
    source = keyed.select(F.col(id_column).alias("id"), F.col("_doc").alias("doc"), F.col(text_column).alias("text"))
    found = _repeated_pairs(source)
    firsts = found.groupBy("digest").agg(F.min(F.struct("id", "low", "doc")).alias("first"))
    firsts = stored(firsts, "first_places")  # a table of its own, so that Spark can split a very common pair's rows
    later = stored(found.join(firsts, "digest").where(F.struct("id", "low") > F.struct("first.id", "first.low")).drop("digest"), "later_pairs")
    gone = _long_runs(later, least_words).groupBy("id", "doc").agg(F.flatten(F.collect_list(F.sequence("low", "high"))).alias("gone"))
    gone = gone.join(_near_copies(keyed, id_column, text_column, later).withColumn("copy", F.lit(True)), ["id", "doc"], "full").withColumn("gone", F.coalesce("gone", F.array().cast("array<int>")))

    joined = _joined(keyed, id_column, gone.withColumnsRenamed({"gone": "_gone", "copy": "_copy"}), "left")
    text = F.col(text_column)
    cut = computed_once(joined.withColumn("_lines", F.when(F.col("_gone").isNotNull() & F.col("_copy").isNull(), F.split(text, "\n"))), "_lines")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone"), lambda at: F.get("_lines", at))
    gaps = F.size(F.array_except("_gone", F.transform("_gone", lambda at: at + 1)))
    cleaned = F.when(F.col("_copy"), "").when(F.col("_gone").isNotNull(), F.array_join(kept, "\n")).otherwise(text)
    removed = F.when(F.col("_copy"), 1).when(F.col("_gone").isNotNull(), gaps).otherwise(0).alias("chunks_removed")
    cleaned = computed_once(cut.select(*(cleaned.alias(c) if c == text_column else F.col(c) for c in docs.columns), removed), text_column, "chunks_removed")
    whole = docs.where(F.col(id_column).isNull()).withColumn("chunks_removed", F.lit(0))
    return cleaned.select(*docs.columns, "chunks_removed").unionByName(whole).toDF(*columns, "chunks_removed")
