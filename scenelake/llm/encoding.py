"""Encode and decode documents with a byte-level BPE vocabulary.

The corpus' frequent words are compiled, with their token ids, into a minimal
automaton that tasks map into memory; other words are merged exactly.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenelake.llm import byte_bpe, lexicon
from scenelake.llm.tables import stored
from scenelake.llm.word_hash import text_chunks
from scenelake.plans.workspace import run_dir
from scenelake.sources.files import write_file

#: Frequent words in the automaton.  It bounds the automaton's size, not what is encoded.
LEXICON_WORDS = 1 << 17
_CHUNK = 1 << 21


class SharedTables:
    """Integer arrays in one file that each task maps into memory."""

    def __init__(self, spark: SparkSession, arrays: dict[str, np.ndarray]) -> None:
        self.name = f"tables-{uuid.uuid4().hex}.npy"
        self.parts, at = {}, 0
        for name, values in arrays.items():
            self.parts[name] = (at, at + len(values))
            at += len(values)
        data = io.BytesIO()
        np.save(data, np.concatenate([v.astype(np.int32, copy=False) for v in arrays.values()]))
        path = f"{run_dir(spark, 'tables')}/{self.name}"
        write_file(spark, path, data.getvalue())
        spark.sparkContext.addFile(path)

    def load(self) -> dict[str, np.ndarray]:
        whole = _mapped(self.name)
        return {name: whole[a:b] for name, (a, b) in self.parts.items()}


@lru_cache(maxsize=8)
def _mapped(name: str) -> np.ndarray:
    return np.load(SparkFiles.get(name), mmap_mode="r").view(np.ndarray)


def word_counts(docs: DataFrame, text_column: str, tables: SharedTables, special: dict[bytes, int]) -> DataFrame:
    """How often each word occurs in all documents: ``word`` (bytes) and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = tables.load()["classes"]
        for batch in batches:
            for *_, data, offsets in text_chunks(batch.column(0), _CHUNK):
                found = byte_bpe.split_words(data, offsets, classes, special)
                if len(found.starts):
                    bounds = np.append(found.starts, len(data)).astype(np.int32)
                    every = pa.Array.from_buffers(pa.binary(), len(found.starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
                    counted = every.value_counts()
                    yield pa.RecordBatch.from_arrays([counted.field(0), counted.field(1)], ["word", "n"])

    counts = docs.select(text_column).mapInArrow(run, "word binary, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[bytes]:
    """The most frequent words, as many as fit in ``most`` without splitting a level.

    Levels are eighths of a power of two of the count, so the driver gets a few
    hundred level sizes and at most ``most`` words, however large the corpus.
    """
    levels = counts.withColumn("level", F.floor(8 * F.log2("n")))
    sizes = sorted(map(tuple, levels.groupBy("level").count().collect()), reverse=True)
    total, least = 0, None
    for level, size in sizes:
        total += size
        if total > most:
            break
        least = level
    return [] if least is None else [bytes(row["word"]) for row in levels.where(F.col("level") >= least).select("word").collect()]


def compile_lexicon(words: list[bytes], vocabulary: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The automaton of ``words`` with each word's token ids as its output."""
    words = sorted(set(words) - {b""})
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    ends = np.cumsum([len(w) for w in words]).astype(np.int64)
    starts = np.append(0, ends[:-1])[:len(words)]
    ids, counts = byte_bpe.merge_words(vocabulary, data, starts, ends)
    return lexicon.pack(lexicon.minimal_states(words)) | {"output": ids, "output_ends": np.append(0, np.cumsum(counts))}


def encoder(docs: DataFrame, vocabulary_path: str, text_column: str, output: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What adds token ids to the batches of ``docs``; a task can go on with them in the same Python process.

    It counts the words of ``docs`` first, to compile the frequent ones.
    """
    spark = docs.sparkSession
    vocabulary, special = byte_bpe.read_vocabulary(vocabulary_path)
    vocabulary["classes"] = byte_bpe.character_classes()
    counts = word_counts(docs, text_column, SharedTables(spark, {"classes": vocabulary["classes"]}), special)
    words = [word for word in frequent_words(stored(counts, "words"), LEXICON_WORDS) if word not in special]
    tables = SharedTables(spark, vocabulary | compile_lexicon(words, vocabulary))

    def ids_of(table: dict[str, np.ndarray], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = byte_bpe.split_words(data, offsets, table["classes"], special)
        number = lexicon.look_up(table, data, found.starts, found.ends)
        known, rare = number >= 0, (number < 0) & (found.special < 0)
        merged, merged_counts = byte_bpe.merge_words(table, data, found.starts[rare], found.ends[rare])
        at = np.zeros(len(number), dtype=np.int64)
        size = np.ones(len(number), dtype=np.int64)
        at[known] = table["output_ends"][number[known]]
        size[known] = table["output_ends"][number[known] + 1] - at[known]
        at[rare] = len(table["output"]) + np.cumsum(merged_counts) - merged_counts
        size[rare] = merged_counts
        tokens = found.special >= 0
        at[tokens] = len(table["output"]) + len(merged) + np.arange(tokens.sum())
        ids = byte_bpe.gather(np.concatenate([table["output"], merged, found.special[tokens]]), at, size)
        return ids, np.append(0, np.cumsum(size))[found.first]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tables.load()
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column(text_column), _CHUNK):
                ids, bounds = ids_of(table, data, offsets)
                column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, column], [*batch.schema.names, output])

    return run


def encode(docs: DataFrame, vocabulary_path: str, text_column: str = "text", output: str = "token_ids") -> DataFrame:
    """Add each text's token ids as an array column.

    The ids are those of the tokenizer in the file ``vocabulary_path``, without
    tokens around the text; the name of a special token in a text becomes that
    token.  A null or empty text gives an empty array.  Other columns stay as
    they are, but for one named like ``output``, which is replaced.
    """
    docs = docs.drop(output)
    return docs.mapInArrow(encoder(docs, vocabulary_path, text_column, output), T.StructType([*docs.schema.fields, T.StructField(output, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, vocabulary_path: str, ids_column: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the text of each array of token ids; special tokens give their names.

    Null ids give an empty text.  Bytes that are not valid UTF-8, which only
    ids from elsewhere can give, become U+FFFD.
    """
    vocabulary, _ = byte_bpe.read_vocabulary(vocabulary_path)
    tables = SharedTables(docs.sparkSession, {k: vocabulary[k] for k in ("token_bytes", "token_ends")})
    docs = docs.drop(output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tables.load()
        for batch in batches:
            step = 256  # documents whose bytes are in memory at once
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                lists = part.column(ids_column)
                sizes = np.array(lists.value_lengths().fill_null(0), dtype=np.int64)
                data, ends = byte_bpe.token_text(table, np.array(lists.flatten(), dtype=np.int64))
                bounds = np.append(0, ends)[np.append(0, np.cumsum(sizes))]
                raw = data.tobytes()
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, output])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(output, T.StringType())]))
