import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from scenelake.llm.encoding import decode, encode, frequent_words
from scenelake.llm.lexicon import look_up, minimal_states, pack
from scenelake.llm.training_order import encoded_shards, permute, read_slots, training_shards, write_shard_files


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_equal_the_library(make_docs, odd_texts, vocabulary):
    rng = random.Random(5)
    parts = ["'s", "'t", "'re", "'ll", "'", " ", "  ", "\n", "\t", " ", "a", "don", "é", "12", "٣", "#!", "<|endoftext|>", "日本", "😀", "aaaa", "\x1c", "\r\n", "\x00"]
    texts = odd_texts + [(1000 + i, "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))) for i in range(1500)]
    tokenizer = Tokenizer.from_file(vocabulary)
    want = {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in texts}
    encoded = encode(make_docs(texts), vocabulary)
    got = {r.doc_id: r for r in decode(encoded, vocabulary).collect()}
    assert {i: r.token_ids for i, r in got.items()} == want
    assert all(got[i].decoded == (text or "") for i, text in texts)
    assert encode(make_docs([]), vocabulary).count() == 0


def test_automaton_numbers_words_in_order():
    words = sorted({b"a", b"ab", b"abc", b"b", b"bc", b"xbc", b"nation", b"station", b"ration"})
    states = minimal_states(words)
    data = np.frombuffer(b"".join([*words, b"abcd", b"tion"]), dtype=np.uint8)
    ends = np.cumsum([*map(len, words), 4, 4])
    assert look_up(pack(states), data, np.append(0, ends[:-1]), ends).tolist() == [*range(len(words)), -1, -1]
    assert len(states) < sum(map(len, words)) / 2


def test_frequent_words_keep_their_bound(spark):
    counts = spark.createDataFrame([(bytes([i]), 1000 - i) for i in range(200)] + [(b"rare", 1)], "word binary, n long")
    assert 0 < len(frequent_words(counts, 150)) <= 150
    assert len(frequent_words(counts, 1000)) == 201


def test_permutation_is_one_to_one():
    for n in (1, 2, 5, 1000, 65537):
        order = permute(np.arange(n), n, key=3)
        assert sorted(order) == list(range(n))
    assert (permute(np.arange(1000), 1000, key=1) != permute(np.arange(1000), 1000, key=2)).any()


def test_shards_hold_every_document_and_resume(spark):
    rng = random.Random(6)
    docs = [[rng.randrange(1, 60000) for _ in range(rng.randint(0, 150))] for _ in range(200)]
    encoded = spark.createDataFrame([(d,) for d in [*docs, None]], "token_ids array<int>").repartition(3)
    shards = training_shards(encoded, end_id=0, key=5, sequence=32, per_shard=7).cache()
    rows = sorted(read_slots(shards, 0, sequence=32).collect())
    n = len(rows)
    assert [r.slot for r in rows] == list(range(n)) and {len(r.tokens) for r in rows} == {64}
    stream = np.concatenate([np.frombuffer(rows[slot].tokens, np.uint16) for slot in permute(np.arange(n), n, key=5)])
    found = [tuple(part[:-1]) for part in np.split(stream, np.flatnonzero(stream == 0) + 1) if len(part) > 1]
    assert sorted(found) == sorted(tuple(d) for d in docs if d)
    assert [r.slot for r in sorted(read_slots(shards, n - 3, sequence=32).collect())] == [n - 3, n - 2, n - 1]
    assert training_shards(encoded.where("false"), end_id=0).count() == 0


def test_large_vocabularies_keep_their_ids(spark):
    encoded = spark.createDataFrame([([70000, 5, 65536],)], "token_ids array<int>")
    row = training_shards(encoded, end_id=1, vocabulary_size=100_000, sequence=2).first()
    assert sorted(np.frombuffer(row.tokens, np.uint32).tolist()) == [1, 5, 65536, 70000]
    with pytest.raises(Exception, match="between 0 and 65535"):
        training_shards(encoded, end_id=1).count()


def test_shard_files_hold_the_encoded_texts(make_docs, odd_texts, vocabulary, tmp_path):
    docs = make_docs(odd_texts)
    shards = encoded_shards(docs, vocabulary, end_id=50256, sequence=64, per_shard=5).cache()
    want = training_shards(encode(docs, vocabulary), end_id=50256, sequence=64, per_shard=5)
    rows = shards.collect()
    assert rows == want.collect() and [r.shard for r in rows] == list(range(len(rows)))
    files = write_shard_files(shards, str(tmp_path / "shards")).orderBy("first_byte").collect()
    data = b"".join(open(f.file.removeprefix("file:"), "rb").read() for f in files)
    assert [len(data[:f.first_byte]) for f in files] == [f.first_byte for f in files]
    stride = 64 * 5 * 2 + 1
    assert all(data[r.shard * stride:r.shard * stride + len(r.tokens)] == r.tokens for r in rows) and len(rows) > 20
