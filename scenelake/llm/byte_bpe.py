"""Byte-level BPE over whole columns of text, in numpy arrays.

A text is split into words by character class; each word's bytes are then
merged pair by pair, in the order the vocabulary learnt.  All words of a batch
are split and merged together.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from tokenizers import Regex, pre_tokenizers

SPACE, LETTER, NUMBER, OTHER = range(4)
NO_MERGE = np.int32(2**31 - 1)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def character_classes() -> np.ndarray:
    """Class of each code point, as the tokenizer's own pattern engine sees it."""
    classes = np.full(0x110000, OTHER, dtype=np.int32)
    step = 0x800
    for low in (x for x in range(0, len(classes), step) if x != 0xD800):  # surrogates are no characters
        text = "".join(map(chr, range(low, low + step)))
        for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            matched = np.ones(step, dtype=bool)
            for _, (a, b) in pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(text):
                matched[a:b] = False
            classes[low:low + step][matched] = kind
    return classes


def read_vocabulary(path: str) -> tuple[dict[str, np.ndarray], dict[bytes, int]]:
    """Tables of a byte-level BPE file, and its special tokens with their ids.

    ``token_bytes`` and ``token_ends`` hold each id's bytes, ``byte_ids`` the id
    of each byte, ``pairs`` (sorted), ``ranks`` and ``merged`` the merges.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    symbols, vocab = byte_symbols(), spec["model"]["vocab"]
    special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
    spelled = {i: bytes(symbols[c] for c in token) for token, i in vocab.items()} | {i: t for t, i in special.items()}
    texts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    byte_ids = np.zeros(256, dtype=np.int32)
    for c, b in symbols.items():
        byte_ids[b] = vocab[c]
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    pairs = np.array([vocab[a] << 16 | vocab[b] for a, b in merges], dtype=np.uint32)
    order = np.argsort(pairs)
    return {
        "token_bytes": np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.int32),
        "token_ends": np.cumsum([0, *map(len, texts)]).astype(np.int32),
        "byte_ids": byte_ids, "pairs": pairs[order].view(np.int32), "ranks": order.astype(np.int32),
        "merged": np.array([vocab[a + b] for a, b in merges], dtype=np.int32)[order],
    }, special


@dataclass
class Pretokens:
    """Words of a run of texts as byte spans; ``special`` holds an id or -1."""

    starts: np.ndarray
    ends: np.ndarray
    special: np.ndarray
    first: np.ndarray


def _contractions(chars: np.ndarray, fresh: np.ndarray, begins: np.ndarray) -> None:
    """Let 's, 't, 'm, 'd, 're, 've and 'll be words where an apostrophe starts one."""
    at = np.flatnonzero(begins[:-3] & (chars[:-3] == ord("'")))
    one, two = chars[at + 1], chars[at + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~fresh[at + 1]
    double = np.isin(one.astype(np.int64) << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    double &= ~fresh[at + 1] & ~fresh[at + 2]
    begins[at[short | double] + 1] = False
    begins[at[short] + 2] = True
    begins[at[double] + 3] = True


def split_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, special: dict[bytes, int]) -> Pretokens:
    """Split texts into words: runs of one class, each with a space before it if there is one."""
    raw = data.tobytes()
    marks: dict[int, tuple[int, int]] = {}
    for token, number in special.items():
        at = raw.find(token)
        while at >= 0:
            if np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, at + len(token) - 1, side="right"):
                marks[at] = (at + len(token), number)
            at = raw.find(token, at + len(token))
    edges = np.unique(np.concatenate([offsets, np.array([x for a, (b, _) in marks.items() for x in (a, b)], dtype=np.int64)]))

    chars = np.frombuffer(raw.decode("utf-8").encode("utf-32-le") + bytes(12), dtype=np.uint32)
    n = len(chars) - 3  # three characters of padding, for looking ahead
    byte_at = np.flatnonzero((data & 0xC0) != 0x80)
    fresh = np.zeros(n + 3, dtype=bool)
    fresh[np.searchsorted(byte_at, edges)] = True
    fresh[n:] = True
    kind = classes[chars]
    begins = fresh.copy()
    begins[1:] |= kind[1:] != kind[:-1]
    after_space = np.flatnonzero(begins[1:n] & ~fresh[1:n] & (kind[1:n] != SPACE) & (kind[:n - 1] == SPACE)) + 1
    begins[after_space - 1] = True
    begins[after_space[chars[after_space - 1] == ord(" ")]] = False
    _contractions(chars, fresh, begins)
    starts = byte_at[np.flatnonzero(begins[:n])]
    numbers = np.full(len(starts), -1, dtype=np.int32)
    if marks:
        inside = np.zeros(len(starts), dtype=bool)
        for a, (b, number) in marks.items():
            low, high = np.searchsorted(starts, [a, b])
            numbers[low] = number
            inside[low + 1:high] = True
        starts, numbers = starts[~inside], numbers[~inside]
    return Pretokens(starts, np.append(starts[1:], len(data)), numbers, np.searchsorted(starts, offsets))


def gather(source: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``source[start:start + size]``."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return source[np.repeat(starts - ends + sizes, sizes) + np.arange(total)]


def _ranks(table: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = table["pairs"].view(np.uint32)
    key = left.astype(np.uint32) << np.uint32(16) | right.astype(np.uint32)
    at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
    return np.where(pairs[at] == key, table["ranks"][at], NO_MERGE), at.astype(np.int32)


def merge_words(table: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words by exact merging: all ids in one array, and each word's count.

    Each round merges, in every unfinished word, the pair that was learnt first.
    """
    sizes = ends - starts
    ids = table["byte_ids"][gather(data, starts, sizes)]
    counts, done = np.zeros(len(starts), dtype=np.int64), []
    word = np.arange(len(starts))
    rank, at = np.zeros(len(ids), dtype=np.int32), np.zeros(len(ids), dtype=np.int32)
    fresh = np.arange(len(ids))  # symbols whose pair with the next one is new
    while len(word):
        firsts = np.cumsum(sizes) - sizes
        rank[fresh], at[fresh] = _ranks(table, ids[fresh], np.append(ids, 0)[fresh + 1])
        rank[firsts + sizes - 1] = NO_MERGE
        best = np.minimum.reduceat(rank, firsts)
        chosen = (rank == np.repeat(best, sizes)) & (rank != NO_MERGE)
        # in a run such as "aaa" both pairs are chosen: keep every other one, from the left
        run_start = chosen & ~np.append(False, chosen[:-1])
        position = np.arange(len(ids))
        chosen &= (position - np.maximum.accumulate(np.where(run_start, position, 0))) % 2 == 0
        ids = np.where(chosen, table["merged"][at], ids)
        kept = ~np.append(False, chosen[:-1])
        sizes = np.add.reduceat(kept.astype(np.int64), firsts)
        finished = best == NO_MERGE
        if finished.any():
            own = np.repeat(finished, np.add.reduceat(np.ones(len(ids), dtype=np.int64), firsts))
            done.append((word[finished], ids[own]))
            counts[word[finished]] = sizes[finished]
            word, sizes = word[~finished], sizes[~finished]
            kept &= ~own
        changed = chosen | np.append(chosen[1:], False)
        ids, rank, at, fresh = ids[kept], rank[kept], at[kept], np.flatnonzero(changed[kept])
    if not done:
        return np.zeros(0, dtype=np.int32), counts
    order = np.concatenate([w for w, _ in done])
    flat, in_order = np.concatenate([i for _, i in done]), counts[order]
    begins = np.zeros(len(counts), dtype=np.int64)
    begins[order] = np.cumsum(in_order) - in_order
    return gather(flat, begins, counts), counts


def token_text(table: dict[str, np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a sequence of ids, and where each id's bytes end."""
    starts = table["token_ends"][ids].astype(np.int64)
    sizes = table["token_ends"][ids + 1] - starts
    return gather(table["token_bytes"], starts, sizes).astype(np.uint8), np.cumsum(sizes)
