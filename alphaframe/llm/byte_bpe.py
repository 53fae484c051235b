"""Byte-level BPE vocabularies: reading them, splitting text into pre-tokens, applying merges.

A vocabulary file has the JSON layout of the ``tokenizers`` library. Its size is fixed by the
tokenizer, not by the corpus, so the file's text travels to tasks as a broadcast variable and each
Python worker parses it once.
"""

from __future__ import annotations

import heapq
import json
import os

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_FILE = "byte_bpe_50k.json"
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pre-tokens: English contractions, then letters, digits or other marks, each with at most one
#: space before it, then the white space that is left.
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
    rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: From this many bytes on, merges are picked from a heap instead of a list.
HEAP_FROM = 200
NEVER = 1 << 60
NO_RULE = np.iinfo(np.int32).max


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the file's token strings."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def vocabulary_file(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file's text, readable in every task."""
    with open(vocabulary_file(path), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class Vocabulary:
    """Token ids, token bytes and ranked merge rules of one vocabulary file."""

    def __init__(self, text: str):
        file = json.loads(text)
        kind = (file.get("pre_tokenizer") or {}).get("type"), file["model"].get("type", "BPE")
        if kind != ("ByteLevel", "BPE") or file.get("normalizer"):
            raise ValueError(f"not a plain byte-level BPE vocabulary: {kind}")
        byte_of = {c: b for b, c in byte_characters().items()}
        ids = file["model"]["vocab"]
        self.token_bytes = {i: bytes(map(byte_of.__getitem__, token)) for token, i in ids.items()}
        self.byte_ids = [ids[c] for _, c in sorted(byte_characters().items())]
        merges = (m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"])
        self.rules = [(ids[a], ids[b], ids[a + b]) for a, b in merges]
        self.rank = {(a, b): r for r, (a, b, _) in reversed([*enumerate(self.rules)])}
        self._rules = None
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.special_pattern = self.special and regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one pre-token: the lowest-ranked pair merges first, the leftmost of equals."""
        ids, rank, rules = [self.byte_ids[b] for b in data], self.rank.get, self.rules
        if len(ids) >= HEAP_FROM:
            return self._merge_by_heap(ids)
        ranks = [rank(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (r := min(ranks)) < NEVER:
            i = ranks.index(r)
            ids[i:i + 2] = [rules[r][2]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), NEVER)
        return ids

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """As ``merge``, in n log n steps for long pre-tokens."""
        n, rank = len(ids), self.rank.get
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        heap = [(r, i) for i in range(n - 1) if (r := rank((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if j >= n or ids[i] is None or rank((ids[i], ids[j])) != r:
                continue  # one of the two has merged with another neighbour since
            ids[i], ids[j], after[i] = self.rules[r][2], None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (s := rank((ids[k], ids[after[k]]))) is not None:
                    heapq.heappush(heap, (s, k))
        return [i for i in ids if i is not None]

    def _arrays(self) -> tuple[np.ndarray, ...]:
        """Ids of bytes, ranks of pairs of bytes, merged ids by rank, and all pairs in order with their ranks."""
        if self._rules is None:
            pairs = np.array([a << 32 | b for a, b in self.rank], np.int64)
            order = np.argsort(pairs)
            ranks = np.array([*self.rank.values()], np.int32)[order]
            of_bytes = np.array([self.rank.get((a, b), NO_RULE) for a in self.byte_ids for b in self.byte_ids], np.int32)
            self._rules = (np.array(self.byte_ids, np.int32), of_bytes, np.array([merged for _, _, merged in self.rules], np.int32),
                           pairs[order], ranks)
        return self._rules

    def merge_all(self, joined: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``merge`` for many pre-tokens side by side, given in a row with the length of each: all their ids in a row,
        and the number of each one's ids."""
        byte_ids, of_bytes, merged, pairs, ranks_of_pairs = self._arrays()
        data, word = np.frombuffer(joined, np.uint8), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        ids, rank, done = byte_ids[data], np.full(len(data), NO_RULE, np.int32), []
        rank[:-1] = np.where(word[1:] == word[:-1], of_bytes[data[:-1].astype(np.int32) << 8 | data[1:]], NO_RULE)
        while len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            size = np.diff(first, append=len(ids))
            least = np.minimum.reduceat(rank, first)
            on = np.repeat(least < NO_RULE, size)
            done.append((word[~on], ids[~on]))
            at = np.flatnonzero((rank == np.repeat(least, size))[on])
            word, ids, rank = word[on], ids[on], rank[on]
            at = at[np.diff(word[at], prepend=-1) != 0]  # the leftmost of equals
            ids[at] = merged[rank[at]]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            word, ids, rank = word[kept], ids[kept], rank[kept]
            at -= np.arange(len(at))
            left = np.concatenate([at, at[at > 0] - 1])
            rank[left] = NO_RULE
            left = left[left + 1 < len(ids)]
            left = left[word[left] == word[left + 1]]
            wanted = ids[left].astype(np.int64) << 32 | ids[left + 1]
            found = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            rank[left] = np.where(pairs[found] == wanted, ranks_of_pairs[found], NO_RULE)
        word, ids = map(np.concatenate, zip(*done)) if done else (word, ids)
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def segments(self, text: str) -> list[tuple[str, int | None]]:
        """The parts of a text: plain text with id None, or a special token with its id."""
        if not any(token in text for token in self.special):
            return [(text, None)]
        return [(part, self.special.get(part)) for part in self.special_pattern.split(text) if part]


def split_pieces(text: str) -> list[str]:
    """What stands before the first space or line break, and the pieces behind each, without their space."""
    return text.replace("\n", " \n").split(" ")


class PieceCache(dict):
    """What a function makes of a text's pieces, kept for as many pieces as fit.

    No pre-token runs from a visible character into white space behind it, so a text falls into
    pieces, each a space or line break with the characters up to the next one, that are tokenized
    alone. Where white space follows white space this doesn't hold; such a text goes to the function
    as a whole. When the cache is full, its older half makes room.
    """

    def __init__(self, function, keep: int = 400_000, longest: int = 64):
        super().__init__()
        self.function, self.keep, self.longest, self.older = function, keep, longest, {}

    def __missing__(self, piece: str):
        if piece in self.older:
            value = self.older[piece]
        elif not piece or piece[-1].isspace():
            value = None
        else:
            value = self.function(piece if piece[0] == "\n" else " " + piece)
        if len(piece) <= self.longest:
            self.add({piece: value})
        return value

    def add(self, values: dict) -> None:
        if len(self) >= self.keep:
            self.older = self.copy()
            self.clear()
        self.update(values)

    def of_text(self, text: str) -> list:
        """The function's values for the text's pieces, in order."""
        if not text:
            return []
        first, *rest = split_pieces(text)
        values = [*map(self.__getitem__, rest)]
        if None in values or not first or first[-1].isspace():
            return [self.function(text)]
        return [self.function(first), *values]


_parsed: dict[int, Vocabulary] = {}


def parsed(vocabulary: Broadcast) -> Vocabulary:
    """The broadcast vocabulary, parsed once in each Python worker."""
    key = hash(vocabulary.value)
    if key not in _parsed:
        _parsed[key] = Vocabulary(vocabulary.value)
    return _parsed[key]
