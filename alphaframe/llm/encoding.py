"""BPE encoding and decoding of texts as streams.

Encoding is a transducer with bounded lookahead. The merge list fixes how many bytes beyond a token
can still change it (``sufficient_lookahead``). A long pre-token passes through a window of a few
times that length: tokens that end far enough from the window's edge are final and leave at once.
Decoding turns token bytes into text with an incremental UTF-8 decoder. Either way the working
memory does not depend on a text's length, only the text and its ids do.
"""

from __future__ import annotations

import codecs
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import PRE_TOKEN, PieceCache, Vocabulary, broadcast_vocabulary, parsed, split_pieces

DECODE_STEP = 65_536
#: Characters of texts whose pieces are looked up together.
TEXTS_TOGETHER = 1 << 18


def sufficient_lookahead(vocabulary: Vocabulary) -> int:
    """Bytes after a token that settle whether it stays.

    A rule (a, b) applies unless an end of b merges first with what follows it, by a rule of lower
    rank, which in turn waits for its own right part. Going through the rules by rank gives each
    token the longest such chain that starts behind it.
    """
    size = {i: len(b) for i, b in vocabulary.token_bytes.items()}
    parts = defaultdict(set)  # of a token, all tokens that its right edge passes through
    wait: dict[int, int] = defaultdict(int)
    for left, right, merged in vocabulary.rules:
        edge = parts[right] | {right}
        wait[left] = max(wait[left], size[right] + max(wait[x] for x in edge))
        parts[merged] |= edge
    return max(wait.values(), default=0)


class Transducer:
    """Turns text into token ids, and ids into text."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.lookahead = sufficient_lookahead(vocabulary)
        self.sizes = {i: len(b) for i, b in vocabulary.token_bytes.items()}
        self.window = 4 * (self.lookahead + max(self.sizes.values()))
        self.pieces = PieceCache(self._encode_piece)

    def stream(self, data: bytes) -> Iterable[int]:
        """Token ids of one pre-token, each as soon as it is final."""
        return self.vocabulary.merge(data) if len(data) <= self.window else self._windows(data)

    def _windows(self, data: bytes) -> Iterator[int]:
        start = 0
        while len(data) - start > self.window:
            end = 0
            for token in self.vocabulary.merge(data[start:start + self.window]):
                if end + self.sizes[token] + self.lookahead > self.window:
                    break
                end += self.sizes[token]
                yield token
            start += end
        yield from self.vocabulary.merge(data[start:])

    def _encode_piece(self, text: str) -> bytes:
        out: list[int] = []
        for part, special in self.vocabulary.segments(text):
            if special is None:
                for match in PRE_TOKEN.finditer(part):
                    out += self.stream(match[0].encode())
            else:
                out.append(special)
        return array("i", out).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a text as consecutive 32-bit integers."""
        return b"".join(self.pieces.of_text(text))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """``encode`` for each text. Some texts at a time look up each of their pieces once and merge new ones side by side."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size >= TEXTS_TOGETHER:
                yield from self._encode_some(some)
                some, size = [], 0
        yield from self._encode_some(some)

    def _encode_some(self, texts: list[str]) -> Iterator[bytes]:
        parts = [split_pieces(text) for text in texts]
        firsts = [part.pop(0) for part in parts]
        found = set().union(*parts)
        self._learn([piece for piece in found if piece not in self.pieces])
        known = {piece: self.pieces[piece] for piece in found}
        for text, first, rest in zip(texts, firsts, parts):
            if first and not first[-1].isspace():
                try:
                    yield b"".join([self._encode_piece(first), *map(known.__getitem__, rest)])
                    continue
                except TypeError:  # a piece without ids of its own, so the text is encoded as a whole
                    pass
            yield self.encode(text)

    def _learn(self, new: list[str]) -> None:
        """Keeps the ids of all new pieces that are worth it and hold no special token."""
        special, older, longest = self.vocabulary.special, self.pieces.older, self.pieces.longest
        new = [piece for piece in new if piece not in older and piece and len(piece) <= longest and not piece[-1].isspace()]
        texts = [piece if piece[0] == "\n" else " " + piece for piece in new]
        joined = "".join(texts)  # falls into the same pre-tokens as each text alone
        if any(token in joined for token in special):
            return
        if texts:
            sizes = np.array([len(word if joined.isascii() else word.encode()) for word in PRE_TOKEN.findall(joined)])
            ids, n_ids = self.vocabulary.merge_all(joined.encode(), sizes)
            last = np.searchsorted(np.cumsum(sizes), np.cumsum([len(text.encode()) for text in texts]))
            data, ends = ids.tobytes(), [0, *(np.cumsum(n_ids)[last] * 4).tolist()]
            self.pieces.add(dict(zip(new, map(data.__getitem__, map(slice, ends, ends[1:])))))

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        decoder, token = codecs.getincrementaldecoder("utf-8")("replace"), self.vocabulary.token_bytes
        text = [decoder.decode(b"".join([token.get(i, b"") for i in ids[at:at + DECODE_STEP].tolist()]))
                for at in range(0, len(ids), DECODE_STEP)]
        return "".join(text) + decoder.decode(b"", True)


_transducers: dict[int, Transducer] = {}


def transducer(vocabulary: Broadcast) -> Transducer:
    """The broadcast vocabulary's transducer, made once in each Python worker."""
    read = parsed(vocabulary)
    if id(read) not in _transducers:
        _transducers[id(read)] = Transducer(read)
    return _transducers[id(read)]


def encode(spark: SparkSession, text: Column, vocabulary_path: str | None = None) -> Column:
    """Token ids of a text column as ``array<int>``.

    Equals the ``tokenizers`` library without added special tokens; the special tokens' own strings
    inside a text become their ids. A null text has no tokens, like an empty one.
    """
    vocabulary = broadcast_vocabulary(spark, vocabulary_path)

    def ids(texts: pa.Array) -> pa.Array:
        encoder = transducer(vocabulary)
        return _id_lists([*encoder.encode_all(x.as_py() or "" for x in texts)])

    return F.arrow_udf(ids, "array<int>")(text)


def _id_lists(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) // 4 for x in rows)])
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def round_trip(spark: SparkSession, text: Column, vocabulary_path: str | None = None) -> Column:
    """``struct<ids, text>``: the token ids of a text column and the text that they decode to.

    Equals ``encode`` and ``decode`` in a row, in one pass: Spark would encode a text again for the decoder,
    or keep a second set of Python workers for it.
    """
    vocabulary = broadcast_vocabulary(spark, vocabulary_path)

    def both(texts: pa.Array) -> pa.Array:
        coder = transducer(vocabulary)
        rows = [*coder.encode_all(x.as_py() or "" for x in texts)]
        decoded = pa.array([coder.decode(np.frombuffer(x, np.int32)) for x in rows], pa.string())
        return pa.StructArray.from_arrays([_id_lists(rows), decoded], ["ids", "text"])

    return F.arrow_udf(both, "struct<ids: array<int>, text: string>")(text)


def decode(spark: SparkSession, ids: Column, vocabulary_path: str | None = None) -> Column:
    """Text of an ``array<int>`` column of token ids, special tokens included; null stays null."""
    vocabulary = broadcast_vocabulary(spark, vocabulary_path)

    def texts(rows: pa.Array) -> pa.Array:
        decoder = transducer(vocabulary)
        return pa.array([decoder.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else None
                         for x in rows], pa.string())

    return F.arrow_udf(texts, "string")(ids)
