"""Token counts without full encoding.

Most pre-tokens of a corpus are vocabulary strings that encode as one token. ``whole_tokens`` proves
once, from the merge list alone, for which strings that holds; these count as one by a set lookup, and
only the other pre-tokens are merged.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import PRE_TOKEN, PieceCache, Vocabulary, broadcast_vocabulary, parsed


def whole_tokens(vocabulary: Vocabulary) -> frozenset[str]:
    """The vocabulary strings that the merge rules turn into exactly one token."""
    found = set()
    for i, data in vocabulary.token_bytes.items():
        text = data.decode(errors="ignore")
        if text.encode() == data and vocabulary.merge(data) == [i]:  # else it breaks off in a character
            found.add(text)
    return frozenset(found)


def count_tokens(vocabulary: Vocabulary, whole: frozenset[str], text: str) -> int:
    """Tokens of a text; a special token's string counts as one."""
    count = 0
    for part, special in vocabulary.segments(text):
        if special is None:
            pre_tokens = PRE_TOKEN.findall(part)
            rest = [x for x in pre_tokens if x not in whole]
            count += len(pre_tokens) - len(rest) + sum(len(vocabulary.merge(x.encode())) for x in rest)
        else:
            count += 1
    return count


_counters: dict[int, PieceCache] = {}


def token_count(spark: SparkSession, text: Column, vocabulary_path: str | None = None) -> Column:
    """Number of tokens of a text column, as ``encoding.encode`` would give; null counts as empty."""
    vocabulary = broadcast_vocabulary(spark, vocabulary_path)
    whole = spark.sparkContext.broadcast(whole_tokens(Vocabulary(vocabulary.value)))

    def counts(texts: pa.Array) -> pa.Array:
        read = parsed(vocabulary)
        if id(read) not in _counters:
            _counters[id(read)] = PieceCache(partial(count_tokens, read, whole.value))
        of_text = _counters[id(read)].of_text
        return pa.array([sum(of_text(x.as_py() or "")) for x in texts], pa.int64())

    return F.arrow_udf(counts, "long")(text)
