"""Benchmark items inside training documents.

The benchmark is the index and the corpus asks the queries: each passage of each document looks for
items that it may contain. An item's score is the share of its BM25 weight that the passage holds.
Block maxima rule out almost all passages in one sweep over a text; for the others a WAND search walks
the posting lists and skips every item that cannot reach the threshold. What it finds is verified by
word order: the passage holds enough of the item as a whole, or nearly all of its question.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

MARKS = regex.compile(r"[^\p{L}\p{M}\p{N}]+")
BLOCK = 2
WORDS_KEPT = 500_000
FOUND = {"item_id": pa.int64(), "score": pa.float64(), "question": pa.float64(), "answer": pa.float64()}
#: Bounds of passages by blocks of items that are worked out at once.
CELLS = 2_000_000


class _Terms(dict):
    """Term numbers by piece of text; 0 for words that no item contains, -1 for marks without a word."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, piece: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        word = MARKS.sub("", piece.lower())
        self[piece] = number = self.numbers.get(word, 0) if word else -1
        return number


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; an item of one sentence is both."""
    parts = [x for x in regex.split(r"(?<=[.?!:])\s+|\n+", text) if MARKS.sub("", x)]
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, text)


def _runs(terms: list[int], n: int) -> set[tuple[int, ...]]:
    return {tuple(terms[i:i + n]) for i in range(len(terms) - n + 1)}


def item_words(text: str) -> list[str]:
    """The words of an item in lower case, without marks."""
    return [w for w in (MARKS.sub("", x.lower()) for x in text.split()) if w]


class Frequencies(NamedTuple):
    """What BM25 needs to know of a whole benchmark. Words that ``found_in`` lacks are in one item."""

    items: int
    mean_length: float
    found_in: Mapping[str, int]


class BenchmarkIndex:
    """BM25 posting lists of benchmark items with a maximum for each block of items.

    An item is found if a passage holds the share ``overlap`` of its word runs, or the share ``alone`` of
    those of its question, if that has ``alone_words`` words at least. Questions that weigh too little to
    bring their item to the threshold have posting lists of their own. ``frequencies`` are those of the
    benchmark that the items are a part of; by default they are all of it.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float = 0.6, overlap: float = 0.5,
                 words: int = 5, k1: float = 1.2, b: float = 0.75, alone: float = 0.8, alone_words: int = 8,
                 frequencies: Frequencies | None = None):
        self.threshold, self.overlap, self.words, self.alone, self.alone_words = threshold, overlap, words, alone, alone_words
        numbers: dict[str, int] = {"": 0}
        texts = [[numbers.setdefault(w, len(numbers)) for w in item_words(text)] for _, text in items]
        self.numbers = {w: i for w, i in numbers.items() if i}
        self.items = [item for item, _ in items]
        self.parts = [[[self.numbers[w] for w in item_words(part)] for part in question_and_answer(text)] for _, text in items]
        self.longest = max(map(len, texts), default=1) or 1
        if frequencies is None:
            total, mean = len(texts), sum(map(len, texts)) / max(1, len(texts))
            found_in = Counter(term for text in texts for term in set(text))
        else:
            total, mean = frequencies.items, frequencies.mean_length
            found_in = {i: frequencies.found_in.get(w, 1) for w, i in self.numbers.items()}

        def shares(text: list[int]) -> dict[int, float]:
            weight = {t: math.log(1 + (total - found_in[t] + 0.5) / (found_in[t] + 0.5)) * n * (k1 + 1)
                      / (n + k1 * (1 - b + b * len(text) / mean)) for t, n in Counter(text).items()}
            whole = sum(weight.values())
            return {t: value / whole for t, value in weight.items()}

        entries, self.owner = [shares(text) for text in texts], [*range(len(texts))]
        for item, (question, _) in enumerate(self.parts):
            held = sum(entries[item][t] for t in set(question))
            if len(question) >= alone_words and held * alone < threshold:
                entries.append(shares(question))
                self.owner.append(item)
        self.lists: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for entry, weight in enumerate(entries):
            for term, value in weight.items():
                self.lists[term].append((entry, value))
        self.most = {term: max(v for _, v in rows) for term, rows in self.lists.items()}
        self.blocks = {term: {} for term in self.lists}
        for term, rows in self.lists.items():
            for item, value in rows:
                self.blocks[term][item // BLOCK] = max(value, self.blocks[term].get(item // BLOCK, 0))
        self._split_terms(len(entries))

    def _split_terms(self, n: int) -> None:
        """Sets the most frequent terms apart: together they give no item half the threshold, so a passage
        must reach the rest with the others. Lays out the others' block maxima as arrays."""
        common, self.frequent = np.zeros(n), set()
        for term in sorted(self.lists, key=lambda t: -len(self.lists[t])):
            own = np.zeros(n)
            own[[item for item, _ in self.lists[term]]] = [v for _, v in self.lists[term]]
            if (common + own).max(initial=0) > self.threshold / 2:
                break
            common += own
            self.frequent.add(term)
        self.n_blocks = -(-n // BLOCK)
        self.slack = np.array([common[i * BLOCK:(i + 1) * BLOCK].max(initial=0) for i in range(self.n_blocks)])
        rows = [sorted(self.blocks[t].items()) if t in self.blocks and t not in self.frequent else []
                for t in range(len(self.numbers) + 1)]
        self.first = np.cumsum([0, *map(len, rows)])
        self.block = np.array([x for row in rows for x, _ in row], np.int64)
        self.value = np.array([v for row in rows for _, v in row])

    def candidates(self, terms: np.ndarray) -> np.ndarray:
        """The passages whose block maxima reach the threshold. Passage i has the terms from
        i * longest on, twice the longest item's length, so that each item lies whole in one. A term counts
        once in each half of a passage, however often it stands there."""
        known = np.flatnonzero(self.first[terms + 1] > self.first[terms])
        half_of, term = np.divmod(np.unique(known // self.longest * len(self.first) + terms[known]), len(self.first))
        count = self.first[term + 1] - self.first[term]
        rows = np.repeat(self.first[term] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        passage, block, value = np.repeat(half_of, count), self.block[rows], self.value[rows]
        half = np.bincount(passage * self.n_blocks + block, value, (len(terms) // self.longest + 2) * self.n_blocks)
        half = half.reshape(-1, self.n_blocks)
        bound = half[:-1] + half[1:] + self.slack
        return np.flatnonzero((bound >= self.threshold - 1e-9).any(1))

    def search(self, terms: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Items that reach the threshold for a set of terms, by block-max WAND."""
        lists = [[self.lists[t], 0, t] for t in set(terms) if t in self.lists]
        while lists:
            lists.sort(key=lambda x: x[0][x[1]][0])
            bound, pivot = 0.0, None
            for rows, at, term in lists:
                bound += self.most[term]
                if bound >= self.threshold - 1e-9:
                    pivot = rows[at][0]
                    break
            if pivot is None:
                return
            ready = [x for x in lists if x[0][x[1]][0] <= pivot]
            if sum(self.blocks[x[2]].get(pivot // BLOCK, 0) for x in ready) < self.threshold - 1e-9:
                beyond = min([(pivot // BLOCK + 1) * BLOCK, *(x[0][x[1]][0] for x in lists if x[0][x[1]][0] > pivot)])
            elif ready[0][0][ready[0][1]][0] == pivot:
                score = sum(x[0][x[1]][1] for x in ready)
                if score >= self.threshold - 1e-9:
                    yield pivot, score
                beyond = pivot + 1
            else:
                beyond = pivot
            for x in ready:
                while x[1] < len(x[0]) and x[0][x[1]][0] < beyond:
                    x[1] += 1
            lists = [x for x in lists if x[1] < len(x[0])]

    def verify(self, passage: list[int], item: int) -> tuple[float, float, bool]:
        """The shares of the question's and the answer's word runs that the passage holds, and whether they suffice."""
        held, total = [], []
        for part in self.parts[item]:
            n = min(self.words, len(part)) or 1
            runs = _runs(part, n)
            held.append(len(runs & _runs(passage, n)))
            total.append(len(runs))
        question, answer = (h / t if t else 1.0 for h, t in zip(held, total))
        alone = len(self.parts[item][0]) >= self.alone_words and question >= self.alone
        return question, answer, alone or sum(held) >= self.overlap * sum(total)

    def find_all(self, texts: Iterable[np.ndarray]) -> Iterator[list[dict]]:
        """The items in each text. Short texts are swept together, with an empty passage after each."""
        together, size, most = [], 0, max(1, CELLS // max(1, self.n_blocks)) * self.longest
        for terms in texts:
            together.append(terms)
            size += len(terms) + 2 * self.longest
            if size > most:
                yield from self._find_in(together)
                together, size = [], 0
        yield from self._find_in(together)

    def _find_in(self, texts: list[np.ndarray]) -> Iterator[list[dict]]:
        starts = np.cumsum([0, *(-(-len(terms) // self.longest) + 1 for terms in texts)])
        joined = np.zeros(starts[-1] * self.longest, np.int64)
        for start, terms in zip(starts, texts):
            joined[start * self.longest:start * self.longest + len(terms)] = terms
        passages = self.candidates(joined)
        edges = np.searchsorted(passages, starts)
        for terms, start, first, last in zip(texts, starts, edges, edges[1:]):
            yield self.find(terms, passages[first:last] - start) if last > first else []

    def find(self, terms: np.ndarray, passages: np.ndarray | None = None) -> list[dict]:
        """The items in a text, each with the passage that holds most of it."""
        best: dict[int, tuple[tuple, dict]] = {}
        for i in self.candidates(terms) if passages is None else passages:
            passage = terms[i * self.longest:(i + 2) * self.longest].tolist()
            for entry, score in self.search(passage):
                item = self.owner[entry]
                question, answer, enough = self.verify(passage, item)
                rank = (question + answer, entry == item, score)
                if enough and (item not in best or rank > best[item][0]):
                    best[item] = rank, {"item_id": self.items[item], "score": score, "question": question, "answer": answer}
        return [best[item][1] for item in sorted(best)]


def _overlaps(docs: DataFrame, index: Broadcast) -> DataFrame:
    """The items that ``index`` finds in each document. A task looks every word up once, and forgets them at its end."""
    def find(batches):
        terms = _Terms(index.value.numbers)

        def numbers(text: pa.Scalar) -> np.ndarray:
            pieces = (text.as_py() or "").split()
            found = np.fromiter(map(terms.__getitem__, pieces), np.int64, len(pieces))
            return found[found >= 0]

        for batch in batches:
            places, found = [], []
            for place, items in enumerate(index.value.find_all(map(numbers, batch["text"]))):
                places += [place] * len(items)
                found += items
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(places, pa.int64())),
                 *(pa.array([item[name] for item in found], kind) for name, kind in FOUND.items())], ["doc_id", *FOUND])

    schema = StructType([docs.schema["doc_id"], StructField("item_id", LongType()),
                         *(StructField(name, DoubleType()) for name in list(FOUND)[1:])])
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def benchmark_frequencies(benchmark: DataFrame) -> Frequencies:
    """Item count, mean length and the words that several items have, over a whole benchmark."""
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([item_words(text.as_py() or "") for text in texts], pa.list_(pa.string()))

    items = benchmark.select(F.arrow_udf(words, "array<string>")("text").alias("words")).where(F.size("words") > 0)
    count, mean = items.agg(F.count("*"), F.avg(F.size("words"))).first()
    found_in = items.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().where("count > 1")
    return Frequencies(count, mean or 0.0, {row["word"]: row["count"] for row in found_in.toLocalIterator()})


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, items_at_once: int = 20_000, **settings) -> DataFrame:
    """``(doc_id, item_id, score, question, answer)`` of each benchmark item in each document.

    ``benchmark`` has ``(item_id, text)``. Its index goes to every task, so a benchmark of more than
    ``items_at_once`` items is searched in slices of that size, each with a pass over the documents and
    with the word frequencies of all items. ``score`` is the share of the item's weight, or of its
    question's; ``question`` and ``answer`` are the shares of their word runs.
    Items and texts that are null or without words are found nowhere and find nothing. Of items with
    equal texts each is reported.
    """
    spark = docs.sparkSession
    rows = ((row["item_id"], row["text"]) for row in
            benchmark.select("item_id", "text").where("text is not null").toLocalIterator()
            if MARKS.sub("", row["text"]))
    found, first = [], list(islice(rows, items_at_once + 1))
    if len(first) > items_at_once:
        settings["frequencies"] = benchmark_frequencies(benchmark)
    rows = chain(first, rows)
    while (items := list(islice(rows, items_at_once))) or not found:
        index = spark.sparkContext.broadcast(BenchmarkIndex(items, **settings))
        found.append(_overlaps(docs, index))
    return reduce(DataFrame.union, found)
