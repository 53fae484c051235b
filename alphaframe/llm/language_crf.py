"""Language identification, word by word, with a linear-chain conditional random field.

A word's features are its letter trigrams, its longer affixes and the word itself, hashed into one
weight table. Learned transition weights tie neighbouring words together, so a switch of language
within a text needs evidence. Forward-backward gives each word its distribution over languages; a
text gets the language with the largest share.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SEQUENCE = 64
WORDS_AT_ONCE = 300_000
WORDS_KEPT = 500_000
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
MIX = np.uint64(0x9E3779B97F4A7C15)


def bare_words(piece: str) -> list[str]:
    """Every run of letters in a piece between white space, in lower case."""
    return [piece.lower()] if piece.isalpha() else [word.lower() for word in WORD.findall(piece)]


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight rows of each letter's trigram, the place where each word's letters start, and the weight
    rows of each word's four-letter prefix and suffix and of the word itself. No word may be empty."""
    code = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(size + 1) - size
    letters = np.flatnonzero(code != 32)
    first = np.cumsum(size) - size

    def bucket(kind: int, *codes: np.ndarray) -> np.ndarray:
        value = np.full(len(codes[0]), kind, np.uint64)
        for x in codes:
            value = (value ^ x) * MIX
            value ^= value >> np.uint64(32)
        return (value >> np.uint64(20)).astype(np.int64) % BUCKETS

    end = start + size
    trigram = bucket(1, code[letters - 1], code[letters], code[letters + 1])
    prefix = bucket(2, *(code[np.minimum(start + i, end)] for i in range(4)))
    suffix = bucket(3, *(code[np.maximum(end - 1 - i, start - 1)] for i in range(4)))
    at = (np.arange(len(letters)) - np.repeat(first, size)).astype(np.uint64)
    whole = np.add.reduceat((code[letters] + at * np.uint64(1_000_003)) * MIX ^ (at * MIX), first)
    return trigram, first, np.stack([prefix, suffix, bucket(4, whole)], 1)


def word_scores(weights: np.ndarray, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    trigram, first, others = features
    return np.add.reduceat(weights[trigram], first) + weights[others].sum(1)


def forward_backward(scores: np.ndarray, step: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward factors of sequences that lie one after another; their lengths never rise.

    ``scores`` holds each word's positive factor per label, ``step`` those of the transitions. All
    sequences take a step together, so the loop is as long as the longest one.
    """
    start = np.cumsum(length) - length
    active = np.searchsorted(-length, -np.arange(1, length.max(initial=0) + 1), side="right")
    ahead, back = np.empty_like(scores), np.ones_like(scores)
    now = None
    for t, n in enumerate(active):
        at = start[:n] + t
        now = scores[at] * (1 if now is None else now[:n] @ step)
        now /= now.sum(1, keepdims=True)
        ahead[at] = now
    for t in range(len(active) - 2, -1, -1):
        at = start[:active[t + 1]] + t
        now = (back[at + 1] * scores[at + 1]) @ step.T
        back[at] = now / now.sum(1, keepdims=True)
    return ahead, back


def marginals(ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Each word's distribution over the labels."""
    share = ahead * back
    return share / share.sum(1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray


def fit_languages(labelled: DataFrame, max_per_language: int = 300, rounds: int = 40) -> LanguageModel:
    """Learns from ``(text, lang)`` rows, at most about ``max_per_language`` different texts for each language.

    The sampled texts' lines are strung together in mixed order, so that the sequences switch language
    and the transition weights are learned from switches, too. Rows without text or language are left out.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {row["lang"]: row["n"] for row in
             labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0), np.float32))
    share = F.get(F.transform(F.filter(F.array(*(F.struct(F.lit(x).alias("lang"), F.lit(max_per_language / n).alias("share"))
                                                 for x, n in sizes.items())), lambda x: x["lang"] == F.col("lang")),
                              lambda x: x["share"]), F.lit(0))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    languages = tuple(sorted(sizes))
    texts = sorted(map(tuple, sample.select("text", "lang").distinct().toLocalIterator()))
    lines = [(line, languages.index(lang)) for text, lang in texts for line in text.split("\n")]
    random = np.random.default_rng(0)
    words, labels = [], []
    for at in random.permutation(len(lines)):
        found = [word for piece in lines[at][0].split() for word in bare_words(piece)]
        words += found
        labels += [lines[at][1]] * len(found)
    return _fit(languages, words, np.array(labels, np.int64), rounds)


def _fit(languages: tuple[str, ...], words: list[str], labels: np.ndarray, rounds: int) -> LanguageModel:
    """Maximises the regularised likelihood of the word labels with Adam steps over all sequences."""
    k = len(languages)
    weights, steps = np.zeros((BUCKETS, k), np.float32), np.zeros((k, k), np.float32)
    known = {word: i for i, word in enumerate(dict.fromkeys(words))}
    if not known:
        return LanguageModel(languages, weights, steps)
    features = word_features([*known])
    trigram, first, others = features
    size = np.diff(np.append(first, len(trigram)))
    ids = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    length = np.minimum(SEQUENCE, len(ids) - np.arange(0, len(ids), SEQUENCE))
    joined = np.arange(len(ids) - 1)[np.arange(1, len(ids)) % SEQUENCE != 0]
    slopes = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, steps)]
    for turn in range(1, rounds + 1):
        score = word_scores(weights, features)
        factor = np.exp(score - score.max(1, keepdims=True))[ids]
        ahead, back = forward_backward(factor, np.exp(steps), length)
        miss = marginals(ahead, back)
        miss[np.arange(len(ids)), labels] -= 1
        by_word = np.stack([np.bincount(ids, miss[:, i], len(known)) for i in range(k)], 1)
        slope = np.stack([np.bincount(trigram, np.repeat(by_word[:, i], size), BUCKETS) + sum(
            np.bincount(column, by_word[:, i], BUCKETS) for column in others.T) for i in range(k)], 1)
        pair = ahead[joined][:, :, None] * np.exp(steps) * (factor * back)[joined + 1][:, None, :]
        switch = (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        np.subtract.at(switch, (labels[joined], labels[joined + 1]), 1)
        for value, grad, (mean, square) in zip((weights, steps), (slope, switch), slopes):
            grad = grad / len(ids) + 1e-6 * value
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            value -= 0.2 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-7)
    return LanguageModel(languages, weights, steps)


class WordTable:
    """The label factors of the words met so far, by piece of text; row 0 is for pieces without letters.
    Pieces of several words are kept in ``several`` and stand for these."""

    def __init__(self, model: LanguageModel):
        self.model, self.step = model, np.exp(model.transitions)
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.several: dict[str, list[str]] = {}
        self.factors = np.ones((1, len(self.model.languages)), np.float32)

    def learn(self, pieces: set[str]) -> None:
        found = {piece: bare_words(piece) for piece in pieces}
        several = {piece: words for piece, words in found.items() if len(words) > 1}
        words = {piece: words[0] for piece, words in found.items() if len(words) == 1}
        words |= {word: word for inner in several.values() for word in inner if word not in self.rows}
        self.several |= several
        self.rows |= dict.fromkeys(pieces, 0)
        if words:
            score = word_scores(self.model.weights, word_features([*words.values()]))
            self.rows |= {piece: len(self.factors) + i for i, piece in enumerate(words)}
            self.factors = np.concatenate([self.factors, np.exp(score - score.max(1, keepdims=True))])

    def label(self, texts: list[list[str]]) -> list[tuple[str, float]]:
        """Language and score of each text, given as pieces between white space."""
        if len(self.rows) > WORDS_KEPT:
            self.clear()
        self.learn(set().union(*texts).difference(self.rows))
        texts = [text if self.several.keys().isdisjoint(text) else
                 [word for piece in text for word in self.several.get(piece, (piece,))] for text in texts]
        rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(texts)), np.int64)
        own = np.repeat(np.arange(len(texts)), [*map(len, texts)])[rows > 0]
        length = np.bincount(own, minlength=len(texts))
        order = np.argsort(-length, kind="stable")
        place = np.empty(len(texts), np.int64)
        place[order] = np.arange(len(texts))
        words = np.argsort(place[own], kind="stable")
        length = length[order]
        share = marginals(*forward_backward(self.factors[rows[rows > 0][words]], self.step, length[length > 0]))
        total = np.zeros((len(texts), share.shape[1]))
        if len(share):
            some = length > 0
            total[order[some]] = np.add.reduceat(share, (np.cumsum(length) - length)[some], dtype=np.float64)
        return [(self.model.languages[x.argmax()], min(1.0, float(x.max() / x.sum()))) if x.any() else ("und", 0.0)
                for x in total]


def detect_language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score>`` of a text column: the language with most of the words, and its share.

    A null text, or one without letters, gets ``und`` and 0; so does every text if no language was learned.
    """
    tables: list[WordTable] = []

    def languages(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.append(WordTable(model))
        found, waiting, words = [], [], 0
        for text in texts:
            waiting.append((text.as_py() or "").split())
            words += len(waiting[-1])
            if words >= WORDS_AT_ONCE:
                found += tables[0].label(waiting)
                waiting, words = [], 0
        found += tables[0].label(waiting) if waiting else []
        return pa.array([{"lang": x, "score": y} for x, y in found], pa.struct({"lang": pa.string(), "score": pa.float64()}))

    return F.arrow_udf(languages, "struct<lang string, score double>")(text)
