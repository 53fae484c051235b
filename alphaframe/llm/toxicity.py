"""Toxicity scores from a learned lexicon.

Texts are folded first: look-alike letters, digits that stand for letters and case no longer matter.
The lexicon holds word beginnings and whole words with weights, learned from labelled documents. One
Aho-Corasick pass over a folded text finds them all, exception phrases cancel the hits that they cover,
and the sum of weights for the text's length gives the score.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek letters, digits and signs, each with the Latin letter that it can pass for.
LOOK_ALIKES = dict(zip("аеорсухіјѕкмтвнԁɡαεικνορτυ" "013457@$", "aeopcyxijskmtbhdgaeiknoptu" "oieastas"))
PREFIXES = range(3, 8)


class _Fold(dict):
    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower()[:1]
        char = LOOK_ALIKES.get(char, char)
        self[code] = "" if unicodedata.combining(chr(code)) else char if char.isalpha() else " "
        return self[code]


_FOLD = _Fold()


def fold(text: str) -> str:
    """The text's words, folded, with a space before and after each."""
    return f" {text.translate(_FOLD)} "


@dataclass(frozen=True)
class Lexicon:
    """Folded entries with weights (a leading space binds to a word's start, a final one to its end),
    phrases that make the hits inside them harmless, and the curve from weight to score."""

    entries: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = 0.0

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * density(self, text) + self.offset))))


@cache
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.entries:
        found.add_word(entry, (len(entry), weight))
    for phrase in lexicon.exceptions:
        found.add_word(phrase, (len(phrase), None))
    found.make_automaton()
    return found


def density(lexicon: Lexicon, text: str) -> float:
    """Weight of the lexicon's hits for the length of a text, on a logarithmic scale; 0 without hits."""
    folded = fold(text)
    if not lexicon.entries:
        return 0.0
    hits = [(end - size + 1, end, weight) for end, (size, weight) in _automaton(lexicon).iter(folded)]
    spared = [(start, end) for start, end, weight in hits if weight is None]
    total = sum(weight for start, end, weight in hits
                if weight is not None and not any(a <= start and end <= b for a, b in spared))
    return math.log1p(100 * total / (folded.count(" ") + 20)) if total else 0.0


def word_starts(text: str) -> set[str]:
    """The beginnings of a text's folded words, and the whole words, as lexicon entries."""
    words = set(fold(text).split())
    return {f" {word[:n]}" for word in words for n in PREFIXES if len(word) >= n} | {f" {word} " for word in words}


def learn_lexicon(labelled: DataFrame, max_per_class: int = 2_000, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learns from ``(text, toxic)`` rows; rows without a label or text are left out.

    At most about ``max_per_class`` different texts of each class take part, picked by a hash. A column ``text_hash``
    with the texts' ``xxhash64`` is used to count them: where rows come from a join, it spares moving all texts. An entry
    must occur in a hundredth of the toxic texts, at least three, and be ten times as frequent there as
    in the others. Longer forms of an entry that are more frequent in clean texts become exceptions.
    Without both classes the lexicon is empty and every score is the same.
    """
    if "text_hash" not in labelled.columns:
        labelled = labelled.withColumn("text_hash", F.xxhash64("text"))
    labelled = labelled.where("text is not null and toxic is not null")
    sizes = {row["toxic"]: row["n"] for row in
             labelled.groupBy("toxic").agg(F.count_distinct("text_hash").alias("n")).collect()}
    if set(sizes) != {0, 1}:
        return Lexicon((), exceptions, offset=50.0 if set(sizes) == {1} else -50.0)
    shares = {kind: max_per_class / n for kind, n in sizes.items()}
    position = F.xxhash64("text") / F.lit(2.0**64) + 0.5
    # the first condition holds before any join that made the rows, so that only texts that may be picked travel
    sample = labelled.where(position < max(shares.values())).where(
        position < F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0]))
    labels: dict[str, int] = {}
    for text, toxic in sorted(map(tuple, sample.select("text", "toxic").distinct().toLocalIterator())):
        labels[text] = toxic
    toxic, clean = ([text for text, label in labels.items() if label == kind] for kind in (1, 0))
    in_toxic = Counter(start for text in toxic for start in word_starts(text))
    least = max(3, len(toxic) // 100)
    frequent = {start: n for start, n in in_toxic.items() if n >= least}
    in_clean = Counter(start for text in clean for start in word_starts(text) & frequent.keys())

    def weight(many: int, few: int) -> float:
        return math.log((many + 0.5) / (len(toxic) + 1) / ((few + 0.5) / (len(clean) + 1)))

    weights = {start: weight(n, in_clean[start]) for start, n in frequent.items()}
    entries: dict[str, float] = {}
    for start in sorted(weights, key=lambda x: (-frequent[x] * weights[x], x[-1] == " ", -len(x), x)):
        if weights[start] >= math.log(10) and not any(start.startswith(x) or x.startswith(start) for x in entries):
            entries[start] = weights[start]
    longer = Counter(start for text in clean for start in word_starts(text) if start.startswith(tuple(entries)))
    spared = sorted(start for start, n in longer.items() if n >= 3 and weight(in_toxic[start], n) < 0)
    return _fit_curve(Lexicon(tuple(entries.items()), (*exceptions, *spared)), labels)


def _fit_curve(lexicon: Lexicon, labels: dict[str, int]) -> Lexicon:
    """Fits the logistic curve from density to label on the sample."""
    x = np.array([(density(lexicon, text), 1.0) for text in labels]).reshape(-1, 2)
    y, curve, pull = np.array([*labels.values()], float), np.zeros(2), np.diag([0.5, 0.5])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -50, 50)))
        curve -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (p - y) + pull @ curve)
    return Lexicon(lexicon.entries, lexicon.exceptions, float(curve[0]), float(curve[1]))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Toxicity of a text column from 0 to 1; a null text scores like an empty one."""
    return F.arrow_udf(lambda texts: pa.array([lexicon.score(x.as_py() or "") for x in texts], pa.float64()),
                       "double")(text)
