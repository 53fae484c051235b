"""Licence notices and licence texts in documents, found by word-bigram similarity to known wordings."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import once

PASSAGES = "array<struct<first: int, last: int, dice: double>>"

MIT_TEXT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_TEXT = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific prior
written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

GPL_OPENING = """\
GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.
<https://fsf.org/> Everyone is permitted to copy and distribute verbatim copies of this license document, but
changing it is not allowed. Preamble The GNU General Public License is a free, copyleft license for software
and other kinds of works. The licenses for most software and other practical works are designed to take away
your freedom to share and change the works. By contrast, the GNU General Public License is intended to
guarantee your freedom to share and change all versions of a program--to make sure it remains free software
for all its users. We, the Free Software Foundation, use the GNU General Public License for most of our
software; it applies also to any other work released this way by its authors. You can apply it to your
programs, too."""

#: Usual wordings of licence notices, by licence; of the GPL's own text its opening, which names the version.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
                   "file except in compliance with the License."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms "
                "of the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or (at your option) any later version.", GPL_OPENING),
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            'and associated documentation files (the "Software"), to deal in the Software without '
            "restriction.", MIT_TEXT),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met:", BSD_TEXT),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.",),
    "all-rights-reserved": ("All rights reserved.",),
}


def notice_bigrams(text: str) -> list[str]:
    """A notice's distinct word bigrams, split as ``find_licenses`` splits a text."""
    words = re.sub(r"[^\w]+|_", " ", text.lower()).split()
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != "")


def _known_bigrams(text: Column, known: list[str]) -> Column:
    """``(at, pair)`` of each word bigram of a text that some notice has; ``at`` counts words from 0."""
    def pairs(words: Column) -> Column:
        every = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda word, at: F.struct(
            at.alias("at"), F.concat_ws(" ", F.get(words, at), word).alias("pair")))
        return F.filter(every, lambda x: x["pair"].isin(known))

    return once(_words(F.lower(text)), pairs)


def _passages(hits: Column, notice: list[str], threshold: float) -> Column:
    """``(first, last, dice)`` of the passages that resemble a notice, the better one where two overlap.

    A passage begins and ends with a bigram of the notice. With n bigrams in the notice it needs at
    least t n / (2 - t) of them and is at most (2 - t) / t times as long, so most places are ruled out
    by how far apart the bigrams stand.
    """
    n = len(notice)
    need, most = math.ceil(threshold * n / (2 - threshold) - 1e-9), math.floor(n * (2 - threshold) / threshold + 1e-9)
    # Repeated bigrams count once, but take up room.
    most += n // 4

    def dense(own: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(own) - need), lambda i: F.get(own, i + (need - 1))["at"] - F.get(own, i)["at"] < most)

    def before(own: Column) -> Column:
        """Each hit with the place where its bigram last stood."""
        return F.transform(own, lambda x, i: F.struct(x["at"].alias("at"), F.coalesce(F.array_max(F.transform(
            F.filter(F.slice(own, F.greatest(i - most, F.lit(0)) + 1, F.least(i, F.lit(most))), lambda y: y["pair"] == x["pair"]),
            lambda y: y["at"])), F.lit(-1)).alias("before")))

    def best_from(own: Column, i: Column) -> Column:
        first = F.get(own, i)["at"]

        def extend(state: Column, x: Column) -> Column:
            new = F.when(x["before"] < first, 1).otherwise(0)
            both, again = state["both"] + new, state["again"] + 1 - new
            dice = 2 * both / (x["at"] - first + 1 - again + n)
            better = dice > state["dice"]
            return F.when(x["at"] - first >= most, state).otherwise(F.struct(
                both.alias("both"), again.alias("again"), F.when(better, x["at"]).otherwise(state["last"]).alias("last"),
                F.when(better, dice).otherwise(state["dice"]).alias("dice")))

        start = F.struct(F.lit(0).alias("both"), F.lit(0).alias("again"), F.lit(-1).alias("last"), F.lit(0.0).alias("dice"))
        return F.aggregate(F.slice(own, i + 1, most), start, extend,
                           lambda x: F.struct(first.alias("first"), x["last"].alias("last"), x["dice"].alias("dice")))

    def search(own: Column) -> Column:
        return once(dense(own), lambda starts: F.when(F.size(starts) > 0, once(before(own), lambda placed: _apart(F.filter(
            F.transform(starts, lambda i: best_from(placed, i)), lambda x: x["dice"] >= threshold - 1e-9)))))

    own = F.filter(hits, lambda x: x["pair"].isin(notice))
    return F.coalesce(once(own, lambda own: F.when(F.size(own) >= need, search(own))), F.array().cast(PASSAGES))


def _apart(passages: Column, joined: bool = False) -> Column:
    """Of passages in text order that overlap, the best; ``joined`` lets it stand for the room of all."""
    def add(kept: Column, x: Column) -> Column:
        last = F.element_at(kept, -1)
        better = x["dice"] > last["dice"]
        end = F.greatest(last["last"], x["last"]) if joined else F.when(better, x["last"]).otherwise(last["last"])
        best = F.struct(F.when(better, x["first"]).otherwise(last["first"]).alias("first"), end.alias("last"),
                        F.greatest(x["dice"], last["dice"]).alias("dice"))
        return F.when(F.size(kept) == 0, F.array(x)).when(x["first"] > last["last"], F.concat(kept, F.array(x))).otherwise(
            F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(best)))

    return F.aggregate(passages, F.array().cast(PASSAGES), add)


def _line_of(text: Column, word: Column) -> Column:
    """The line, from 0, that holds a word of a text."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("line"))
    return F.aggregate(F.split(text, "\n"), start, lambda state, line: once(state["words"] + F.size(_words(line)), lambda words: F.struct(
        words.alias("words"), (state["line"] + F.when(words <= word, 1).otherwise(0)).alias("line"))), lambda state: state["line"])


def find_licenses(docs: DataFrame, threshold: float = 0.8,
                  notices: Mapping[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """``(doc_id, line_no, license, dice)`` of each passage that resembles a notice.

    A passage is any run of words, within a line or over several. The measure is the Dice coefficient of
    the word-bigram sets; bigrams that the notice lacks count each time. Where passages for one licence
    overlap, the best one counts. ``line_no`` is the line where it begins, from 0. Null and empty texts
    and texts of one word give no rows.
    """
    wordings = {name: [y for x in texts if (y := notice_bigrams(x))] for name, texts in notices.items()}
    wordings = {name: texts for name, texts in wordings.items() if texts}
    known = sorted({pair for texts in wordings.values() for notice in texts for pair in notice})

    def resembling(hits: Column, name: str, texts: list[list[str]]) -> Column:
        passages = F.array_sort(F.concat(*(_passages(hits, x, threshold) for x in texts)))
        return F.transform(_apart(passages, joined=True), lambda x: F.struct(
            F.lit(name).alias("license"), x["first"].alias("first"), x["dice"].alias("dice")))

    def matches(hits: Column) -> Column:
        return F.when(F.size(hits) > 0, F.concat(*(resembling(hits, *x) for x in wordings.items())))

    found = docs.select("doc_id", "text", F.explode(once(_known_bigrams(F.col("text"), known), matches)).alias("found"))
    return found.select("doc_id", _line_of(F.col("text"), F.col("found.first")).alias("line_no"), "found.license", "found.dice")
