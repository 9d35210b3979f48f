"""Find licence notices and licence texts in documents.

A text is normalised (lower case, letters and digits only).  Every run of words
in it, whatever lines or paragraphs it spans, is compared with each template by
the Dice coefficient of their sets of word pairs: ``2 * shared / (size + size)``.

Two things keep this short without missing a match.  A run can only reach a
coefficient ``t`` if it has at least ``t / (2 - t)`` of the template's pairs, so
a document without any of the template's longest pairs is passed over.  And a
run is best where it begins and ends with the template's pairs and leaves no
neighbouring one out, so only such runs are compared.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecon.llm.columns import let

MIN_DICE = 0.8
# Long documents are searched in parts of so many words, each with enough of its
# surroundings to see every match whole.
PART_WORDS = 2000
SEPARATOR = r"[^\p{L}\p{N}]"

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,"
    " this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the"
    " above copyright notice, this list of conditions and the following disclaimer in the documentation and/or"
    " other materials provided with the distribution."
)
BSD_ENDORSEMENT = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission."
)
BSD_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED"
    " WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A"
    " PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY"
    " DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,"
    " PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)"
    " HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING"
    " NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE"
    " POSSIBILITY OF SUCH DAMAGE."
)

# Notices and licence texts as their authors publish them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,"
        " software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR"
        " CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing"
        " permissions and limitations under the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation, either version 3 of the License,"
        " or (at your option) any later version.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction, including"
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
        " following conditions: The above copyright notice and this permission notice shall be included in all"
        " copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY"
        " KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A"
        " PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR"
        " ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,"
        " OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction, including"
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
        " following conditions:",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_ENDORSEMENT),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation; either version 2 of the License,"
        " or (at your option) any later version.",
    ),
    (
        "LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU"
        " Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the"
        " License, or (at your option) any later version.",
    ),
    (
        "LGPL-3.0-or-later",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " Lesser General Public License as published by the Free Software Foundation, either version 3 of the"
        " License, or (at your option) any later version.",
    ),
    (
        "AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " Affero General Public License as published by the Free Software Foundation, either version 3 of the"
        " License, or (at your option) any later version.",
    ),
]


def _words(text: Column) -> Column:
    # Lower case comes last, as it can turn a letter into a letter and a mark.
    return F.split(F.lower(F.trim(F.regexp_replace(text, SEPARATOR + "+", " "))), " ")


def word_pairs(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words of the normalised text, in
    order; a text of fewer than two words has none."""
    return let(
        _words(text),
        lambda words: F.transform(
            F.slice(words, F.lit(1), F.size(words) - 1),
            lambda word, i: F.xxhash64(word, F.get(words, i + 1)),
        ),
    )


def _prepared(docs: DataFrame, templates: Iterable[tuple[str, str]], min_dice: float) -> tuple[list[tuple], list[int]]:
    """Each template as (license, distinct pairs, number of them a match needs,
    length of the longest run to compare), and pairs of which every match has
    at least one."""
    listed = docs.sparkSession.createDataFrame(list(templates), "license string, template string")
    rows = listed.select("license", _words(F.col("template")).alias("words"), word_pairs(F.col("template")).alias("pairs"))
    prepared, telling = [], set()
    for name, words, pairs in rows.collect():
        letters = {pair: len(words[i]) + len(words[i + 1]) for i, pair in enumerate(pairs)}
        if letters:
            needed = max(1, math.ceil(len(letters) * min_dice / (2 - min_dice) - 1e-9))
            prepared.append((name, list(letters), needed, 2 * len(pairs)))
            # Long words are rare, so few other documents have these pairs.
            telling.update(sorted(letters, key=lambda pair: (-letters[pair], pair))[: len(letters) - needed + 1])
    return prepared, sorted(telling)


def _matches(pairs: Column, template: Column, min_dice: float) -> Column:
    """Runs of ``pairs`` that match the template: first and last place, dice,
    and gain, by how many pairs the run is above ``min_dice``.  For the gain,
    repeated pairs count too, or a run could reach into the next notice for
    nothing."""

    def compared(first: Column, last: Column) -> Column:
        def scored(run: Column) -> Column:
            shared = F.size(F.array_intersect(run, template["pairs"]))
            size = F.size(template["pairs"])
            return F.struct(
                template["license"].alias("license"),
                first.alias("first"),
                last.alias("last"),
                (2 * shared / (F.size(F.array_distinct(run)) + size)).alias("dice"),
                (2 * shared - min_dice * (F.size(run) + size)).alias("gain"),
            )

        return let(F.slice(pairs, first + 1, last - first + 1), scored)

    def runs(known: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(known) - 1)
        beside = lambda i, step: F.coalesce(F.get(known, i + step), F.lit(False))
        firsts = F.filter(places, lambda i: F.get(known, i) & ~beside(i, -1))
        lasts = F.filter(places, lambda i: F.get(known, i) & ~beside(i, 1))

        def from_first(ends: Column) -> Column:
            def reaching(first: Column, i: Column) -> Column:
                near = F.filter(
                    ends,
                    lambda last: (last - first + 1 >= template["needed"])
                    & ((last - first < template["longest"]) | (last == F.get(ends, i))),
                )
                return F.filter(F.transform(near, lambda last: compared(first, last)), lambda run: run["dice"] >= min_dice)

            return F.flatten(F.transform(firsts, reaching))

        return let(lasts, from_first)

    return let(F.transform(pairs, lambda pair: F.array_contains(template["pairs"], pair)), runs)


def _best_matches(matches: Column) -> Column:
    """Matches without those of which more than half lies in matches of other
    licences with a higher gain."""

    def stands(match: Column) -> Column:
        better = F.filter(
            matches,
            lambda other: (other["gain"] > match["gain"])
            & (other["license"] != match["license"])
            & (other["first"] <= match["last"])
            & (other["last"] >= match["first"]),
        )

        def mostly_free(rivals: Column) -> Column:
            places = F.sequence(match["first"], match["last"])
            lost = F.filter(places, lambda i: F.exists(rivals, lambda other: i.between(other["first"], other["last"])))
            return 2 * F.size(lost) <= F.size(places)

        return let(better, mostly_free)

    return F.filter(matches, stands)


def find_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    key: str = "doc_id",
    text: str = "text",
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """One row (key, license, dice, passage) for each licence found in a
    document, with the passage that matches it best.  A passage counts only for
    the licence it matches best, as notices can differ in no more than the
    version; licences that match it equally well all count.

    Documents without a match, null and empty texts among them, have no row;
    repeated keys give one row a licence.  Templates are a short list held on
    the driver; everything else is spread over the cluster.
    """
    prepared, telling = _prepared(docs, templates, min_dice)
    margin = max((longest for *_, longest in prepared), default=0)
    kind = "templates array<struct<license string, pairs array<bigint>, needed int, longest int>>"
    listed = docs.sparkSession.createDataFrame([(prepared,)], kind)
    value = F.col(text)

    def parts(pairs: Column) -> Column:
        def cut(written: Column) -> Column:
            def part(core: Column) -> Column:
                begin = F.greatest(core - margin, F.lit(0))
                length = core - begin + PART_WORDS + 2 * margin
                return F.struct(
                    (core - begin).alias("core"),
                    F.slice(pairs, begin + 1, length).alias("pairs"),
                    F.slice(written, begin + 1, length + 1).alias("written"),
                )

            return F.transform(F.sequence(F.lit(0), F.greatest(F.size(pairs) - 1, F.lit(0)), F.lit(PART_WORDS)), part)

        # Each word as written, with what follows it up to the next.
        written = F.regexp_extract_all(value, F.lit("([\\p{L}\\p{N}]+" + SEPARATOR + "*)"), F.lit(1))
        hints = F.array(*map(F.lit, telling)).cast("array<bigint>")
        return F.when(F.arrays_overlap(pairs, hints), let(written, cut))

    pieces = docs.select(F.col(key), F.explode(let(word_pairs(value), parts)).alias("part"))
    pairs = F.col("part.pairs")
    likely = F.filter("templates", lambda known: F.size(F.array_intersect(pairs, known["pairs"])) >= known["needed"])
    matches = F.flatten(F.transform(likely, lambda known: _matches(pairs, known, min_dice)))
    found = pieces.crossJoin(F.broadcast(listed)).select(key, "part", F.explode(let(matches, _best_matches)).alias("match"))
    found = found.where((F.col("match.first") >= F.col("part.core")) & (F.col("match.first") < F.col("part.core") + PART_WORDS))
    run = F.slice("part.written", F.col("match.first") + 1, F.col("match.last") - F.col("match.first") + 2)
    passage = F.regexp_replace(F.array_join(run, ""), r"\s+$", "")
    best = F.max(F.struct("match.dice", passage.alias("passage"))).alias("best")
    return found.groupBy(key, "match.license").agg(best).select(key, "license", "best.dice", "best.passage")
