"""License scans by patience alignment.

A notice is aligned with a stretch of text by anchoring on the words that both hold exactly
once, taking the longest increasing run of those anchors, and aligning the gaps in between the
same way. The share of the notice's words that align is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib.resources import files
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import read

#: Short notices by which works name their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
}
#: What the licenses ask to be put at the top of a work's files.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    **{f"{short}-{version}.0": f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
        as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy of
        the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
       for short, name, version in (("GPL", "General Public License", 2), ("GPL", "General Public License", 3), ("LGPL", "Lesser General Public License", 3))},
    **{f"CC-{short}-4.0": f"This work is licensed under a Creative Commons {name} 4.0 International License."
       for short, name in (("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                           ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
}
#: The licenses themselves.
TEXTS = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files(__package__).joinpath("license_texts").iterdir()}
#: All of them; what follows a slash tells forms of one license apart.
TEMPLATES = NOTICES | {f"{name}/header": text for name, text in HEADERS.items()} | {f"{name}/text": text for name, text in TEXTS.items()}
WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Words that tell one license from another. A notice names its license only if all of its own stand there, and no other.
NAMING = re.compile(r"""mit|isc|apache|bsd|zlib|unlicense|boost|artistic|eclipse|mozilla|mpl|gnu|[al]?gpl|affero|lesser
    |[0-4]-clause|cc0?|(?:cc-)?by(?:-(?:nc|nd|sa))+|cc-by|attribution(?:-\w+)*|noncommercial|noderivatives|sharealike|v?\d+(?:\.\d+)?""", re.VERBOSE)
#: How often words occur in all templates.
USUAL = Counter(WORD.findall(" ".join(TEMPLATES.values()).lower()))


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Increasing pairs of positions at which ``a`` and ``b`` hold the same word."""
    pairs, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        anchors = _anchors(a, a0, a1, b, b0, b1)
        if not anchors:
            continue
        pairs += anchors
        for (i, j), (k, m) in zip([(a0 - 1, b0 - 1), *anchors], [*anchors, (a1, b1)]):
            open_.append((i + 1, k, j + 1, m))
    return sorted(pairs)


def _anchors(a: list, a0: int, a1: int, b: list, b0: int, b1: int) -> list[tuple[int, int]]:
    """The longest increasing run of words that occur once in either stretch."""
    in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
    place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
    found = [(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place]
    tails, last, before = [], [], [-1] * len(found)
    for k, (_, j) in enumerate(found):
        at = bisect_left(tails, j)
        before[k] = last[at - 1] if at else -1
        tails[at:at + 1], last[at:at + 1] = [j], [k]
    run, k = [], last[-1] if last else -1
    while k >= 0:
        run.append(found[k])
        k = before[k]
    return run[::-1]


class Scanner:
    """Finds notices in texts.

    A notice that is covered well enough has at least one of its ``anchors`` in place, as there is
    one more of them than words that may be missing. Each place of an anchor in a text tells where
    the notice would start; only there is it aligned.
    """

    def __init__(self, notices: Mapping[str, str], least: float = 0.8, gap: int = 3):
        self.notices = {name: WORD.findall(text.lower()) for name, text in sorted(notices.items())}
        self.least, self.gap = least, gap
        self.counts = {name: Counter(notice) for name, notice in self.notices.items()}
        # whole license texts are long enough to tell themselves apart
        self.naming = {name: {j for j, w in enumerate(notice) if NAMING.fullmatch(w)} for name, notice in self.notices.items() if not name.endswith("/text")}
        self.anchors: dict[str, dict[str, list[int]]] = {}
        for name, notice in self.notices.items():
            rarest = sorted(range(len(notice)), key=lambda j: (self.counts[name][notice[j]], USUAL[notice[j]], j))
            places = self.anchors[name] = {}
            for j in rarest[:len(notice) - ceil(least * len(notice)) + 1]:
                places.setdefault(notice[j], []).append(j)

    def _starts(self, name: str, places: Mapping[str, list[int]]) -> list[int]:
        """Where the notice may start. Starts closer than a fiftieth of its length count as the most frequent of them."""
        votes = Counter(i - j for word, offsets in self.anchors[name].items() for i in places.get(word, ()) for j in offsets)
        groups: list[list[int]] = []
        for start in sorted(votes):
            if groups and start - groups[-1][0] <= len(self.notices[name]) // 50:
                groups[-1].append(start)
            else:
                groups.append([start])
        return [max(group, key=votes.__getitem__) for group in groups]

    def _candidates(self, name: str, words: list[str], places: Mapping[str, list[int]]) -> Iterator[tuple[int, int, int]]:
        """Words aligned, first word and end of every alignment that covers the notice well enough."""
        notice, counts = self.notices[name], self.counts[name]
        n, gap = len(notice), max(self.gap, len(notice) // 4)
        for start in self._starts(name, places):
            # the narrow windows keep a neighbour's equal words out, the wide ones leave room for added words
            windows = {(max(0, start - before), min(len(words), start + n + after)) for before in (0, gap) for after in (0, gap)}
            for a, b in sorted(windows, key=lambda w: w[0] - w[1]):
                part = words[a:b]
                held = Counter(part)
                if sum(min(k, held[w]) for w, k in counts.items()) < self.least * n:
                    break  # the narrower windows hold no more
                pairs = align(part, notice)
                if len(pairs) >= self.least * n and self._names(name, words, a, pairs):
                    yield len(pairs), a + pairs[0][0], a + pairs[-1][0] + 1

    def _names(self, name: str, words: list[str], a: int, pairs: list[tuple[int, int]]) -> bool:
        """Whether the words that name the license all align, with no other such word among them."""
        own = self.naming.get(name)
        if not own:
            return True
        placed = {j: a + i for i, j in pairs}
        if not own <= placed.keys():
            return False
        aligned, places = set(placed.values()), [placed[j] for j in own]
        return not any(NAMING.fullmatch(words[i]) for i in range(min(places), max(places) + 1) if i not in aligned)

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """The notices of a text in order: name, coverage, first word, words spanned.

        Of those that overlap, the one with the most words aligned beyond those missing stays.
        """
        words, found = WORD.findall(text.lower()), []
        held = set(words)
        near = [name for name, anchors in self.anchors.items() if len(words) >= self.least * len(self.notices[name]) and not held.isdisjoint(anchors)
                and sum(k for w, k in self.counts[name].items() if w in held) >= self.least * len(self.notices[name])]
        if not near:
            return []
        places: dict[str, list[int]] = {}
        for i, word in enumerate(words):
            places.setdefault(word, []).append(i)
        for name in near:
            n = len(self.notices[name])
            found += [(n - 2 * k, end - first, first, name, round(k / n, 4)) for k, first, end in self._candidates(name, words, places)]
        taken: list[tuple[int, int, str, float]] = []
        for _, length, first, name, coverage in sorted(set(found)):
            at = bisect_left(taken, (first,))
            if (at == 0 or sum(taken[at - 1][:2]) <= first) and (at == len(taken) or first + length <= taken[at][0]):
                taken.insert(at, (first, length, name.partition("/")[0], coverage))
        return [(name, coverage, first, length) for first, length, name, coverage in taken]


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = TEMPLATES, least: float = 0.8,
                  text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every notice found: ``key``, license, coverage, first_word, n_words.

    Words are compared in lower case. Rows without text have no notices; repeated rows repeat
    their findings. Of overlapping notices, the one with the most words aligned beyond those missing stays.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(notices, least)
        for batch in batches:
            rows = [(k, *hit) for k, t in zip(batch["key"], batch["text"]) if t for hit in scanner.scan(t)]
            yield pd.DataFrame(rows, columns=["key", "license", "coverage", "first_word", "n_words"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    found = rows.mapInPandas(find, "key string, license string, coverage double, first_word long, n_words long")
    return found.select(F.col("key").cast(kind).alias(key), "license", "coverage", "first_word", "n_words")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(read(spark, tables, "documents"))
