"""License scan: which known notices a text holds, and how they differ.

A notice is recognised by what it costs to compress when the compressor
already knows a template: a copy shrinks to a few bytes, unrelated text
doesn't shrink at all.  Every block that speaks of licensing is compressed
with each template as a zstandard dictionary; the largest saving wins, and a
word-by-word comparison then confirms the wording.

Blocks are measured in words, so line breaks and indentation don't matter.
Notices of one sentence are looked for around words such as "license".  File
headers and full license texts run over many lines; runs of words that they
share with any template show where such a text lies, not which license it is.
"""

from __future__ import annotations

import difflib
import re
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices as they are commonly written, by license identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
# What the licenses ask to be put at the top of each file.
_GNU_HEADER = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License "
    "as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version. "
    "{0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details.")
HEADERS = (
    ("AGPL-3.0", _GNU_HEADER.format("This program", "Affero ", 3)),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
     "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
     'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
     "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
     "permissions and limitations under the License."),
    ("GPL-2.0", _GNU_HEADER.format("This program", "", 2)),
    ("GPL-3.0", _GNU_HEADER.format("This program", "", 3)),
    ("LGPL-3.0", _GNU_HEADER.format("This library", "Lesser ", 3)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
)
FULL_TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-3.0", "MIT", "MPL-2.0",
              "Unlicense", "Zlib")
# Words that tell one license from another with nearly the same text.
TELLING = {"noncommercial", "noderivatives", "sharealike"}
TELLING_NOTICES = TELLING | {"affero", "lesser"}       # full texts mention each other
RUN = 5                 # words that a text must share in a row with a template
CUE = re.compile(r"licen[cs]e|copyright|creative commons|public domain|all rights reserved|redistribute", re.ASCII | re.IGNORECASE)
END = re.compile(r"\n|\.(?=\s+[^\s0-9]|\s*$)")      # not in "v. 2.0"
WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")


def _packed(text: str, known: str) -> int:
    primer = zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return len(zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False,
                                        write_dict_id=False).compress(text.encode()))


def wording_difference(block: str, notice: str) -> tuple[list[str], list[str]]:
    """Words that the block lacks and words that it adds, in lower case."""
    have, want = WORD.findall(block.lower()), WORD.findall(notice.lower())
    lacks, adds = [], []
    for kind, a, b, c, d in difflib.SequenceMatcher(None, want, have, autojunk=False).get_opcodes():
        if kind != "equal":
            lacks += want[a:b]
            adds += have[c:d]
    return lacks, adds


def best_notice(block: str, notices: tuple[tuple[str, str], ...] = NOTICES,
                least_saving: float = 0.4) -> tuple[str, list[str], list[str]] | None:
    """The license whose notice saves most, with the differences in wording.
    One that lacks more than a quarter of the notice's words, or any with a
    digit, isn't confirmed; the next best is tried then.  In full texts,
    digits are also dates and addresses, and may differ."""
    block = " ".join(block.lower().split())
    have = Counter(WORD.findall(block))
    alone = _packed(block, " ")
    ranked = sorted((_packed(block, notice.lower()), name, notice) for name, notice in notices)
    for size, name, notice in ranked:
        if size > alone * (1 - least_saving):
            return None
        want = WORD.findall(notice.lower())
        if 4 * (Counter(want) - have).total() > len(want):
            continue
        lacks, adds = wording_difference(block, notice)
        full = len(want) > 1000
        if (4 * len(lacks) <= len(want) and (full or not re.search("[0-9]", "".join(lacks)))
                and not (TELLING if full else TELLING_NOTICES) & (set(want) ^ set(have))):
            return name, lacks, adds
    return None


def _long_notices() -> tuple[list[tuple[str, str, int]], dict[tuple[str, ...], list[tuple[int, int]]]]:
    """Headers and full texts as (license, text, words), and where each run of words stands in them."""
    texts = [*HEADERS, *((name, " ".join(files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8").split()))
                         for name in FULL_TEXTS)]
    notices, runs = [], defaultdict(list)
    for k, (name, text) in enumerate(texts):
        words = WORD.findall(text.lower())
        notices.append((name, text, len(words)))
        for at in range(len(words) - RUN + 1):
            runs[tuple(words[at:at + RUN])].append((k, at))
    return notices, dict(runs)


# Read here, so that the texts go to the executors with the functions that use them.
LONG_NOTICES, NOTICE_RUNS = _long_notices()


# Short notices as (words, place of the first word with a cue).
SHORT_NOTICES = [(frozenset(words), len(words), len(WORD.findall(notice[:CUE.search(notice).start()])))
                 for _, notice in NOTICES for words in [WORD.findall(notice.lower())]]
REACH = 2 * max(size for _, size, _ in SHORT_NOTICES)


def _in_order(hits: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The longest series of hits (word in text, word in template, ..) that
    moves forward in both.  Phrases that a template repeats fall out."""
    hits = sorted(hits, key=lambda h: (h[0], -h[1]))
    ends, last, before = [], [], []
    for n, hit in enumerate(hits):
        k = bisect_left(ends, hit[1])
        before.append(last[k - 1] if k else None)
        ends[k:k + 1], last[k:k + 1] = [hit[1]], [n]
    series, n = [], last[-1]
    while n is not None:
        series.append(hits[n])
        n = before[n]
    return series[::-1]


def long_notices(text: str) -> list[tuple[str, int, int, int]]:
    """(license, start, end, differing words) of each header and full text."""
    notices, runs = LONG_NOTICES, NOTICE_RUNS
    # Runs that belong to one copy imply nearly the same place for its first word.
    near = defaultdict(lambda: defaultdict(list))
    last = deque(maxlen=RUN)
    for i, m in enumerate(WORD.finditer(text)):
        last.append((m[0].lower(), m.start()))
        for k, at in runs.get(tuple(word for word, _ in last), ()):
            near[k][(i - at) // (notices[k][2] // 8 + RUN)].append((i, at, last[0][1], m.end()))
    blocks = set()
    for k, places in near.items():
        for place, hits in places.items():
            hits = hits + places.get(place + 1, [])
            if 2 * len(hits) >= notices[k][2] - RUN:
                series = _in_order(hits)
                if 2 * len(series) >= notices[k][2] - RUN:
                    blocks.add((series[0][2], series[-1][3]))
    matches = []
    templates = tuple((str(k), notice) for k, (_, notice, _) in enumerate(notices))
    for a, z in blocks:
        if best := best_notice(text[a:z], templates):
            name, _, size = notices[int(best[0])]
            differing = len(best[1]) + len(best[2])
            matches.append((differing - size, a, z, name, differing))
    found = []
    for _, a, z, name, differing in sorted(matches):      # most words in common first
        if all(z <= b or y <= a for _, b, y, _ in found):
            found.append((name, a, z, differing))
    return sorted(found, key=lambda n: n[1])


def short_notices(text: str, long: list[tuple[str, int, int, int]]) -> list[tuple[str, int, int, int]]:
    """(license, start, end, differing words) of each notice of one sentence
    outside the ``long`` ones.

    Each template says which words it would fill if its first cue were the one
    at hand.  These words are a block, and so are they with half as many again
    on either side or both, as far as the sentence goes.
    """
    starts, ends = array("q"), array("q")
    for m in WORD.finditer(text):
        starts.append(m.start())
        ends.append(m.end())
    stops = array("q", (m.start() for m in END.finditer(text)))
    taken = [a for _, a, _, _ in long]
    found, free, tried = [], 0, set()
    for cue in CUE.finditer(text):
        i = bisect_right(starts, cue.start()) - 1
        k = bisect_right(taken, cue.start())
        if i < free or k and cue.start() < long[k - 1][2]:
            continue
        low = max(free, bisect_left(starts, long[k - 1][2]) if k else 0)
        high = bisect_left(starts, taken[k]) if k < len(taken) else len(starts)
        stop = bisect_left(stops, cue.start())
        first = bisect_left(starts, stops[stop - 1]) if stop else 0
        after = bisect_left(starts, stops[stop]) if stop < len(stops) else len(starts)
        around = range(max(low, i - REACH), min(high, i + REACH))
        words = {text[starts[w]:ends[w]].lower() for w in around}
        blocks = []
        for want, size, place in SHORT_NOTICES:
            if 2 * len(want & words) >= len(want):
                a, z = i - place, i - place + size
                wide = max(a - size // 2, low, first), min(z + size // 2, high, after)
                a, z = max(a, low), min(z, high)
                blocks += [(a, z), (wide[0], z), (a, wide[1]), wide]
        matches = []
        for a, z in dict.fromkeys(blocks):
            if a < z and (a, z) not in tried and (best := best_notice(text[starts[a]:ends[z - 1]])):
                matches.append((len(best[1]) + len(best[2]), a, z, best[0]))
        tried = {*blocks, *(b for b in tried if b[1] > i)}
        if matches:
            differing, a, z, name = min(matches)
            end = ends[z - 1] + text.startswith(".", ends[z - 1])
            found.append((name, starts[a], end, differing))
            free = max(z, i + 1)
    return found


def license_notices(text: str | None) -> list[tuple[str, int, int, int]]:
    """(license, start, end, differing words) of each notice in the text."""
    if not text or not CUE.search(text):
        return []
    long = long_notices(text)
    return sorted(long + short_notices(text, long), key=lambda n: n[1])


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) to one row (doc_id, notices) each; notices is an
    array of (license, start, end, differing_words).  Null texts hold none."""
    fields = ("license", "start", "end", "differing_words")
    kind = pa.list_(pa.struct([("license", pa.string()), *((f, pa.int64()) for f in fields[1:])]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            notices = [[dict(zip(fields, n)) for n in license_notices(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(notices, kind)], ["doc_id", "notices"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, notices array<struct<license: string, start: long, end: long, differing_words: long>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"), "notices")
