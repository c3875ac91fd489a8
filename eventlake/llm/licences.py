"""Find licence notices in documents by conditional compression, and confirm them word by word.

Each licence has a dictionary for zstandard: its name in usual spellings, its standard notice and, where it is short, its
full text. Blocks of text around words about rights are compressed with every dictionary. Licences whose dictionary saves
bytes are then compared with the text word by word, across line breaks: a notice has nearly all words of a wording, few
others, and exactly its versions and names. Notices that overlap are ranked by the bytes their dictionaries save on them,
less those of the words in which they differ, and the first one counts. Names of a few letters, such as "GPLv3", are too
short to save anything and are compared in every block.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import small_batches

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
    "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_MIT_TEXT = (
    f'{_MIT} (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject "
    "to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    f"the Software. {_WARRANTY}"
)
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_TWO = (
    f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_THIRD = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_TEXT = f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU_NOTICE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)


def _gnu_wordings() -> dict[str, list[str]]:
    """The GNU licences: names with each spelling of the version, and the standard notice of "or later"."""
    out = {}
    for short, kind, thing, versions in (
        ("GPL", "", "program", ("2.0", "3.0")), ("LGPL", "Lesser ", "library", ("2.1", "3.0")), ("AGPL", "Affero ", "program", ("3.0",))
    ):
        for version in versions:
            spellings = dict.fromkeys((version, version.removesuffix(".0")))
            names = [f"GNU {kind}General Public License {v}{s}" for s in spellings for v in ("version ", "v")]
            names += [f"{short}{v}{s}" for s in spellings for v in ("v", " v", "-", " version ")]
            out[f"{short}-{version}"] = [*names, f"{short}-{version}-only"]
            notice = [_GNU_NOTICE.format(thing, kind, s) for s in spellings]
            out[f"{short}-{version}-or-later"] = [f"{short}-{version}-or-later", *(f"{name} or later" for name in names), *notice]
    return out


def _creative_commons_wordings() -> dict[str, list[str]]:
    """The Creative Commons licences: short and full names in both usual versions."""
    parts = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    out = {}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(parts[part] for part in kind.split("-"))
        for version in ("3.0", "4.0"):
            out[f"CC-{kind}-{version}"] = [f"CC {kind} {version}", f"CC-{kind}-{version}", f"Creative Commons {name} {version}"]
    return out


def _named(identifier: str, *wordings: str) -> list[str]:
    """Wordings with the places where an SPDX expression names a licence whose identifier is an everyday word."""
    return [*wordings, f"SPDX-License-Identifier: {identifier}", f"OR {identifier}", f"AND {identifier}"]


#: Wordings of public licences and notices, by SPDX identifier where there is one.
TEMPLATES: dict[str, Sequence[str]] = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0"],
    "MIT": _named("MIT", "MIT License", "License: MIT", _MIT, _MIT_TEXT),
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "BSD-2-Clause", f"{_BSD_TWO} {_WARRANTY}", _BSD_TWO],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "BSD-3-Clause", _BSD, f"{_BSD_TWO} {_BSD_THIRD}"],
    "ISC": _named("ISC", "ISC License", _ISC, _ISC_TEXT),
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0"],
    "Unlicense": _named("Unlicense", _UNLICENSE),
    "All rights reserved": ["All rights reserved."],
    **_gnu_wordings(),
    **_creative_commons_wordings(),
}

#: Words that tell licences apart. A notice has those of its wording and no others.
NAMES = set("mit apache bsd isc mozilla mpl gnu gpl lgpl agpl lesser affero cc by by-sa by-nc by-nd by-nc-sa by-nc-nd unlicense simplified new later".split())

#: Each wording holds at least one of these.
MENTIONS = (
    r"(?i)licen[cs]e|copyright|rights\W+reserved|public\W+domain|hereby\W+granted|redistribution\W+and\W+use|free\W+software"
    r"|\b(?:[AL]?GPL|MPL|CC0?|Apache|BSD|creative\W+commons)\b|\b[AL]?GPLv\d|\b(?:or|and)\s+(?:MIT|ISC)\b"
)

WORD = re.compile(r"\w+(?:[.-]\w+)*")

LEVEL = 3

#: Letters from which on a wording must save bytes.
SHORT = 30

#: Words by which blocks advance; each reaches half as far beyond both ends, so that a short notice lies whole in one.
BLOCK = 24


class Wording:
    """The words of one way to state a licence."""

    def __init__(self, text: str, coverage: float):
        self.words = WORD.findall(text.lower())
        self.known = set(self.words)
        self.names = {w for w in self.words if w in NAMES or re.search(r"\d", w)}
        self.least, self.spare = coverage * len(self.words), int((1 - coverage) * len(self.words) + 1e-9)
        self.reach = len(self.words) + self.spare

    def compare(self, words: list[str]) -> tuple[int, list[str], list[str]] | None:
        """Length of the notice that begins with the first of ``words``, its missing and its other words."""
        held = set(words)
        if len(self.known - held) > self.spare or not self.names <= held:
            return None
        blocks = [b for b in difflib.SequenceMatcher(None, self.words, words, autojunk=False).get_matching_blocks() if b.size]
        if not blocks or blocks[0].b:
            return None
        kept = {i for b in blocks for i in range(b.a, b.a + b.size)}
        inside = {i for b in blocks for i in range(b.b, b.b + b.size)}
        length = blocks[-1].b + blocks[-1].size
        missing = [w for i, w in enumerate(self.words) if i not in kept]
        other = [words[i] for i in range(length) if i not in inside]
        if len(kept) < self.least or len(other) > self.spare or self.names.intersection(missing) or NAMES.intersection(other):
            return None
        return length, missing, other


class Matcher:
    """Compares texts with the wordings of all licences; made once per task."""

    def __init__(self, templates: Mapping[str, Sequence[str]], coverage: float):
        self.plain = zstandard.ZstdCompressor(LEVEL, write_content_size=False)
        self.compressors, self.begins, self.reach = {}, {}, 0
        self.short: dict[str, list[str]] = {}
        for name, texts in templates.items():
            known = " ".join(WORD.findall(" ".join(texts).lower())).encode()
            data = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.compressors[name] = zstandard.ZstdCompressor(LEVEL, dict_data=data, write_content_size=False)
            begins = self.begins[name] = {}
            for wording in (Wording(text, coverage) for text in texts):
                self.reach = max(self.reach, wording.reach)
                for word in dict.fromkeys(wording.words[: wording.spare + 1]):  # a notice may lack the first words
                    begins.setdefault(word, []).append(wording)
                if sum(map(len, wording.words)) < SHORT:
                    self.short.setdefault(wording.words[0], []).append(name)

    def saved(self, words: list[str], names: Iterable[str]) -> dict[str, int]:
        """Bytes that the dictionary of each of the licences saves on ``words``."""
        data = " ".join(words).encode("utf-8", "replace")
        alone = len(self.plain.compress(data))
        return {name: alone - len(self.compressors[name].compress(data)) for name in names}

    def find(self, text: str) -> list[tuple]:
        """``line, licence, bytes saved, missing words, other words`` of every notice, in order."""
        places = [m.span() for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in places]
        ends = [b for _, b in places]
        blocks = {}
        for mention in re.finditer(MENTIONS, text):
            at = min(bisect_left(ends, mention.start() + 1), len(words) - 1)
            blocks.setdefault(at // BLOCK, []).append(at)
        tried, found = set(), []
        for block, mentions in blocks.items():
            around = words[max(block * BLOCK - BLOCK // 2, 0) : (block + 1) * BLOCK + BLOCK // 2]
            likely = [name for name, n in self.saved(around, self.compressors).items() if n > 0]
            for at in range(max(mentions[0] - self.reach, 0), mentions[-1] + 1):
                for name in dict.fromkeys(likely + self.short.get(words[at], [])):
                    if words[at] in self.begins[name] and (name, at) not in tried:
                        tried.add((name, at))
                        found += self._confirm(words, at, name)
        taken, kept = set(), []
        for _, length, at, name, saved, missing, other in sorted(found):
            if taken.isdisjoint(range(at, at - length)):
                taken.update(range(at, at - length))
                kept.append((at, name, saved, missing, other))
        lines = [m.start() for m in re.finditer("\n", text)] if kept else []
        return [(bisect_left(lines, places[at][0]), *rest) for at, *rest in sorted(kept)]

    def _confirm(self, words: list[str], at: int, name: str) -> Iterator[tuple]:
        """Notices of the licence that begin with word ``at``, those that explain most bytes first when sorted."""
        for wording in self.begins[name][words[at]]:
            if same := wording.compare(words[at : at + wording.reach]):
                length, missing, other = same
                saved = self.saved(words[at : at + length], [name])[name]
                differing = sum(len(w) + 1 for w in missing + other)
                yield differing - saved, -length, at, name, saved, missing, other


def find_licences(docs: DataFrame, templates: Mapping[str, Sequence[str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """Licence notices: ``doc_id, line`` (from 0) where it begins, ``licence, bytes_saved, missing, other``.

    ``templates`` gives each licence's wordings. ``missing`` are words of the wording that the notice lacks, ``other``
    those it has in their place. Notices may run over several lines, and a line may hold several. NULL and empty texts
    have no notices; repeated rows repeat theirs; an empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    templates = templates or TEMPLATES
    texts = docs.select(F.col("doc_id").cast("string"), "text").filter(F.col("text").rlike(MENTIONS))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(templates, coverage)
        for batch in batches:
            found = [matcher.find(text) for text in batch["text"]]
            ids = batch["doc_id"].repeat([len(f) for f in found]).reset_index(drop=True)
            rows = pd.DataFrame([row for f in found for row in f], columns=["line", "licence", "bytes_saved", "missing", "other"])
            yield pd.concat([ids, rows], axis=1)

    notices = texts.mapInPandas(match, "doc_id string, line int, licence string, bytes_saved long, missing array<string>, other array<string>")
    return notices.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
