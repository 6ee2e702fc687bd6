"""Licences of documents, by digests of canonical texts.

Licence texts travel with changed line ends, quotes, years and holders. The canonical form
leaves such differences out, so that one digest stands for all copies of a licence.
"""

from __future__ import annotations

from collections.abc import Iterable
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence, and what they are replaced with.
EQUIVALENT = {
    "©": "copyright ",
    "licence": "license",
    "sub-license": "sublicense",
    "non-infringement": "noninfringement",
    "https://": "http://",
}

#: Words with which a licence statement begins that shares a line with a copyright notice.
STATEMENT = r"\b(licensed|released|this (work|program|library|software|source code form)|spdx license identifier|permission|redistribution)\b"

#: Years and holders at the start of a canonical line. Licence texts themselves go on after "copyright" with one of the words listed.
COPYRIGHT_NOTICE = (
    r"^ ?(copyright(?! (also|and|are|disclaimer|doctrines|holders?|if|interest|law|license|like|line|notices?|of|on|or|owner|ownership"
    r"|patent|permission|resulting|statement|those|treaty)\b)|c [0-9]{4}|all rights reserved)\b.*?(?=" + STATEMENT + "|$)"
)

#: Where a sentence ends: a full stop that no number follows, a blank line, or the mark after "... is free software" and '(the "License")'.
SENTENCE_END = r"\.(?=\s+[^\s0-9]|\s*$)|\n[^\p{L}\p{N}\n]*\n|(?<=software|license.?\))[,:;]"

#: Where the terms of some licences name the holder.
HOLDERS = r"\b(neither the name of|software is provided by|in no event shall) .{1,200}? (nor the names of|as is|be liable)\b"

#: Ends the terms in licence texts that go on with advice on how to apply them.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_MIT_BODY = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Free Software Foundation licences that works are put under by a sentence: SPDX identifier, name, version.
_GNU_LICENCES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_GNU_GRANT = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
_GNU_VERSIONS = ("either version {} of the License, or (at your option) any later version.", "version {} of the License.", "version {}.")

_CC_TERMS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}

#: Known short licence texts and notices: SPDX identifier, text. Long texts are files in `licence_texts`.
KNOWN_LICENCES = (
    ("MIT", _MIT_BODY),
    ("MIT", "MIT License\n" + _MIT_BODY),
    ("MIT", "The MIT License (MIT)\n" + _MIT_BODY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_WARRANTY}"),
    ("ISC", f"ISC License\n{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_WARRANTY}"),
    ("0BSD", f"{_ISC_GRANT}.\n{_ISC_WARRANTY}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((licence, _GNU_GRANT.format(name) + form.format(version)) for licence, name, version in _GNU_LICENCES for form in _GNU_VERSIONS),
    *((licence, f"SPDX-License-Identifier: {licence}{form}") for licence, _, _ in _GNU_LICENCES for form in ("", "-only", "-or-later")),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in ("BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "ISC", "0BSD", "MPL-2.0")),
    *(
        (f"CC-{terms}-4.0", notice)
        for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for notice in (
            f"Licensed under CC {terms} 4.0.",
            f"SPDX-License-Identifier: CC-{terms}-4.0",
            f"This work is licensed under a Creative Commons {'-'.join(_CC_TERMS[x] for x in terms.split('-'))} 4.0 International License.",
        )
    ),
)


def whole_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of the licences in `licence_texts`, with and without their titles and what follows the terms."""
    texts = []
    for file in (files("salesmart.llm") / "licence_texts").iterdir():
        text, licence = file.read_text("utf-8").strip(), file.name.removesuffix(".txt").removesuffix("_bullets")
        terms, end, _ = text.partition(END_OF_TERMS)
        for form in {text, terms + end, terms}:
            texts += [(licence, form), (licence, form.partition("\n\n")[2])]
    return texts


def _plain(text: str) -> Column:
    plain = F.lower(F.coalesce(text, F.lit("")))
    for spelling, same in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(same))
    return plain


def _canonical(parts: Column) -> Column:
    words = F.transform(parts, lambda part: F.regexp_replace(part, r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.transform(words, lambda part: F.trim(F.regexp_replace(part, COPYRIGHT_NOTICE, ""))), lambda part: part != "")


def canonical_lines(text: str) -> Column:
    """The text's lines in lower case and plain words, without copyright notices and empty lines."""
    return _canonical(F.split(_plain(text), "\n"))


def canonical_sentences(text: str) -> Column:
    """The text's sentences in the same form, wherever their lines are broken."""
    return _canonical(F.split(_plain(text), SENTENCE_END))


def canonical_whole(lines: str) -> Column:
    """One string of all canonical lines, without the holders that some licences name in their terms."""
    return F.regexp_replace(F.array_join(lines, " "), HOLDERS, "$1 $2")


def digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def known_licences(spark: SparkSession, texts: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """licence, text of each known licence; by default of KNOWN_LICENCES and all whole texts."""
    rows = [*KNOWN_LICENCES, *whole_texts()] if texts is None else list(texts)
    columns = [pa.array([row[k] for row in rows], pa.string()) for k in range(2)]
    return spark.createDataFrame(pa.table(columns, ["licence", "text"]))


def scan_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, whole_text, licences for each row of `documents`.

    whole_text is the licence that the entire text is a copy of, or null. `licences` lists
    in order the licences of which the text, or a line or sentence of it, is a copy. Case, punctuation,
    blanks, copyright notices and equivalent spellings make no difference. "All rights
    reserved" belongs to the copyright notice and is no licence. `known` holds licence and
    text; if two licences share a canonical text, the first by name counts.

    Null, empty and unreadable texts hold no licence. What is found belongs to the text, so
    rows without an id and rows that repeat one get their own text's licences. Further
    columns are ignored.
    """
    entire = canonical_whole("lines")
    digests = (
        known.select("licence", canonical_lines("text").alias("lines"))
        .filter("size(lines) > 0 and licence is not null")
        .groupBy(digest(entire).alias("digest"))
        .agg(F.min("licence").alias("licence"))
    )
    texts = documents.select("doc_id", digest(F.col("text")).alias("of"), "text")
    lines = texts.select("of", canonical_lines("text").alias("lines"), canonical_sentences("text").alias("sentences")).filter("size(lines) > 0")
    units = F.array_append(
        F.transform(F.array_union("lines", "sentences"), lambda line: F.struct(digest(line).alias("digest"), F.lit(False).alias("whole"))),
        F.struct(digest(entire).alias("digest"), F.lit(True).alias("whole")),
    )
    found = (
        lines.select("of", F.inline(units))
        .join(digests, "digest")
        .groupBy("of")
        .agg(F.min(F.when(F.col("whole"), F.col("licence"))).alias("whole_text"), F.array_sort(F.collect_set("licence")).alias("licences"))
    )
    none = F.array().cast("array<string>")
    return texts.select("doc_id", "of").join(found, "of", "left").select("doc_id", "whole_text", F.coalesce("licences", none).alias("licences"))
