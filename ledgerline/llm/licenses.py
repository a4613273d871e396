"""Finds software and content licences by their sentences, notices and tags.

A text is reduced to its words first, in lower case, so line ends, comment marks and list numbers
do not matter. Two kinds of evidence are looked for in it. Licence texts are known by their
sentences: a rule names the sentences that must follow one another, and a sentence counts for one
licence only. Notices ("licensed under ...", "redistribute it under the terms of ...", SPDX tags)
are known by the name and version of a licence after them.

Everything happens inside the row with built-in functions; nothing is shuffled. Texts without
any of the words that licence sentences use are passed over at once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentences of public licence texts, by identifier; those with changing names start after them.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-older": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to",
    "cc0-text": "hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright and Related Rights",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "reserved": "All rights reserved.",
    "gpl1-aim": "The license agreements of most software companies try to keep users at the mercy of those companies.",
    "gpl2-aim": "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure the software is free for all its users.",
    "gpl3-aim": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "agpl3-aim": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software.",
    "lgpl2-scope": "This license, the Library General Public License, applies to some specially designated Free Software Foundation software, and to any other libraries whose authors decide to use it.",
    "lgpl21-scope": "This license, the Lesser General Public License, applies to some specially designated software packages--typically libraries--of the Free Software Foundation and other authors who decide to use it.",
    "lgpl3-scope": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    "apache2-title": "Apache License Version 2.0, January 2004",
    "apache2-license": '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.',
    "mpl11-title": "Mozilla Public License Version 1.1",
    "mpl-grant": "The Initial Developer hereby grants You a world-wide, royalty-free, non-exclusive license, subject to third party intellectual property claims:",
    "mpl2-secondary": "that the Covered Software was made available under the terms of version 1.1 or earlier of the License, but not also under the terms of a Secondary License.",
    "epl1-title": "Eclipse Public License - v 1.0",
    "epl2-title": "Eclipse Public License - v 2.0",
    "epl-terms": 'The accompanying program is provided under the terms of this Eclipse Public License ("Agreement").',
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software,',
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "ccpl-terms": 'is provided under the terms of this Creative Commons Public License ("CCPL" or "License").',
}

# Kinds of Creative Commons licences: the end of the identifier, and of the name in the licence text.
CC_KINDS = {
    "": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives",
    "-NC": "-NonCommercial", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives",
}
for _kind, _name in CC_KINDS.items():
    SENTENCES[f"cc-by{_kind}-4-terms"] = f"bound by the terms and conditions of this Creative Commons Attribution{_name} 4.0 International Public License"
    SENTENCES[f"cc-by{_kind}-3-title"] = f"Creative Commons Legal Code Attribution{_name.replace('atives', 's')} 3.0 Unported"

# Licences by SPDX identifier where there is one, and the sentences that make them, in order.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-older"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-text"]),
    ("Unlicense", ["unlicense"]),
    ("GPL-1.0-only", ["gpl1-aim"]),
    ("GPL-2.0-only", ["gpl2-aim"]),
    ("GPL-3.0-only", ["gpl3-aim"]),
    ("AGPL-3.0-only", ["agpl3-aim"]),
    ("LGPL-2.0-only", ["lgpl2-scope"]),
    ("LGPL-2.1-only", ["lgpl21-scope"]),
    ("LGPL-3.0-only", ["lgpl3-scope"]),
    ("Apache-2.0", ["apache2-title"]),
    ("Apache-2.0", ["apache2-license"]),
    ("MPL-1.1", ["mpl11-title", "mpl-grant"]),
    ("MPL-2.0", ["mpl2-secondary"]),
    ("EPL-1.0", ["epl1-title", "epl-terms"]),
    ("EPL-2.0", ["epl2-title", "epl-terms"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-grant"]),
    *[(f"CC-BY{kind}-4.0", [f"cc-by{kind}-4-terms"]) for kind in CC_KINDS],
    *[(f"CC-BY{kind}-3.0", [f"cc-by{kind}-3-title", "ccpl-terms"]) for kind in CC_KINDS],
    ("all-rights-reserved", ["reserved"]),
]

# A licence text may end with a notice for others to copy, which says nothing about the text itself.
TEMPLATE = r"( how to apply these terms to your new (?:[^ ]+ ){1,200}?)modify it under the terms "

# Where a notice ends: after a sentence, or after the line of a tag. Single letters ("v. 2") end none.
NOTICE_END = r"(?i)(spdx-license-identifier[^\n]*)|(?<=[\p{L}\p{N})]{2})[.!?](?=\s|$)"

# What leads to the name of a licence in a notice.
NOTICE = (
    r"(?<! not)(?<! not be) (?:(?:licensed|released|distributed|redistributed|published|available|provided|offered|modify it|subject)"
    r" (?:under|to)(?: either of)?(?: the| an?)?(?: terms(?: and conditions)? of)?(?: the| an?)?|spdx license identifier) ")

# Different ways to write a name, made equal one after another.
SPELLINGS = [
    (r"licence", "license"),
    (r" gnu(?= )", ""),
    (r" as published by the free software foundation", ""),
    (r"(?: either)? (?:version|v) ?(?=\d)", " "),
    (r"(?: of the license)? or(?: at your option)?(?: any)? later(?: version)?", " or later"),
]


def _gnu(name: str, version: str) -> list[tuple[str, str]]:
    short, words = name.lower(), {"GPL": "", "LGPL": "(?:lesser|library) ", "AGPL": "affero "}[name]
    major, minor = version.split(".")
    number = f"{major}(?: 0)?+" if minor == "0" else f"{major} {minor}"
    pattern = rf"(?:{words}general public license|{short})(?: license)? ?v?{number}(?! \d)"
    return [(f"{name}-{version}-or-later", pattern + " or later"), (f"{name}-{version}-only", pattern + "(?! or later)")]


def _creative_commons(version: str) -> list[tuple[str, str]]:
    more = {"NC": " (?:nc|non ?commercial)", "SA": " (?:sa|share ?alike)", "ND": " (?:nd|no ?deriv(?:ative)?s(?: works)?)"}
    kinds = [["NC", "SA"], ["NC", "ND"], ["NC"], ["SA"], ["ND"], []]
    return [("-".join(["CC-BY", *kind, version]),
             "(?:cc|creative commons) (?:by|attribution)" + "".join(more[k] for k in kind) + "(?: license)? " + version.replace(".", " "))
            for kind in kinds]


# Licences by SPDX identifier, and the names that notices use for them.
NAMES = [
    ("BSD-3-Clause", r"bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd"),
    ("BSD-2-Clause", r"bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd"),
    ("MIT", r"mit|expat"),
    ("Apache-2.0", r"apache(?: software)?(?: license)? 2(?: 0)?"),
    ("ISC", r"isc"),
    *_gnu("GPL", "3.0"), *_gnu("GPL", "2.0"), *_gnu("LGPL", "3.0"), *_gnu("LGPL", "2.1"), *_gnu("LGPL", "2.0"), *_gnu("AGPL", "3.0"),
    ("MPL-2.0", r"(?:mozilla public license|mpl) 2(?: 0)?"),
    ("MPL-1.1", r"(?:mozilla public license|mpl) 1 1"),
    ("EPL-2.0", r"(?:eclipse public license|epl) 2(?: 0)?"),
    ("EPL-1.0", r"(?:eclipse public license|epl) 1(?: 0)?"),
    ("BSL-1.0", r"boost software license|bsl 1 0"),
    ("Zlib", r"zlib"),
    ("Unlicense", r"unlicense"),
    *[x for version in ("4.0", "3.0", "2.5", "2.0") for x in _creative_commons(version)],
    ("CC0-1.0", r"(?:creative commons )?cc0|creative commons zero"),
]

# Every known sentence and notice has one of these.
ANCHORS = r"(?i)licen[sc]e|creative commons|copyright|permission|permitted|redistribut|rights reserved|public domain|(?:released|distributed|published|available|provided|offered|subject)\s+(?:under|to)\s"


def normalised(sentence: str) -> str:
    """Lower case, with one blank between runs of letters and digits."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def _quoted(words: Column) -> Column:
    """The licences whose rules the known sentences in ``words`` meet, as |a|b|, among other identifiers."""
    for name, sentence in sorted(SENTENCES.items(), key=lambda x: -len(x[1])):
        words = F.replace(words, F.lit(f" {normalised(sentence)} "), F.lit(f" |{name}| "))
    found = F.concat(F.lit("|"), F.array_join(F.regexp_extract_all(words, F.lit(r"\|([^|]+)\|"), F.lit(1)), "|"), F.lit("|"))
    for licence, names in RULES:
        found = F.replace(found, F.lit("|" + "|".join(names) + "|"), F.lit(f"|{licence}|"))
    return found


def _notices(words: Column) -> Column:
    """What follows each notice in ``words`` up to the end of the sentence, with = before it."""
    marked = F.regexp_replace(F.regexp_replace(words, TEMPLATE, "$1"), NOTICE, " = ")
    after = F.array_join(F.regexp_extract_all(marked, F.lit(r"= [^=\x1e]+"), F.lit(0)), "")
    for spelling, plain in SPELLINGS:
        after = F.regexp_replace(after, spelling, plain)
    return after


def find_licenses(documents: DataFrame) -> DataFrame:
    """The licences named or quoted in each row of ``documents`` (doc_id, text).

    One row for each row: doc_id and licenses, an array without repeats, empty if there are none
    or the text is null. Sentences may be wrapped over lines, stand in comments, or follow other
    text without a full stop. A notice may name any number of licences in its sentence, joined by "or"
    or "and". The full text of a GNU licence counts as that version only. ``all-rights-reserved`` is
    given only where nothing else is found. Other columns are ignored. An empty table gives an empty result.
    """
    hopeful = F.when(F.col("text").rlike(ANCHORS), F.col("text"))
    ended = F.regexp_replace(F.regexp_replace(hopeful, r"(?<=\d)\+", " or later "), NOTICE_END, "$1 \x1e ")
    plain = F.regexp_replace(F.lower(ended), r"[^\p{L}\p{N}\x1e]+", " ")
    df = documents.select("doc_id", F.concat(F.lit(" "), plain, F.lit(" ")).alias("words"))
    df = df.select("doc_id", _quoted(F.replace("words", F.lit(" \x1e"), F.lit(""))).alias("quoted"), _notices(F.col("words")).alias("notices"))
    names, found = dict(NAMES), []
    for licence in dict.fromkeys([*names, *dict(RULES)]):
        here = F.contains("quoted", F.lit(f"|{licence}|"))
        if licence in names:
            here |= F.col("notices").rlike(rf"= (?:[^=]* (?:or|and) (?:the )?)?(?:{names[licence]}) ")
        found.append(F.when(here, licence))
    df = df.select("doc_id", F.array_compact(F.array(*found)).alias("licenses"))
    return df.select("doc_id", F.when(F.size("licenses") > 1, F.array_remove("licenses", "all-rights-reserved")).otherwise(F.col("licenses")).alias("licenses"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences found in every document."""
    return find_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
