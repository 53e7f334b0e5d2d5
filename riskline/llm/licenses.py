"""Recognising licences by their sentences.

Known licence sentences have identifiers.  A text is cut into sentences, each is
looked up in its normalised form, and the identifiers in their order are held
against rules: a licence is found where a rule's sentences follow each other.
"""
from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GRANTED = "(?:licensed|released|distributed|available|published|provided|offered|shared|covered)"
_OWN = ("(?:this|the|all|our|its|it|of|in|on|and|source|code|software|project|program|library|package|module|tool|app|application|plugin|script|files?|"
        "repository|work|documents?|documentation|contents?|texts?|articles?|pages?|site|website|book|images?|data|dataset|model|material)")
#: (pattern, replacement) in their order, for lower-case sentences: only words stay, without comment marks and
#: quotes; what differs between copies of a licence becomes equal, and each notice becomes "under" and a name.
NORMAL = (
    (r"\]\([^)\s]*\)", " "), (r"(?<=\d)\+", " or later "), (r"[\x00-/:-`{-\xbf\u2000-\u206f]+", " "), (r"^ | $", ""), (r"\blicence", "license"),
    (r"^(?:\d|[a-e]) (?=redistributions|neither|all advertising)", ""),
    (r"^neither the .{1,300}? may be used to", "neither may be used to"),
    (r"^this software is provided .{0,300}?as is and any", "this software is provided as is and any"),
    (r"^the software is provided as is and .{1,100}? disclaims all", "the software is provided as is and the author disclaims all"),
    (r"^.{1,80}? is free software you can", "this program is free software you can"),
    (r"^.{1,80}? is distributed in the hope", "this program is distributed in the hope"),
    (r"^(?:unless|except) (?:where |as )?(?:otherwise )?(?:noted|stated|indicated|specified) (?:otherwise )?", ""),
    (rf"^(?:(?:{_OWN} )++(?:is|are) )?(?:hereby |also |freely )?{_GRANTED} under ", "under "),
    (r"^(?:spdx license identifier|license) (?=.)", "under "),
    (r"^under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?", "under "),
    (r" (?:please see|see|refer to|(?:that can be )?found in|https?) .*$", ""),
    (r" (?:gnu|license|version|international)(?= |$)", ""), (r"(?:(?<= )|(?<=gpl))v ?(?=\d)", " "), (r" +", " "), (r"(?<= \d) 0(?= |$)", ""),
    (r" or (?:at your option )?any later$", " or later"),
)
#: (licence, its identifier, its names in notices).
NAMES = (
    ("MIT", "mit", ("mit", "expat")),
    ("Apache-2.0", "apache", ("apache 2.0", "apache software license 2.0")),
    ("BSD-3-Clause", "bsd-3", ("bsd 3-clause", "3-clause bsd", "new bsd", "modified bsd", "bsd 3-clause new or revised")),
    ("BSD-2-Clause", "bsd-2", ("bsd 2-clause", "2-clause bsd", "simplified bsd", "bsd 2-clause simplified")),
    ("BSD", "bsd", ("bsd", "bsd-style")),
    ("ISC", "isc", ("isc",)),
    ("MPL-2.0", "mpl-2", ("mpl 2.0", "mozilla public license 2.0")),
    ("GPL-2.0", "gpl-2", ("gpl 2", "general public license 2", "gpl 2 only")),
    ("GPL-2.0-or-later", "gpl-2-later", ("gpl 2 or later", "general public license 2 or later")),
    ("GPL-3.0", "gpl-3", ("gpl 3", "general public license 3", "gpl 3 only")),
    ("GPL-3.0-or-later", "gpl-3-later", ("gpl 3 or later", "general public license 3 or later")),
    ("LGPL-2.1", "lgpl-2.1", ("lgpl 2.1", "lesser general public license 2.1", "lgpl 2.1 only")),
    ("LGPL-2.1-or-later", "lgpl-2.1-later", ("lgpl 2.1 or later", "lesser general public license 2.1 or later")),
    ("LGPL-3.0", "lgpl-3", ("lgpl 3", "lesser general public license 3", "lgpl 3 only")),
    ("LGPL-3.0-or-later", "lgpl-3-later", ("lgpl 3 or later", "lesser general public license 3 or later")),
    ("AGPL-3.0", "agpl-3", ("agpl 3", "affero general public license 3", "agpl 3 only")),
    ("AGPL-3.0-or-later", "agpl-3-later", ("agpl 3 or later", "affero general public license 3 or later")),
    ("CC0-1.0", "cc0", ("cc0", "cc0 1.0", "cc0 1.0 universal", "creative commons zero 1.0 universal")),
    ("Unlicense", "unlicense", ("unlicense",)),
    ("CC-BY-4.0", "cc-by", ("cc by 4.0", "creative commons attribution 4.0")),
    ("CC-BY-SA-4.0", "cc-by-sa", ("cc by-sa 4.0", "creative commons attribution-sharealike 4.0")),
    ("CC-BY-NC-4.0", "cc-by-nc", ("cc by-nc 4.0", "creative commons attribution-noncommercial 4.0")),
)
_FREE = "this program is free software: you can redistribute it and/or modify it under the terms of the"
_PUBLISHED = "as published by the free software foundation"
_GPL = tuple((f"{short}-{n}", f"{_FREE} gnu {kind}general public license", n) for short, kind, numbers in (("gpl", "", "2 3"), ("lgpl", "lesser ", "2.1 3"), ("agpl", "affero ", "3")) for n in numbers.split())
#: Identifiers of known sentences.
SENTENCES = {
    **{f"licensed under {name}": f"{i}-note" for _, i, names in NAMES for name in names},
    "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"software\"), to deal in the software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and to permit persons to whom the software is furnished to do so, subject to the following conditions:": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-keep",
    "the above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the software": "mit-keep",
    "the software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement": "mit-warranty",
    **{f"licensed under the apache license, version 2.0 (the \"license\"); you may not use this {what} except in compliance with the license": "apache-terms" for what in ("file", "work", "project", "software")},
    "you may obtain a copy of the license at": "apache-copy",
    "http://www.apache.org/licenses/license-2.0": "apache-address",
    "https://www.apache.org/licenses/license-2.0": "apache-address",
    "\"license\" shall mean the terms and conditions for use, reproduction, and distribution as defined by sections 1 through 9 of this document": "apache-definition",
    "redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:": "bsd-grant",
    "redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement:": "bsd-advertising",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "this software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed": "bsd-warranty",
    **{f"permission to use, copy, modify, {join} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies": "isc-grant" for join in ("and", "and/or")},
    "the software is provided \"as is\" and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness": "isc-warranty",
    "this source code form is subject to the terms of the mozilla public license, v. 2.0": "mpl-2-note",
    "\"contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns covered software": "mpl-2-definition",
    **{f"{start} {_PUBLISHED}, either version {n} of the license, or (at your option) any later version": f"{i}-later" for i, start, n in _GPL},
    **{f"{start} {text}": f"{i}-only" for i, start, n in _GPL for text in (f"version {n} {_PUBLISHED}", f"{_PUBLISHED}, version {n}", f"{_PUBLISHED}, version {n} of the license")},
    "this program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose": "gpl-warranty",
    "<one line to give the program's name and a brief idea of what it does.>": "gpl-template",
    "<one line to give the library's name and a brief idea of what it does.>": "gpl-template",
    "this license applies to any program or other work which contains a notice placed by the copyright holder saying it may be distributed under the terms of this general public license": "gpl-2-scope",
    "the gnu general public license is a free, copyleft license for software and other kinds of works": "gpl-3-scope",
    "this license agreement applies to any software library or other program which contains a notice placed by the copyright holder or other authorized party saying it may be distributed under the terms of this lesser general public license (also called \"this license\")": "lgpl-2.1-scope",
    "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license, supplemented by the additional permissions listed below": "lgpl-3-scope",
    "the gnu affero general public license is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software": "agpl-3-scope",
    "the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights (defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of authorship and/or a database (each, a \"work\")": "cc0-purpose",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
}
#: (licence, kind of evidence, its sentences in order).
RULES = (
    ("MIT", "text", ("mit-grant", "mit-keep", "mit-warranty")),
    ("Apache-2.0", "text", ("apache-terms", "apache-copy", "apache-address")), ("Apache-2.0", "text", ("apache-definition",)),
    ("BSD-2-Clause", "text", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty")),
    ("BSD-3-Clause", "text", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-warranty")),
    ("BSD-4-Clause", "text", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names", "bsd-warranty")),
    ("ISC", "text", ("isc-grant", "isc-warranty")), ("MPL-2.0", "text", ("mpl-2-definition",)), ("CC0-1.0", "text", ("cc0-purpose",)), ("Unlicense", "text", ("unlicense-grant",)),
    *((name, "text", (f"{i}-scope",)) for name, i, _ in NAMES if "GPL" in name and "later" not in name),
    *((name, "text", (f"{i}-only", "gpl-warranty")) for name, i, _ in NAMES if "GPL" in name and "later" not in name),
    *((name, "text", (i, "gpl-warranty")) for name, i, _ in NAMES if "GPL" in name and "later" in name),
    *((name, "notice", (f"{i}-note",)) for name, i, _ in NAMES),
)
#: Every known sentence has one of these words; texts without them need no look-up.
WORDS = rf"(?i)licen[cs]e|permission|warrant|redistribut|advertising|jurisdictions|unencumbered|covered\s+software|one line to give|{_GRANTED}\W+under\W"
#: Sentences end with a mark before white space (but not in "v. 2.0"), at lines without letters and digits, and before a list or an address.
_END = r"(?i)(?<=[.!?]|conditions:|are met:|acknowledgement:|license at)(?<!\Wv\.)\s+|\n[^\p{L}\p{N}\n]*\n"
#: Copyright lines stand alone, even without blank lines around them.
_COPYRIGHT = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright\s*)?(?:\(c\)|©|copyright\s+(?=[\d<\[]))[^\n]*$"


def normal_form(sentence: str) -> str:
    """What is left of a known sentence for look-up; texts' sentences are treated alike."""
    sentence = sentence.lower()
    for pattern, new in NORMAL:
        sentence = re.sub(pattern, new, sentence)
    return sentence


def sentence_ids(text: F.Column, sentences: dict[str, str]) -> F.Column:
    """Identifiers of the known sentences of a text, in their order.

    Sentences end with ``.``, ``!`` or ``?`` before white space, at lines without
    letters and digits, and where a list or an address follows.  In a sentence that
    isn't known, lines that are known sentences count.
    """
    pairs = {normal_form(s): i for s, i in sentences.items()}
    known = F.create_map(*(F.lit(x) for s, i in pairs.items() if s for x in (s, i)))

    def look_up(s: F.Column) -> F.Column:
        s = F.lower(s)
        for pattern, new in NORMAL:
            s = F.regexp_replace(s, pattern, new)
        return known[s]

    whole = F.transform(F.split(F.regexp_replace(text, _COPYRIGHT, "\n$0\n"), _END), lambda s: F.struct(s.alias("s"), look_up(s).alias("id")))
    found = F.flatten(F.transform(whole, lambda x: F.when(x.id.isNotNull() | ~x.s.contains("\n"), F.array(x.id)).otherwise(F.transform(F.split(x.s, "\n"), look_up))))
    return F.array_compact(found)


def find_licenses(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: tuple[tuple[str, str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """``(doc_id, sentences, licenses)``, a row for each row of ``docs``.

    ``sentences`` has the identifiers found, in order, and ``licenses`` an entry
    ``{license, evidence}`` for each rule that fits.  Both are empty for a null or
    empty text.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    nothing = F.array().cast("array<string>")
    found = docs.select("doc_id", F.when(text.rlike(WORDS), sentence_ids(text, sentences)).otherwise(nothing).alias("sentences"))
    # The notice that the GNU licences offer for copying says nothing about the text it is in.
    line = F.regexp_replace(F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" ")), r" gpl-template \S+", " gpl-template")
    fits = [F.when(line.contains(f" {' '.join(ids)} "), F.struct(F.lit(name).alias("license"), F.lit(kind).alias("evidence"))) for name, kind, ids in rules]
    return found.select("doc_id", "sentences", F.array_distinct(F.array_compact(F.array(*fits))).alias("licenses"))
