"""Licence scans by sentence rules.

Texts are normalised and searched for sentences known from licence texts and notices. A known sentence
counts where it begins and ends with a sentence or a line, however it is wrapped or commented out. What a
document says about its licence is then the sequence of its known sentences, which is matched
against ordered rules: a rule names a licence and the sentences that state it, in their order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for one to twenty words in a wording, such as the name of a copyright holder.
ANY = "<any>"
_GNU = "you can redistribute it and/or modify it under the terms of the GNU"
_FSF = "as published by the Free Software Foundation"
_LATER = "or (at your option) any later version."
_ENDORSE = "may be used to endorse or promote products derived from this software without specific prior written permission."
# Identifier and wording of the sentences that public licences and their notices consist of.
SENTENCES = {
    "all-rights": "All rights reserved.",
    "mit-release": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-short-title": "MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "apache-asf": "The ASF licenses this file to you under the Apache License, Version 2.0 (the \"License\");",
    "gpl3-later": f"{_GNU} General Public License {_FSF}, either version 3 of the License, {_LATER}",
    "gpl3-only": f"{_GNU} General Public License {_FSF}, version 3 of the License.",
    "gpl3-version-only": f"{_GNU} General Public License {_FSF}, version 3.",
    "gpl2-later": f"{_GNU} General Public License {_FSF}; either version 2 of the License, {_LATER}",
    "gpl2-only": f"{_GNU} General Public License {_FSF}; version 2 of the License.",
    "gpl2-version-only": f"{_GNU} General Public License version 2 {_FSF}.",
    "lgpl3-later": f"{_GNU} Lesser General Public License {_FSF}, either version 3 of the License, {_LATER}",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl21-later": f"{_GNU} Lesser General Public License {_FSF}; either version 2.1 of the License, {_LATER}",
    "lgpl21-only": f"{_GNU} Lesser General Public License {_FSF}; version 2.1 of the License.",
    "lgpl2-later": f"{_GNU} Library General Public License {_FSF}; either version 2 of the License, {_LATER}",
    "agpl3-later": f"{_GNU} Affero General Public License {_FSF}, either version 3 of the License, {_LATER}",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-names": f"Neither the name of {ANY} nor the names of its contributors {_ENDORSE}",
    "bsd-author": f"The name of {ANY} may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-old-grant": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl11-notice": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "boost": "Distributed under the Boost Software License, Version 1.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
}
# Licence texts; "All rights reserved." before one belongs to its copyright line.
_TEXTS = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-old-grant"]),
]
# Licence and the sentences that state it in this order; a rule further up takes its sentences first.
RULES = [
    *[(licence, ["all-rights", *parts]) for licence, parts in _TEXTS],
    *_TEXTS,
    ("GPL-3.0-or-later", ["gpl3-later", "gpl-warranty"]),
    ("Apache-2.0", ["apache-notice", "apache-compliance"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("GPL-3.0-only", ["gpl3-only"]),
    ("GPL-3.0-only", ["gpl3-version-only"]),
    ("GPL-3.0-only", ["gpl3-work"]),
    ("GPL-2.0-or-later", ["gpl2-later"]),
    ("GPL-2.0-only", ["gpl2-only"]),
    ("GPL-2.0-only", ["gpl2-version-only"]),
    ("LGPL-3.0-or-later", ["lgpl3-later"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("LGPL-2.1-or-later", ["lgpl21-later"]),
    ("LGPL-2.1-only", ["lgpl21-only"]),
    ("LGPL-2.0-or-later", ["lgpl2-later"]),
    ("AGPL-3.0-or-later", ["agpl3-later"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-1.1", ["mpl11-notice", "apache-compliance", "all-rights"]),
    ("MPL-1.1", ["mpl11-notice"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["boost"]),
    ("Apache-2.0", ["apache-short"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-asf"]),
    ("MIT", ["mit-release"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-title"]),
    ("MIT", ["mit-short-title"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("proprietary", ["all-rights"]),
]
# A full stop or the like before white space, and the bracket of a list mark such as "a)".
SENTENCE_END = r"[.;:!?][\"')\]]*(?=\s)|(?<=\b\w)\)(?=\s)|\r"
# Comment marks that are words; all others are punctuation.
COMMENT_WORDS = "rem|dnl|c"


def normalised(text: Column) -> Column:
    """Lower case; what lies between two words reads as one line feed if a sentence or a line ends there,
    else as one space. Comment marks go."""
    ends = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), SENTENCE_END, "\n")
    words = F.regexp_replace(ends, r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(words, rf" ?\n[ \n]*+(?:(?:{COMMENT_WORDS})[ \n]++)*+", "\n")


def _wording_parts(wording: str) -> list[str]:
    """The normalised words before and after each ``ANY``."""
    return [re.sub(r"[\W_]+", " ", part.lower()).strip() for part in wording.split(ANY)]


def _known_sentences(text: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the known sentences in a normalised text, in text order."""
    known = sorted(((_wording_parts(wording), name) for name, wording in sentences.items()),
                   key=lambda k: (-len(" ".join(k[0])), k[1]))
    between = r"[ \n](?:[^ \n]+[ \n]){1,20}?"
    either = "|".join(between.join(part.replace(" ", r"[ \n]") for part in parts) for parts, _ in known)
    table = F.array(*[F.struct(F.lit(parts[0]).alias("first"), F.lit(parts[-1]).alias("last"), F.lit(name).alias("name"))
                      for parts, name in known])
    found = F.regexp_extract_all(text, F.lit(rf"(?<=\n)(?:{either})(?=\n)"), F.lit(0))

    def name(hit: Column) -> Column:
        words = F.translate(hit, "\n", " ")
        return F.get(F.filter(table, lambda k: words.startswith(k["first"]) & words.endswith(k["last"])), F.lit(0))["name"]

    return F.transform(found, name)


def _match(sequence: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Licences found in a sequence such as ``|a||b|``, each rule taking its sentences out of it."""
    table = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit("".join(f"|{s}|" for s in parts)).alias("parts"))
                      for name, parts in rules])
    start = F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("found"))

    def step(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["parts"])
        return F.struct(F.when(hit, F.replace(state["rest"], rule["parts"], F.lit("-"))).otherwise(state["rest"]).alias("rest"),
                        F.when(hit, F.array_union(state["found"], F.array(rule["licence"]))).otherwise(state["found"]).alias("found"))

    return F.aggregate(table, start, step, lambda state: state["found"])


def scan_licences(docs: DataFrame, sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """``(doc_id, licences, sentences)`` for every document that says something known about its licence.

    ``sentences`` lists the identifiers in text order, ``licences`` the licences whose rules fit, in
    rule order; it is empty if the known sentences state none. Null and empty texts and texts without a
    known sentence give no row. Rows that repeat a ``doc_id`` give one row: their sentences follow
    each other. Other columns are ignored.
    """
    sentences = SENTENCES if sentences is None else sentences
    rules = RULES if rules is None else rules
    hits = docs.select("doc_id", _known_sentences(normalised(F.col("text")), sentences).alias("sentences"))
    found = (hits.where(F.size("sentences") > 0).groupBy("doc_id")
             .agg(F.flatten(F.array_sort(F.collect_list("sentences"))).alias("sentences")))
    sequence = F.array_join(F.transform("sentences", lambda s: F.concat(F.lit("|"), s, F.lit("|"))), "")
    return found.select("doc_id", _match(sequence, rules).alias("licences"), "sentences")
