"""Licences that documents state, recognised sentence by sentence.

A text is cut into sentences, and each is normalised to lower-case words and
numbers.  A sentence that ends in one of a known licence gets its identifier,
unless it denies it; all others get none.  A licence is found where its rule's identifiers stand one
after another among the identified sentences.  The longest rules come first, and
a sentence that one rule has used counts for no other, so a full licence text
isn't also reported as the shorter notice that it contains.

``SPDX-License-Identifier`` tags, as source files carry them, count as sentences of
their own, one for each licence of their expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier of each known sentence, and the sentence as the licence has it, from its last inner colon on.
SENTENCES = {
    "mit-short": "Released under the MIT License.",
    "mit-short-2": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "apache-2-short": "Licensed under the Apache License, Version 2.0.",
    "apache-2-short-2": "Licensed under the Apache License 2.0.",
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl-3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2-short": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-3-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3.",
    "gpl-2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "lgpl-3-short": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "lgpl-2.1-short": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "agpl-3-short": "This work is licensed under the GNU Affero General Public License, version 3.",
    "lgpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-2.1-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-2-later": "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "agpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-3-short": "Licensed under the BSD 3-Clause License.",
    "bsd-2-short": "Licensed under the BSD 2-Clause License.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-short": "Licensed under the ISC License.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "bsl-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    # The full stop of "v. 2.0" ends a sentence.
    "mpl-2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mpl-2-short": "Licensed under the Mozilla Public License, version 2.0.",
    "epl-2-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    # Rewrapped, the tag may be broken at its hyphen.
    "epl-2-header-id": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/ SPDX-License-Identifier:",
    "epl-1-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "epl-2-short": "Licensed under the Eclipse Public License, version 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-software": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    "cc0-work": "has waived all copyright and related or neighboring rights to this work.",
    "cc0-short": "Licensed under CC0 1.0.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-nd-4": "Licensed under CC BY-ND 4.0.",
    "cc-by-nc-sa-4": "Licensed under CC BY-NC-SA 4.0.",
    "cc-by-nc-nd-4": "Licensed under CC BY-NC-ND 4.0.",
    "cc-by-4-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-4-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc-by-nd-4-long": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "cc-by-nc-sa-4-long": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "cc-by-nc-nd-4-long": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
}

#: (licence, its sentences in order).  The names are SPDX identifiers.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2-header", "apache-copy"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-short-2"]),
    ("Apache-2.0", ["apache-2-short"]),
    ("Apache-2.0", ["apache-2-short-2"]),
    ("Apache-2.0", ["apache-2-header"]),
    ("GPL-3.0-only", ["gpl-3-short"]),
    ("GPL-2.0-only", ["gpl-2-short"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("GPL-3.0-only", ["gpl-3-only"]),
    ("GPL-2.0-only", ["gpl-2-only"]),
    ("LGPL-3.0-only", ["lgpl-3-short"]),
    ("LGPL-2.1-only", ["lgpl-2.1-short"]),
    ("AGPL-3.0-only", ["agpl-3-short"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-later"]),
    ("LGPL-2.0-or-later", ["lgpl-2-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-later"]),
    ("BSD-3-Clause", ["bsd-3-short"]),
    ("BSD-2-Clause", ["bsd-2-short"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-2"]),
    ("ISC", ["isc-short"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["bsl-grant"]),
    ("MPL-2.0", ["mpl-2-header"]),
    ("MPL-2.0", ["mpl-2-short"]),
    ("EPL-2.0", ["epl-2-header"]),
    ("EPL-2.0", ["epl-2-header-id"]),
    ("EPL-1.0", ["epl-1-header"]),
    ("EPL-2.0", ["epl-2-short"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-software"]),
    ("CC0-1.0", ["cc0-work"]),
    ("CC0-1.0", ["cc0-short"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd-4"]),
    ("CC-BY-4.0", ["cc-by-4-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-long"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-long"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4-long"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4-long"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd-4-long"]),
]

#: Names that tags may use for these licences besides the ones in ``RULES``.
OTHER_NAMES = {
    "GPL-2.0": "GPL-2.0-only", "GPL-2.0+": "GPL-2.0-or-later", "GPL-3.0": "GPL-3.0-only", "GPL-3.0+": "GPL-3.0-or-later",
    "LGPL-2.1": "LGPL-2.1-only", "LGPL-2.1+": "LGPL-2.1-or-later", "LGPL-3.0": "LGPL-3.0-only",
    "LGPL-3.0+": "LGPL-3.0-or-later", "AGPL-3.0": "AGPL-3.0-only",
}
#: Identifier of the tag for each licence, by its lower-case name.
TAGS = {name.lower(): f"tag-{licence}" for name, licence in ({name: name for name, _ in RULES} | OTHER_NAMES).items()}
TAG_RULES = [(tag.removeprefix("tag-"), [tag]) for tag in dict.fromkeys(TAGS.values())]

#: Every known sentence holds one of these, so other texts need not be cut up.
ANCHORS = ["licens", "copyright", "permission", "software", "redistribution"]

#: What stands before the last such statement of a normalised sentence, and the words that deny it there ("isn t licensed under").
#: Apart, they need no repeated group, on which a long sentence would exhaust the stack.
_BEFORE_STATEMENT = "^(.* )?(?:licensed|released) under "
_DENIAL = "(?:^| )(?:no|not|never|nor|neither|none|nothing|cannot|[a-z]+n t) "

#: A sentence ends at its mark or a colon before white space, and at an empty line.
_END = "(?<=[.!?])[\"')]*[ \t\r\n]+|:[ \t\r\n]+|\n[ \t\r]*\n"
#: A tag with its expression, such as "(MIT OR Apache-2.0)", which may start on the next line.
_TAG = r"(?i:SPDX-License-Identifier):[ \t\r]*\n?[ \t]*(\(*[A-Za-z0-9.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9.+-]+\)*)*)"
#: What stands between the licences of an expression; an exception isn't one of them.
_BETWEEN = r"[ \t()]+(?:WITH[ \t]+[A-Za-z0-9.+-]+[ \t()]*)?(?:(?:AND|OR)[ \t()]+)?"
#: Comment signs at the start of a line.
_LINE_START = "\n[ \t]*(?:[#*/;%]+|--)?[ \t]*"


def normalised(sentence: str) -> str:
    """A known sentence in the form that :func:`sentences` returns."""
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def sentences(text: Column) -> Column:
    """The normalised sentences of a text, in order."""
    # A tag stands in a paragraph of its own, so it doesn't join the sentence before it.
    apart = F.regexp_replace(F.concat(F.lit("\n"), text), _TAG, "\n\n")
    lines = F.regexp_replace(apart, _LINE_START, "\n")
    return F.transform(F.split(lines, _END), lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))


def _identifier(sentence: Column) -> Column:
    # What stands before a notice, such as a heading without a full stop, belongs to the same sentence.
    spaced = F.concat(F.lit(" "), sentence)
    found = F.when(F.lit(False), "")
    for name, known in SENTENCES.items():
        found = found.when(F.endswith(spaced, F.lit(" " + normalised(known))), name)
    denied = F.rlike(F.regexp_extract(sentence, _BEFORE_STATEMENT, 1), F.lit(_DENIAL))
    return F.when(found.isNotNull() & ~denied, found)


def tag_ids(text: Column) -> Column:
    """Identifiers of the licences that the tags of a text name, in order."""
    expressions = F.regexp_extract_all(text, F.lit(_TAG), F.lit(1))
    names = F.flatten(F.transform(expressions, lambda e: F.split(F.lower(e), "(?i)" + _BETWEEN)))
    known = F.create_map(*[F.lit(part) for pair in TAGS.items() for part in pair])
    # A full stop after a name ends a sentence.
    return F.array_compact(F.transform(names, lambda name: F.try_element_at(known, F.rtrim(name, F.lit(".")))))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order, then those of its tags.  A null or empty text has none."""
    known = F.concat(F.array_compact(F.transform(sentences(text), _identifier)), tag_ids(text))
    return F.when(F.lower(text).rlike("|".join(ANCHORS)), known).otherwise(F.array().cast("array<string>"))


def licences(ids: Column) -> Column:
    """Licences whose rules the identifiers meet, without repeats, in the order of the rules."""
    # Identifiers between bars; a rule takes its own out and leaves a gap that no other rule can span.
    barred = F.concat(F.lit("|"), F.array_join(ids, "||"), F.lit("|"))
    rules = [F.struct(F.lit(name).alias("name"), F.lit("|" + "||".join(rule) + "|").alias("ids")) for name, rule in RULES + TAG_RULES]
    none = F.array().cast("array<string>")

    def apply(state: Column, rule: Column) -> Column:
        met = F.contains(state["left"], rule["ids"])
        return F.struct(
            F.replace(state["left"], rule["ids"], F.lit(" ")).alias("left"),
            F.when(met, F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"),
        )

    start = F.struct(barred.alias("left"), none.alias("found"))
    found = F.aggregate(F.array(*rules), start, apply, lambda state: F.array_distinct(state["found"]))
    return F.when(F.size(ids) > 0, found).otherwise(none)


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` (the document's own columns), ``sentence_ids`` and ``licences``; one row per document."""
    ids = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
        sentence_ids(docs[f"`{text}`"].cast("string")).alias("sentence_ids"),
    )
    return ids.select("doc", "sentence_ids", licences(F.col("sentence_ids")).alias("licences"))
