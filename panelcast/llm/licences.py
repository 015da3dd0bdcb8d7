"""Licence scan by sentence rules.

The sentences that licence notices consist of are looked up in a text by their words in
lower case. A known sentence begins and ends where a line or a part of a sentence does.
It may run over line breaks with the comment marks after them, and over colons and
semicolons, but not over a blank line or a full stop. What remains of a document is the
sequence of the identifiers found, in reading order. Ordered
rules name a licence for each known sequence; a rule takes its identifiers out of
the sequence, so a short notice inside a longer one is not reported again. Rights
reserved in a sentence of their own make a text proprietary if it names no licence.

The scan is a projection: no row leaves its partition. Missing and empty texts have
no licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import corpus_table

#: Identifiers of the sentences in common licence notices, normalised to lower-case words.
SENTENCES = {
    "released under the mit license": "mit-released",
    "licensed under the mit license": "mit-released",
    "this project is licensed under the mit license": "mit-released",
    "the mit license": "mit-title",
    "mit license": "mit-title",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation the"
    " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
    " persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of"
    " the software": "mit-notice",
    "licensed under the apache license version 2 0": "apache2-licensed",
    "licensed under the apache license version 2 0 the license": "apache2-licensed",
    "you may not use this file except in compliance with the license": "apache2-compliance",
    "you may obtain a copy of the license at": "apache2-copy",
    "this work is licensed under the gnu general public license version 3": "gpl3-licensed",
    "licensed under the gnu general public license version 3": "gpl3-licensed",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public"
    " license as published by the free software foundation either version 3 of the license or at your option any later"
    " version": "gpl3-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public"
    " license as published by the free software foundation either version 2 of the license or at your option any later"
    " version": "gpl2-later",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following"
    " disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following"
    " disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission": "bsd-names",
    "licensed under cc by nc 4 0": "cc-by-nc4-licensed",
    "licensed under cc by 4 0": "cc-by4-licensed",
    "licensed under cc by sa 4 0": "cc-by-sa4-licensed",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by4-licensed",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa4-licensed",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc4-licensed",
    "all rights reserved": "all-rights-reserved",
    "proprietary and confidential": "proprietary",
    "unauthorized copying of this file via any medium is strictly prohibited": "proprietary",
    "unauthorized copying of this file via any medium is strictly prohibited proprietary and confidential": "proprietary",
    "gnu general public license version 3 29 june 2007": "gpl3-text",
    "gnu general public license version 2 june 1991": "gpl2-text",
    "gnu lesser general public license version 3 29 june 2007": "lgpl3-text",
    "gnu lesser general public license version 2 1 february 1999": "lgpl21-text",
    "gnu affero general public license version 3 19 november 2007": "agpl3-text",
    "apache license version 2 0 january 2004": "apache2-text",
    "mozilla public license version 2 0": "mpl2-text",
    "this source code form is subject to the terms of the mozilla public license v": "mpl2-licensed",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
    " provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
}
#: The "or later" headers of the other GNU licences, by kind and version.
SENTENCES |= {
    f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu {kind} general public"
    f" license as published by the free software foundation either version {version} of the license or at your option any"
    " later version": name
    for work in ("program", "library")
    for kind, version, name in (("lesser", "2 1", "lgpl21-later"), ("lesser", "3", "lgpl3-later"), ("affero", "3", "agpl3-later"))}
#: Pointers from a read-me file to the licence beside it.
SENTENCES |= {f"{start}licensed under the {name} license see the license file{end}": f"{key}"
              for start in ("", "this project is ") for end in ("", " for details", " for more information")
              for name, key in (("mit", "mit-released"), ("apache 2 0", "apache2-licensed"))}
#: Licences that source files name by an SPDX line.
SPDX = ["MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only",
        "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later"]
SENTENCES |= {"spdx license identifier " + name.lower().replace("-", " ").replace(".", " "): f"spdx-{name}" for name in SPDX}

#: Licence of each sequence of sentences; longer sequences come first.
RULES = [
    ("BSD-3-Clause", ("all-rights-reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("all-rights-reserved", "bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache2-licensed", "apache2-compliance", "apache2-copy")),
    ("MIT", ("mit-title", "mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache2-licensed",)),
    ("MIT", ("mit-released",)),
    ("GPL-3.0-only", ("gpl3-licensed",)),
    ("GPL-3.0-or-later", ("gpl3-later",)),
    ("GPL-2.0-or-later", ("gpl2-later",)),
    ("CC-BY-NC-4.0", ("cc-by-nc4-licensed",)),
    ("CC-BY-4.0", ("cc-by4-licensed",)),
    ("CC-BY-SA-4.0", ("cc-by-sa4-licensed",)),
    ("LGPL-2.1-or-later", ("lgpl21-later",)),
    ("LGPL-3.0-or-later", ("lgpl3-later",)),
    ("AGPL-3.0-or-later", ("agpl3-later",)),
    ("GPL-3.0-only", ("gpl3-text",)),
    ("GPL-2.0-only", ("gpl2-text",)),
    ("LGPL-3.0-only", ("lgpl3-text",)),
    ("LGPL-2.1-only", ("lgpl21-text",)),
    ("AGPL-3.0-only", ("agpl3-text",)),
    ("Apache-2.0", ("apache2-text",)),
    ("MPL-2.0", ("mpl2-licensed",)),
    ("MPL-2.0", ("mpl2-text",)),
    ("ISC", ("isc-grant",)),
    *((name, (f"spdx-{name}",)) for name in SPDX),
    ("Proprietary", ("proprietary",)),
]

#: A line that names the owner; the rights it reserves stand above open licences and below any web page.
OWNER = r"(?:copyright|\(c\)|©)[^\n]*?all rights reserved"
#: Where no sentence goes on, marked H: a stop before white space, and a line break before a line without words.
SENTENCE_END = r"[.!?](?=\s)|\n(?=[^a-z0-9\n]*\n)"
#: Where one may end or go on, marked S: a colon or semicolon, and a line start with its comment mark or list letter.
PART_END = r"[:;](?=\s)|(?:^|\n)[^a-z0-9\nH]*+(?:(?:dnl|rem|[a-z0-9]\))\s)?"


def licence_sentences(text: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the known sentences in a text, in reading order."""
    known = F.create_map(*(F.lit(x) for pair in sentences.items() for x in pair))
    marked = F.regexp_replace(F.lower(text), OWNER, "")
    marked = F.regexp_replace(F.regexp_replace(marked, SENTENCE_END, "H"), PART_END, "S")
    longest_first = sorted(sentences, key=len, reverse=True)
    any_known = "|".join("[^a-z0-9H]++".join(s.split()) for s in longest_first)
    found = F.regexp_extract_all(marked, F.lit(rf"[HS][^a-z0-9HS]*+({any_known})(?=[^a-z0-9HS]*+(?:[HS]|\z))"), F.lit(1))
    return F.transform(found, lambda s: known[F.regexp_replace(s, "[^a-z0-9]+", " ")])


def scan_licences(docs: DataFrame, sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, tuple[str, ...]]] | None = None) -> DataFrame:
    """doc_id, ``licences`` (distinct, by name) and ``sentences`` (identifiers as they stand in the text)."""
    sequence = lambda ids: "," + "".join(f"{x},," for x in ids)[:-1]
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(sequence(ids)).alias("ids")) for name, ids in rules or RULES))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(licence_sentences(F.col("text"), sentences or SENTENCES),
                                   F.array().cast("array<string>")).alias("sentences"))
    start = F.struct(F.concat(F.lit(","), F.array_join("sentences", ",,"), F.lit(",")).alias("left"),
                     F.array().cast("array<string>").alias("licences"))
    apply = lambda at, rule: F.when(
        F.contains(at["left"], rule["ids"]),
        F.struct(F.replace(at["left"], rule["ids"], F.lit("|")).alias("left"),
                 F.array_append(at["licences"], rule["name"]).alias("licences"))).otherwise(at)
    licences = F.aggregate(rules, start, apply)["licences"]
    reserved = (F.size(licences) == 0) & F.array_contains("sentences", "all-rights-reserved")
    licences = F.when(reserved, F.array(F.lit("Proprietary"))).otherwise(licences)
    return found.select("doc_id", F.when(F.size("sentences") > 0, F.array_sort(F.array_distinct(licences)))
                        .otherwise(F.array().cast("array<string>")).alias("licences"), "sentences")


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document of the corpus."""
    return scan_licences(corpus_table(spark, data_dir, "documents"))
