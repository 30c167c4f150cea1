"""Find known licence statements in documents, with DataFrame expressions only.

Texts and templates are cut into overlapping windows of word shingles.  Each
window has one MinHash value per band, and a document that shares any of them
with a template is compared with it exactly.  Short statements use windows of a
single shingle, so one intact shingle is enough.  Longer ones use windows of
eight, of which a copy holds at least one entire; with three quarters of a
window's shingles alike, some band agrees in more than 99 of 100 cases.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

SHINGLE_WORDS = 5
WINDOW, STEP = 8, 4
#: One XOR mask per band; each orders the shingle hashes in its own way.
BANDS = (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0x14057B7EF767814F, 0x369DEA0F31A53F85)
CONTAINMENT = 0.8

#: Statements and notices by SPDX identifier, as their licences word them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied."),
    "MIT": "Released under the MIT License",
    "MIT notice": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    "ISC": "Released under the ISC License",
    "ISC notice": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "GPL-1.0": "licensed under the GNU General Public License, version 1",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LGPL-2.0": "licensed under the GNU Library General Public License, version 2",
    "LGPL-2.1": "licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "GPL notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation"),
    "LGPL notice": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation"),
    "AGPL notice": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation"),
    "BSD-2-Clause": "licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "licensed under the BSD 3-Clause License",
    "BSD notice": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"),
    "MPL-1.1": "subject to the terms of the Mozilla Public License, v. 1.1",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    "EPL-1.0": "made available under the terms of the Eclipse Public License 1.0",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "Unlicense notice": "This is free and unencumbered software released into the public domain",
    "CC0-1.0": "licensed under CC0 1.0 Universal",
    "CC-BY-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}
#: Creative Commons licences by the elements of their short names.
_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _short, _long in _COMMONS.items():
    for _version, _scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        for _text in (
            f"Licensed under CC {_short} {_version}", f"licensed under a Creative Commons {_long} {_version} {_scope} License",
        ):
            if _text not in TEMPLATES.values():
                _name = f"CC-{_short}-{_version}"
                TEMPLATES[f"{_name} statement" if _name in TEMPLATES else _name] = _text


def _decisive_words(text: str) -> str:
    """The words around a template's last version number that share shingles
    with the whole number.  Without one, those around "GNU General", in which
    GNU licences differ; empty without either."""
    words = re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+", text)
    joined = " ".join(words)
    found = re.search(r"\b\d+(?: \d+)*\b(?!.* \d+\b)", joined) or re.search("GNU General", joined)
    if not found:
        return ""
    first, last = (joined[:place].count(" ") for place in found.span())
    return " ".join(words[max(last - SHINGLE_WORDS + 1, 0) : first + SHINGLE_WORDS])


def _computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read as they are.  Otherwise Spark
    would copy their definitions into each expression that uses them, and
    compute them again for every element of an array."""
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Hashes of all runs of five words; words are letters and digits, A-Z lower-cased."""
    folded = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = _computed(texts, words=F.filter(
        F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")).drop("text")
    places = F.when(F.size("words") >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size("words") - SHINGLE_WORDS + 1))
    return _computed(words, shingles=F.coalesce(
        F.transform(places, lambda place: F.xxhash64(F.slice("words", place, SHINGLE_WORDS))),
        F.expr("cast(array() as array<long>)"))).drop("words")


def _with_band_values(texts: DataFrame, step: int) -> DataFrame:
    """Add the MinHash values of all windows of eight shingles that begin ``step`` apart."""
    last_place = F.size("shingles") - WINDOW + 1
    windows = F.transform(
        F.when(last_place >= 1, F.sequence(F.lit(1), last_place, F.lit(step))),
        lambda place: F.slice("shingles", place, WINDOW))

    def least(mask: int) -> Column:
        return F.transform("windows", lambda window: F.array_min(
            F.transform(window, lambda shingle: shingle.bitwiseXOR(F.lit(mask)))))

    return _computed(_computed(texts, windows=windows), values=F.coalesce(
        F.concat(*map(least, BANDS)), F.expr("cast(array() as array<long>)"))).drop("windows")


def _template_table(spark: SparkSession, templates: Mapping[str, str]) -> DataFrame:
    """license, its shingles, the decisive ones, and the values by
    which documents find it."""
    rows = F.array(*(F.struct(
        F.lit(name).alias("license"), F.lit(text).alias("text"), F.lit(_decisive_words(text)).alias("words_around"),
    ) for name, text in templates.items()))
    texts = spark.range(1).select(F.inline(rows))
    decisive = _with_shingles(texts.select("license", F.col("text").alias("whole"), F.col("words_around").alias("text")))
    known = _with_band_values(_with_shingles(decisive.select(
        "license", F.col("whole").alias("text"), F.col("shingles").alias("decisive"))), 1)
    # A document window lies within every copy of this many shingles.
    long_enough = F.size("shingles") >= WINDOW + STEP - 1
    return known.select("license", "decisive", F.col("shingles").alias("template"), F.when(long_enough, F.col("values")).otherwise(
        F.col("shingles")).alias("values"))


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """doc_id, license and containment, for each document and template of which
    the document holds at least 80% of the shingles.  If the template names a
    version, one of them must hold its number: versions often differ only there.
    Likewise, the notice of the GPL must name no other GNU licence.

    Texts without five words hold no licence, as do null texts; templates
    without five words are never found.  Repeated rows are reported each time.
    Other columns are ignored.
    """
    table = _template_table(docs.sparkSession, templates)
    owners = table.select("license", F.explode("values").alias("value")).groupBy("value").agg(
        F.concat_ws("\n", F.collect_set("license")).alias("licenses")).collect()
    keys = F.split(F.lit(",".join(str(row["value"]) for row in owners) or "0"), ",").cast("array<long>")
    names = F.split(F.lit("\t".join(row["licenses"] for row in owners)), "\t")
    texts = _with_band_values(_with_shingles(docs.select("doc_id", "text")), STEP)
    hits = _computed(texts, hits=F.array_intersect(F.concat("shingles", "values"), keys)).drop("values")
    retrieved = hits.where(F.size("hits") > 0).select("doc_id", "shingles", F.explode(F.array_distinct(F.flatten(
        F.transform("hits", lambda hit: F.split(F.element_at(names, F.array_position(keys, hit).cast("int")), "\n"))
    ))).alias("license"))
    # The templates are a short list that the caller holds in memory.
    found = retrieved.join(F.broadcast(table.select("license", "template", "decisive")), "license").where(
        (F.size("decisive") == 0) | F.arrays_overlap("decisive", "shingles"))
    shared = F.size(F.array_intersect("template", "shingles")) / F.size(F.array_distinct("template"))
    return found.select("doc_id", "license", shared.alias("containment")).where(F.col("containment") >= CONTAINMENT)
