"""Licence notices in documents, by the Dice coefficient over word bigrams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiffle.llm.frames import broadcast_if_small, documents

MIN_DICE = 0.8

#: Notices by which licences are granted: their published wording, and the one-line forms in common use.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "Licensed under the GNU General Public License v3.0."),
    (
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
    ),
    (
        "LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any "
        "later version.",
    ),
    (
        "AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    (
        "EPL",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which "
        "is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    ("CC BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC BY", "Licensed under CC BY 4.0."),
    ("CC BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Between paragraphs: the end of a block comment, or a line that is blank but for comment marks.
_PARAGRAPH_END = r"\*/|\n[\x20\t\r*#/;%!|-]*(?=\n)"
_SENTENCE_END = r"(?<=[.!?:])[\x09-\x0D\x20]+"


def _words(text: F.Column) -> F.Column:
    """Words in lower case without punctuation; all numbers are alike."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), "[0-9]+", "0"), _GAP), lambda x: x != "")


def _neighbours(words: F.Column, pair) -> F.Column:
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.when(b.isNotNull(), pair(a, b)))
    return F.array_distinct(F.filter(pairs, lambda x: x.isNotNull()))


def _bigrams(text: F.Column) -> F.Column:
    """Hashes of the distinct pairs of neighbouring words."""
    return _neighbours(_words(text), lambda a, b: F.xxhash64(a, b))


def _telling_pairs(notices: DataFrame, ratio: float) -> str:
    """A pattern for lower-case text that every part close to a notice matches.

    Such a part has at least ``ratio`` of the notice's word pairs, so it has one
    of any choice of pairs that leaves fewer.  The longest pairs are chosen, as
    they are rare elsewhere.
    """
    pairs = _neighbours(_words(F.col("notice")), lambda a, b: F.concat(a, F.lit(" "), b))
    ranked = F.transform(pairs, lambda x: F.struct((-F.length(x)).alias("order"), x.alias("pair")))
    chosen = F.slice(F.sort_array(ranked), F.lit(1), F.size(pairs) - F.ceil(F.size(pairs) * F.lit(ratio)).cast("int") + 1)
    words = notices.where(F.size(pairs) > 0).select(F.explode(chosen).alias("x")).select("x.pair").distinct()
    pattern = F.replace(F.replace("pair", F.lit("0"), F.lit("[0-9]+")), F.lit(" "), F.lit(_GAP))
    found = words.agg(F.array_join(F.sort_array(F.collect_list(pattern)), "|")).first()[0]
    return rf"(?<![^\x00-\x2F\x3A-\x60\x7B-\x7F])(?:{found})" if found else r"\z\A."


def _parts(text: F.Column) -> F.Column:
    """Lines, paragraphs, sentences and pairs of neighbouring sentences, each distinct one once."""
    paragraphs = F.split(text, _PARAGRAPH_END)
    sentences = F.transform(paragraphs, lambda x: F.split(x, _SENTENCE_END))
    twos = F.transform(
        sentences, lambda x: F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    )
    return F.concat(F.split(text, "\n"), paragraphs, F.flatten(sentences), F.flatten(twos))


def find_licences(
    docs: DataFrame, notices: DataFrame, min_dice: float = MIN_DICE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, licence, dice, notices`` for each licence that a row of ``docs`` grants.

    Lines, paragraphs, sentences and pairs of neighbouring sentences are compared
    with ``notices`` (``licence, notice``), so a notice may stand in a comment
    or amid other sentences.  A part is close when twice the shared word bigrams
    are at least ``min_dice`` of both sides' together; it grants the licence of
    the notice it is closest to, or several in a tie.  Only notices whose size
    can reach that are considered, and only texts that hold one of the bigrams
    that a close part can't do without.  ``dice`` is the best match and
    ``notices`` the number of notices of that licence that match.  Texts without
    a notice, null and empty ones give no row; rows that repeat an id with the
    same text count as one; a notice of a single word never matches; other
    columns are ignored.
    """
    known = notices.select("licence", F.xxhash64("licence", "notice").alias("number"), _bigrams(F.col("notice")).alias("pairs"))
    ratio = min_dice / (2 - min_dice) - 1e-9  # a little less, so that rounding excludes nothing
    sized = known.withColumn("known_size", F.size("pairs")).where("known_size > 0")
    least, most = sized.agg(F.min("known_size"), F.max("known_size")).first()
    templates = sized.select("licence", "number", "known_size", F.explode("pairs").alias("pair")).distinct()
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where(F.lower("text").rlike(_telling_pairs(notices, ratio))).withColumn("key", F.xxhash64("doc_id", "text"))
    # outer forms of explode, as for the others Spark adds filters that work out their arrays once more
    parts = texts.select("key", "doc_id", F.explode_outer(_parts(F.col("text"))).alias("part"))
    # a bigram has three characters or more, so shorter parts are no candidates and need not be split into words
    parts = parts.where(F.length("part") >= 3 * ratio * (least or 0))
    paired = parts.select("key", "doc_id", _bigrams(F.col("part")).alias("pairs")).withColumn("part", F.xxhash64(F.sort_array("pairs")))
    within = paired.withColumn("size", F.size("pairs")).where(F.col("size").between(ratio * (least or 0), (most or 0) / ratio))
    shared = within.select("key", "doc_id", "part", "size", F.explode_outer("pairs").alias("pair")).join(broadcast_if_small(templates), "pair")
    near = shared.where(F.col("size").between(ratio * F.col("known_size"), F.col("known_size") / ratio))
    matched = (
        near.groupBy("key", "doc_id", "part", "licence", "number")
        .agg((2 * F.count_distinct("pair") / F.first(F.col("size") + F.col("known_size"))).alias("dice"))
        .where(F.col("dice") >= min_dice)
    )
    closest = matched.groupBy("key", "doc_id", "part").agg(
        F.max("dice").alias("dice"), F.collect_list(F.struct("dice", "licence", "number")).alias("near")
    )
    granted = closest.select("key", "doc_id", "dice", F.explode(F.filter("near", lambda x: x["dice"] == F.col("dice"))).alias("x"))
    found = granted.groupBy("key", "doc_id", "x.licence").agg(F.max("dice").alias("dice"), F.count_distinct("x.number").alias("notices"))
    return found.drop("key")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences granted in the stored documents, by the notices in common use."""
    return find_licences(documents(spark, tables_dir), spark.createDataFrame(NOTICES, "licence string, notice string"))
