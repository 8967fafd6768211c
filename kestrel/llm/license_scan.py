"""Licence notices in documents, in DataFrame operations.

Texts and templates become shingles of five words.  Short overlapping windows
of a text are summed up by MinHash: two orders of the shingles' hashes, each a
band of its own.  A window holds two shingles, so its two minima are both of
them, and a window that shares a shingle with a template always meets it.
What this finds is then verified by counting a template's distinct shingles
within one stretch of text as long as two templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.columns import computed_once

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Public licence notices as they stand in files and on pages.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
                "version 2 of the License, or (at your option) any later version"),
    ("LGPL-2.0", "under the terms of the GNU Library General Public License as published by the Free Software Foundation; "
                 "either version 2 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
                 "either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in notices as ``license`` and ``text``."""
    return spark.createDataFrame(TEMPLATES, "license string, text string")


def _shingles(df: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the array of shingle hashes of ``text``, null for fewer than five words."""
    cleaned = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), "[^a-z0-9]+", " "))
    hashed = lambda words: F.when(F.size(words) >= SHINGLE_WORDS, F.transform(
        F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))))
    return df.select(*keys, computed_once(F.split(cleaned, " "), hashed).alias("shingles"))


def _bands(df: DataFrame, step: int, *keys: str) -> DataFrame:
    """Both minima of the windows of two shingles that begin at every ``step``-th one, with their place."""
    def windows(shingles: Column) -> Column:
        def window(i: Column) -> Column:
            first, second = F.get(shingles, i), F.coalesce(F.get(shingles, i + 1), F.get(shingles, i))
            return F.struct(i.alias("place"), F.least(first, second).alias("low"), F.greatest(first, second).alias("high"))

        return F.transform(F.sequence(F.lit(0), F.size(shingles) - 1, F.lit(step)), window)

    opened = df.where("shingles is not null").select(*keys, F.explode(computed_once(F.col("shingles"), windows)).alias("window"))
    return opened.select(*keys, "window.place", F.explode(F.array("window.low", "window.high")).alias("band"))


def find_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Documents that hold at least 80% of a template's shingles in one stretch.

    Returns ``doc_id``, ``license``, ``place`` (the stretch's first matching
    shingle, give or take one) and ``containment``, one row per document and
    licence: the best of its templates.  Of notices that begin or end at one place only the closest counts.  Letters other than a-z and all marks
    part words.  Null and short texts hold nothing, templates under five words match
    nothing, and repeated rows count once; different texts under one id, or without one, are documents of their own.  ``templates`` is a list of
    notices that every task reads whole; its size doesn't follow the corpus.
    """
    known = _shingles(templates.distinct(), "license", "text").withColumn("template", F.xxhash64("license", "text"))
    known = known.withColumn("size", F.size(F.array_distinct("shingles")))
    index = _bands(known, 1, "license", "template", "size").select("license", "template", "size", "band").distinct()
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    met = _bands(_shingles(rows, "doc_id", "row"), 2, "doc_id", "row").join(F.broadcast(index), "band")
    stretch = F.floor(F.col("place") / (F.col("size") + 1))
    verified = met.withColumn("stretch", F.explode(F.array(stretch, stretch + 1))).groupBy(
        "doc_id", "row", "license", "template", "size", "stretch").agg(
        F.count_distinct("band").alias("n"), F.min("place").alias("place"), F.max("place").alias("last"))
    verified = verified.withColumn("containment", F.col("n") / F.col("size")).where(F.col("containment") >= CONTAINMENT)
    # Notices that differ in a word meet at the same place, or end there where a stretch cuts off their beginning.
    rank = F.struct("containment", "n", "license")
    closest = lambda side: F.max(rank).over(Window.partitionBy("doc_id", "row", side)) == rank
    verified = verified.select("*", closest("place").alias("first_here"), closest("last").alias("last_here")).where(
        "first_here and last_here")
    return verified.groupBy("doc_id", "row", "license").agg(
        F.min_by("place", F.struct(-F.col("containment"), "place")).alias("place"),
        F.max("containment").alias("containment")).drop("row")
