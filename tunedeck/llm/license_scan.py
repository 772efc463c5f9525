"""Finds the licence of every file of a source tree.

Licence files and the headers of all other files are compared with licence
templates, full texts and short notices alike, by the cosine of sparse TF-IDF
vectors. A file that names no licence takes that of the nearest directory at or
above it that has a licence file. Everything is DataFrame operations.

A word weighs by the number of templates that have it, since what tells licences
apart is what their texts do not share; words that no template has weigh most.
A file's licence thus depends on its own text alone, however large the tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunedeck.session import stored

MIN_COSINE = 0.6

# Notices by which files name their licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
]


# A header is a sentence or paragraph, anywhere in a file, that speaks of a licence.
HEADER = r"(?i)licen[sc]e|copyright|copying|redistribut|permission|public domain"
LICENSE_FILE = r"^(LICEN[SC]E|COPYING)([.\-_].*)?$"


def _terms(text: Column) -> Column:
    """The lower-case terms of a text, repeats included; version numbers stay whole."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)|(?<!\d)\."), "")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def _is_license_file(path: Column) -> Column:
    return F.upper(F.regexp_extract(path, "[^/]*$", 0)).rlike(LICENSE_FILE)


def _weighed(texts: DataFrame, words: DataFrame, templates: int) -> DataFrame:
    """(id, term, weight) of texts (id, text): one plus the logarithm of the term's count, times its rarity."""
    counted = texts.select("id", F.explode(_terms(F.col("text"))).alias("term")).repartition("id").groupBy("id", "term").count()
    rarity = F.log((1.0 + templates) / (1 + F.coalesce("held", F.lit(0)))) + 1
    return counted.join(words, "term", "left").select("id", "term", ((1 + F.log("count")) * rarity).alias("weight"))


def own_licenses(files: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(path, license, cosine) of files (path, text) with a text close to one of the templates (license, text).

    The closest pair of text and template counts, ties to the lesser licence name.
    """
    known = templates.where("license is not null and text is not null").select("license", "text").distinct()
    known = stored(known.withColumn("id", F.sha2(F.concat_ws("\n", "license", "text"), 256)), "templates")
    words = known.select("id", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("held"))
    words, n = stored(words, "template-words"), known.count()
    vectors = stored(_weighed(known, words, n).join(known.select("id", "license"), "id"), "template-vectors")
    lengths = vectors.groupBy("id").agg(F.sqrt(F.sum(F.pow("weight", 2))).alias("_length"))
    vectors = vectors.join(lengths, "id").select(F.col("id").alias("_template"), "license", "term", (F.col("weight") / F.col("_length")).alias("_weight"))

    speaks = lambda part: part.rlike(HEADER)
    pieces = F.concat(F.split("text", r"\n+|(?<=[.!?;])\s+"), F.split("text", r"\n\s*\n"))
    whole = F.when(_is_license_file(F.col("path")), F.array("text")).otherwise(F.array().cast("array<string>"))
    named = files.where(F.col("text").rlike(HEADER) | _is_license_file(F.col("path")))
    units = named.select("path", F.explode(F.array_distinct(F.concat(F.filter(pieces, speaks), whole))).alias("text"))
    units = stored(units.withColumn("id", F.sha2("text", 256)), "headers")

    # Copies of a header are compared once.
    weighed = _weighed(units.dropDuplicates(["id"]), words, n)
    length = weighed.groupBy("id").agg(F.sqrt(F.sum(F.pow("weight", 2))).alias("_length"))
    dots = weighed.join(vectors, "term").groupBy("id", "_template", "license").agg(F.sum(F.col("weight") * F.col("_weight")).alias("_dot"))
    near = dots.join(length, "id").select("id", "license", F.round(F.col("_dot") / F.col("_length"), 9).alias("cosine"))
    best = F.min(F.struct(-F.col("cosine"), "license")).alias("best")
    near = near.where(F.col("cosine") >= min_cosine).groupBy("id").agg(best)
    found = units.select("path", "id").join(near, "id").groupBy("path").agg(F.min("best").alias("best"))
    return found.select("path", F.col("best.license").alias("license"), (-F.col("best.col1")).alias("cosine"))


def license_of_files(files: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per file (path, text): path, license, cosine and ``declared_in``.

    ``declared_in`` is the path of the file that names the licence: the file itself,
    or the licence file (LICENSE, LICENCE or COPYING, with any ending) of the
    nearest directory at or above it. Of several in one directory, that closest to
    its template counts. A licence file close to no template is an unknown licence:
    files below it get its path, but neither license nor cosine. Without any
    licence file all three are null. A null or empty text names no licence. Rows
    with a null path are left out; rows that repeat a path share one licence. No
    files give no rows.
    """
    files = files.select("path", "text").where("path is not null")
    own = stored(own_licenses(files, templates, min_cosine), "licenses")
    declared = files.where(_is_license_file(F.col("path"))).select("path").distinct().join(own, "path", "left")
    best = F.min(F.struct(-F.coalesce("cosine", F.lit(0.0)), F.col("path"), "license", "cosine")).alias("best")
    of_directory = declared.groupBy(_directory(F.col("path")).alias("above")).agg(best)

    # Inheritance is settled once per directory, whatever the number of its files.
    directories = files.select(_directory(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    inherited = (
        directories.withColumn("above", above)
        .distinct()
        .join(of_directory, "above")
        .groupBy("directory")
        .agg(F.max_by("best", F.length("above")).alias("inherited"))
    )
    own = own.select("path", F.struct("cosine", "path", "license").alias("own"))
    paths = files.select("path", _directory(F.col("path")).alias("directory"))
    joined = paths.join(own, "path", "left").join(inherited, "directory", "left")
    return joined.select(
        "path",
        *(F.coalesce(f"own.{c}", f"inherited.{c}").alias(c) for c in ("license", "cosine")),
        F.coalesce("own.path", "inherited.path").alias("declared_in"),
    )
