"""Licences of files: notices are compared with templates, and files without one take the nearest above them.

Notices are short passages around a licence word. Each different notice is compared once, however many
files hold it: as a sparse TF-IDF vector, by its cosine to the templates. Files named like LICENSE or
COPYING are compared as a whole with the licences' full texts, and only they pass a licence down.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyrecon.llm.frames import stored

# How common licences are announced in the heads of files and in licence files, with SPDX identifiers.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License. Permission is hereby granted, free of charge, to any person"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD style license"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
SIGN = r"(?i)licen[sc]e|spdx"
NOTICE = r"(?i)([^\s]{1,40}[^\S\n]){0,7}[^\s]{0,40}(licen[sc]e|spdx)[^\s]{0,40}([^\S\n][^\s]{1,40}){0,9}"
LEAST = 0.5  # cosine
FILE = r"(?i)(^|/)((mit|apache|bsd|gpl)[-_])?(licen[sc]e|copying)([-_.](mit|isc|bsd|apache|[al]?gpl|mpl|cc0?|by|sa|nc|lesser|clause|v?[0-9]+|txt|md|rst|html?))*$"
ALIKE = 0.8  # cosine of a licence file and a full text
SHORT = 1_000  # characters; a licence file up to this size may only name its licence


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9.-]+|[.-]+(?![a-z0-9])"), lambda w: w != "")


def full_texts() -> list[tuple[str, str]]:
    """SPDX identifiers and full texts of common licences."""
    texts = {file.stem: file.read_text(encoding="utf-8") for file in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))}
    # Besides one section, the Affero licence differs from this one only by its name.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return list(texts.items())


def compared(notices: DataFrame, known: list[tuple[str, str]], least: float, whole: bool = False) -> DataFrame:
    """key, licence and cosine for each of the distinct notices that comes near a template.

    A word's weight falls with the number of different notices and templates that hold it. For whole
    texts only templates count, so that the names of copyright holders don't outweigh a common text.
    """
    spark = notices.sparkSession
    templates = spark.createDataFrame(known, "licence string, notice string").withColumn("template", F.xxhash64("notice"))
    of = lambda df, key: df.select(key, F.explode(words(F.col("notice"))).alias("word")).groupBy(key, "word").agg(F.count("*").alias("tf"))
    theirs, ours = of(templates, "template"), of(notices.withColumn("key", F.xxhash64("notice")), "key")
    words_held, all_texts = theirs.select("word"), templates.select(F.lit(1))
    if whole:
        words_held = words_held.union(ours.join(F.broadcast(words_held.distinct()), "word", "left_anti").select("word").distinct())
    else:
        words_held, all_texts = ours.select("word").union(words_held), notices.select(F.lit(1)).union(all_texts)
    held = words_held.groupBy("word").agg(F.count("*").alias("df"))
    total = all_texts.agg(F.count("*").alias("total"))
    weights = held.crossJoin(F.broadcast(total)).select("word", (F.log1p(F.col("total") / F.col("df"))).alias("idf"))  # one row
    weighed = lambda df, key: df.join(weights, "word").select(key, "word", (F.col("tf") * F.col("idf")).alias("weight"))
    ours, theirs = weighed(ours, "key"), weighed(theirs, "template")
    norm = lambda df, key, name: df.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias(name))
    products = ours.join(F.broadcast(theirs.withColumnRenamed("weight", "other")), "word")  # words of a few templates
    products = products.groupBy("key", "template").agg(F.sum(F.col("weight") * F.col("other")).alias("product"))
    near = products.join(norm(ours, "key", "own"), "key").join(F.broadcast(norm(theirs, "template", "its")), "template")
    near = near.join(F.broadcast(templates.select("template", "licence")), "template")
    near = near.withColumn("cosine", F.col("product") / F.col("own") / F.col("its")).where(F.col("cosine") >= least)
    return near.groupBy("key").agg(F.max_by(F.struct("licence", "cosine"), F.struct("cosine", "licence")).alias("best")).select("key", "best.*")


def licensed_files(files: DataFrame, path_col: str = "path", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For each row: the id, path, licence, cosine, and from where the licence comes.

    `origin` is 'header' for a notice in the file itself (the nearest to a template, if several),
    'directory' for one that a licence file in the nearest directory above it declares, else null. A
    licence file's full text counts before the notices in it. Null texts have no notice; null paths
    inherit nothing.
    """
    text = F.coalesce(files[text_col].cast("string"), F.lit(""))
    notices = F.when(text.rlike(SIGN), F.regexp_extract_all(text, F.lit(NOTICE), F.lit(0)))
    path = files[path_col].cast("string")
    # All that is needed of the texts, which are read only here: notices, and licence files as a whole.
    rows = files.select(
        files[id_col].alias("id"),
        path.alias("path"),
        F.length(F.trim(text)).alias("size"),
        notices.alias("notices"),
        F.when(path.rlike(FILE), text).alias("notice"),
    )
    rows = stored(rows)
    each = rows.where("notices IS NOT NULL").select("id", "path", "size", F.explode("notices").alias("notice"))
    best = compared(each.select("notice").distinct(), TEMPLATES, LEAST)
    named = each.select("id", "path", "size", F.xxhash64("notice").alias("key")).join(best, "key").withColumn("whole", F.lit(False))
    texts = rows.where("notice IS NOT NULL").select("id", "path", "size", "notice")
    best = compared(texts.select("notice").distinct(), full_texts(), ALIKE, whole=True)
    alike = texts.select("id", "path", "size", F.xxhash64("notice").alias("key")).join(best, "key").withColumn("whole", F.lit(True))
    nearest = lambda name: F.max_by(name, F.struct("whole", "cosine", "licence")).alias(name)
    own = named.unionByName(alike).groupBy("id", "path").agg(nearest("licence"), nearest("cosine"), (F.max("whole") | (F.max("size") <= SHORT)).alias("declares"))
    above = F.regexp_replace("path", "/?[^/]*$", "")
    declaring = own.where(F.col("declares") & F.col("path").rlike(FILE))
    declared = declaring.groupBy(above.alias("directory")).agg(F.max_by(F.struct("licence", "cosine"), F.struct("cosine", "licence")).alias("given"))

    directories = rows.where("path IS NOT NULL").select(above.alias("leaf")).distinct()
    steps = F.split("leaf", "/")
    parents = F.concat(F.array(F.lit("")), F.transform(steps, lambda _, k: F.array_join(F.slice(steps, 1, k + 1), "/")))
    chain = directories.select("leaf", F.posexplode(F.array_distinct(parents)).alias("depth", "directory"))
    nearest = chain.join(declared, "directory").groupBy("leaf").agg(F.max_by("given", "depth").alias("given"))

    own = own.select(F.col("id").alias("_id"), F.col("path").alias("_path"), "licence", "cosine")
    out = rows.select("id", "path", above.alias("leaf")).join(own, F.col("id").eqNullSafe(F.col("_id")) & F.col("path").eqNullSafe(F.col("_path")), "left")
    out = out.join(nearest, "leaf", "left")
    origin = F.when(F.col("licence").isNotNull(), "header").when(F.col("given").isNotNull(), "directory")
    pick = lambda name: F.coalesce(name, F.col("given")[name]).alias(name)
    return out.select(F.col("id").alias(id_col), "path", pick("licence"), pick("cosine"), origin.alias("origin"))
