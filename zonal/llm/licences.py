"""Licence scan: which lines of a document state a licence, and of which family.

A logistic regression on word n-grams learns from common licence notices and from
ordinary paragraphs of the corpus. Its bound for "no licence" is calibrated on
further ordinary paragraphs, and a prediction counts only if the text also
resembles a notice of the predicted family. Notices may be wrapped, so adjacent
lines are judged together as well as one by one.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.llm.common import stored

#: Usual wordings of notices by licence family.
NOTICES = {
    "mit": (
        "Released under the MIT License.", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "apache": (
        "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
        "Released under the Apache License 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later",
        "Released under the GNU GPL v3.", "Licensed under the GNU General Public License v2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0-only",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-only",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    "bsd": (
        "Licensed under the BSD 3-Clause License.", "Released under the BSD license.", "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "mpl": (
        "Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "cc-by": (
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc0": (
        "Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This is free and unencumbered software released into the public domain."),
    "reserved": ("All rights reserved.", "Copyright 2020 Example Ltd. All rights reserved.", "© 2020 Example. All rights reserved."),
}
#: Sentences that speak of licences or rights and are no notice.
NEAR_MISSES = (
    "She has held a driving license since May.", "The licensed engineer signed the report.",
    "Members of the public may apply for a fishing license under the new rules.",
    "All tables by the window are reserved.", "The general public was free to use the library.")
UNKNOWN = "unknown"


def _words(text: Column) -> Column:
    """Words of a text in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}.+-]+|\.(?=\s|$)"), lambda x: x != "")


def _threes(text: Column) -> Column:
    """Every three words in a row of a text; all words of a shorter one."""
    return F.get(F.transform(F.array(_words(text)), lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - 2, F.lit(1))), lambda i: F.array_join(F.slice(w, i, 3), " "))), F.lit(0))


def _grams(text: Column) -> Column:
    """Words of a text in lower case, and its pairs of neighbours."""
    w = _words(text)
    return F.get(F.transform(F.array(w), lambda v: F.concat(
        v, F.zip_with(v, F.slice(v, F.lit(2), F.greatest(F.size(v), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)))), F.lit(0))


def paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Lines with any letter as rows (doc, paragraph, body); a null text has none."""
    return docs.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("paragraph", "body")).where(
        F.col("body").rlike(r"\p{L}"))


def notices(spark) -> DataFrame:
    """The known notices as rows (family, notice, grams)."""
    rows = [(family, notice) for family, wordings in NOTICES.items() for notice in wordings]
    return spark.createDataFrame(rows, "family string, notice string").withColumn("grams", _grams(F.col("notice")))


def _telling_words(known: list[list[str]], likeness: float) -> list[str]:
    """Words, long ones first, without any of which no text holds the given share of a notice's grams."""
    telling = set()
    for grams in known:
        left = set(grams)
        for word in sorted((g for g in left if " " not in g), key=lambda g: (-len(g), g)):
            if len(left) < likeness * len(set(grams)) - 1e-9:
                break
            telling.add(word)
            left = {g for g in left if word not in g.split(" ")}
    return sorted(telling)


def passages(docs: DataFrame, key: str, text: str, telling: list[str]) -> DataFrame:
    """Lines and runs of adjacent lines that hold a telling word, as rows (doc, first, last, body) in lower case.

    A line without letters and digits ends a run. The lines between the first and
    the last one of a run hold no more words than the longest notice.
    """
    most = max(len(re.findall(r"[^\W_]+", notice)) for wordings in NOTICES.values() for notice in wordings)
    size = lambda line: F.regexp_count(line, F.lit(r"[\p{L}\p{N}]+"))

    def near(line: Column, i: Column) -> Column:
        start = F.greatest(i - most - 1, F.lit(0))
        return F.when(line.rlike("|".join(map(re.escape, telling))), F.struct(
            i.alias("at"), line.alias("line"), F.reverse(F.slice("lines", start + 1, i - start)).alias("above"),
            F.slice("lines", i + 2, F.lit(most + 1)).alias("below")))

    def reached(lines: str) -> Column:
        """Number of lines, going away from the telling one, that a run can reach."""
        def step(s: Column, line: Column) -> Column:
            on = s["on"] & (size(line) > 0) & (s["words"] <= most)
            return F.struct((s["n"] + on.cast("int")).alias("n"), (s["words"] + size(line)).alias("words"), on.alias("on"))
        return F.aggregate(lines, F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"), F.lit(True).alias("on")), step)["n"]

    split = docs.select(F.col(key).alias("doc"), F.split(F.lower(text), "\n").alias("lines"))
    found = split.select("doc", F.explode_outer(F.filter(F.transform("lines", near), lambda x: x.isNotNull())).alias("x")).where(
        "x is not null").select("doc", "x.*")
    runs = found.select("*", F.explode(F.sequence(F.lit(0), reached("above"))).alias("up"), reached("below").alias("downs")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("downs"))).alias("down"))
    lines = F.concat(F.reverse(F.slice("above", F.lit(1), F.col("up"))), F.array("line"), F.slice("below", F.lit(1), F.col("down")))
    inner = F.slice("parts", F.lit(2), F.greatest(F.size("parts") - 2, F.lit(0)))
    return runs.select("doc", (F.col("at") - F.col("up")).alias("first"), (F.col("at") + F.col("down")).alias("last"), lines.alias("parts")).where(
        size(F.array_join(inner, " ")) <= most).select("doc", "first", "last", F.array_join("parts", " ").alias("body"))


def _closest(found: Column) -> Column:
    """Findings without those that overlap a closer one: any closer one for a run of lines, one of its own family for a line."""
    def add(kept: Column, x: Column) -> Column:
        beaten = F.exists(kept, lambda k: (k["first"] <= x["last"]) & (x["first"] <= k["last"]) & (
            (k["family"] == x["family"]) | (x["first"] < x["last"])))
        return F.when(beaten, kept).otherwise(F.concat(kept, F.array(x)))
    return F.aggregate(F.array_sort(found), F.slice(found, F.lit(1), F.lit(0)), add)


def _stated(spark, body: Column, grams: Column) -> Column:
    """Whether a paragraph with these grams shares three words in a row with a notice or holds a whole shorter one."""
    known = notices(spark)
    runs = [r["run"] for r in known.select(F.explode(_threes(F.col("notice"))).alias("run")).distinct().collect()]
    long, short = ([r for r in runs if (r.count(" ") == 2) == three] for three in (True, False))
    listed = lambda values: F.array(*map(F.lit, sorted(set(values))))
    pairs = listed(pair for r in long for pair in (r.rsplit(" ", 1)[0], r.split(" ", 1)[1]))
    # Three words in a row hold two pairs, so most paragraphs need no closer look.
    near = F.when(F.size(F.array_intersect(grams, pairs)) > 1, F.arrays_overlap(_threes(body), listed(long))).otherwise(False)
    return near | F.arrays_overlap(grams, listed(short))


def ordinary(sample: DataFrame) -> DataFrame:
    """Paragraphs (body) that neither share three words in a row with a notice nor hold a whole shorter one."""
    return sample.where(~_stated(sample.sparkSession, F.col("body"), _grams(F.col("body"))))


def fit(bodies: DataFrame, mistakes: float = 0.001, weight: float = 1_000.0) -> tuple[PipelineModel, float]:
    """Classifier of paragraphs, and the probability from which on a family is believed.

    ``bodies`` holds ordinary paragraphs (body); those that share three words in a
    row with a notice, or hold a whole shorter notice, are set aside. Half of them teach the class "unknown"; of the
    other half at most a share of ``mistakes`` lies above the bound, which is at least 0.5.
    Features are the words and word pairs of notices and near misses; ordinary paragraphs hold few of them,
    and those that hold the same ones are counted and learned as one example. Together they weigh ``weight`` at most, so that a
    large corpus doesn't drown the notices.
    """
    spark = bodies.sparkSession
    known = notices(spark)
    families = [UNKNOWN, *NOTICES]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    misses = spark.createDataFrame([(x,) for x in NEAR_MISSES], "body string").select(_grams(F.col("body")).alias("grams"))
    vocabulary = [r["gram"] for r in known.select("grams").union(misses).select(
        F.explode("grams").alias("gram")).distinct().orderBy("gram").collect()]
    held = F.array_sort(F.array_intersect(_grams(F.col("body")), F.array(*map(F.lit, vocabulary))))
    plain = stored(bodies.select("body", held.alias("grams")).groupBy(
        "grams", F.pmod(F.xxhash64("body"), F.lit(2)).alias("half"), _stated(spark, F.col("body"), F.col("grams")).alias("stated")).agg(
        F.count("*").alias("n")), "ordinary-paragraphs").where("not stated")
    taught = plain.where("half = 0")
    each = min(0.1, weight / (taught.agg(F.sum("n")).first()[0] or 1))
    examples = known.select("grams", label.alias("label"), F.lit(10.0).alias("weight")).unionByName(
        misses.select("grams", F.lit(0.0).alias("label"), F.lit(10.0).alias("weight"))).unionByName(
        taught.select("grams", F.lit(0.0).alias("label"), (each * F.col("n")).alias("weight")))
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features").setBinary(True)
    regression = LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-3, maxIter=25)
    ready = vectors.transform(examples).cache()
    model = PipelineModel([vectors, regression.fit(ready)])
    ready.unpersist()
    believed = F.when((F.col("family") != UNKNOWN) & (F.col("score") > 0.5), F.col("score")).otherwise(0.0)
    bound = _predicted(model, plain.where("half = 1")).agg(F.percentile(believed, 1 - mistakes, F.col("n"))).first()[0]
    return model, max(0.5, bound or 0.0)


def _predicted(model: PipelineModel, grams: DataFrame) -> DataFrame:
    """Add the likeliest ``family`` and its probability, ``score``."""
    out = model.transform(grams).withColumn("p", vector_to_array("probability"))
    return out.withColumn("score", F.array_max("p")).withColumn(
        "family", F.get(F.array(*map(F.lit, [UNKNOWN, *NOTICES])), F.col("prediction").cast("int"))).drop(
        "features", "rawPrediction", "probability", "prediction", "p")


def scan_licences(
    docs: DataFrame, key: str = "doc_id", text: str = "text", likeness: float = 0.6,
) -> DataFrame:
    """Return key and ``licences`` (paragraph, family, version, score, likeness) for every document.

    Every line of every text is classified, and so are adjacent lines joined, since a
    notice may be wrapped; ``paragraph`` is the number of the first line, from 0. Of
    overlapping findings the one closest to a known notice counts. ``likeness`` is the largest share of a
    notice's words and word pairs, of those of its family, that the lines hold; below the
    given bound a prediction is dropped. The classifier learns ordinary language from
    the paragraphs of all documents.

    Documents without a licence, null and empty texts have an empty list. Rows that
    share a key share their findings. Other columns of ``docs`` play no part.
    """
    docs = docs.select(key, text)
    templates = notices(docs.sparkSession).select("family", F.array_distinct("grams").alias("known"))
    telling = _telling_words([r["known"] for r in templates.collect()], likeness)
    model, bound = fit(paragraphs(docs, key, text))
    likely = _predicted(model, passages(docs, key, text, telling).withColumn("grams", _grams(F.col("body")))).where(
        (F.col("family") != UNKNOWN) & (F.col("score") >= bound))
    common = F.size(F.array_intersect("grams", "known"))
    like = common / F.size("known")
    apart = 1 - common / F.size(F.array_union("grams", "known"))
    version = F.nullif(F.regexp_extract("body", r"(?i)(?:\bv\.? ?|version |[- ])(\d+(?:\.\d+)?)\b", 1), F.lit(""))
    found = likely.join(F.broadcast(templates), "family").groupBy("doc", "first", "last", "family", "score", version.alias("version")).agg(
        F.max(like).alias("likeness"), F.min(apart).alias("apart")).where(F.col("likeness") >= likeness)
    each = F.struct("apart", (F.col("last") - F.col("first")).alias("more"), "first", "last", "family", "version", "score", "likeness")
    hits = found.groupBy(F.col("doc").alias(key)).agg(F.collect_set(each).alias("found")).select(key, F.sort_array(F.transform(
        _closest(F.col("found")), lambda x: F.struct(
            x["first"].alias("paragraph"), *(x[c].alias(c) for c in ("family", "version", "score", "likeness"))))).alias("licences"))
    none = F.expr("cast(array() as array<struct<paragraph:int,family:string,version:string,score:double,likeness:double>>)")
    return docs.select(key).join(hits, key, "left").withColumn("licences", F.coalesce("licences", none))


def document_licences(spark, data_dir: str) -> DataFrame:
    """Licence notices in every document of the corpus."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
