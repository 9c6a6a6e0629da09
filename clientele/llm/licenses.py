"""Find licence notices in documents, paragraph by paragraph.

A logistic regression over word pairs tells licence families apart. It learns from
the notices below and from paragraphs of the corpus itself. A family counts only above a
probability that unrelated paragraphs do not reach, and if the paragraph repeats enough of one of
the family's notices; otherwise the licence is unknown.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import ascii_lower, let, stored, table
from clientele.operators.ordering import with_positions

NONE, UNKNOWN = "none", "unknown"
#: Usual wordings of notices by licence family, and of notices that name no known family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Licensed under the BSD 3-Clause License.", "Released under the BSD License."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 "
              "International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-ShareAlike 4.0 International License."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation."],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it under the terms of the GNU Lesser General "
             "Public License."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    UNKNOWN: ["Licensed under the terms of the accompanying license agreement.", "All rights reserved.",
              "Released under a custom license.", "This work is licensed under its own license.",
              "Use of this software is subject to a license."],
}
NOT_WORD = r"[^\p{L}\p{N}]+"
SPARSITY = 1e-4
LEAST_MATCH = 0.6
LEAST_LIKENESS = 0.3
FALSE_ALARMS = 0.001


class Model(NamedTuple):
    """Weights by word pair (``gram``, ``weights`` by class), constants, and the least probability."""

    classes: list[str]
    weights: DataFrame
    constants: list[float]
    least: float


def grams(text: Column) -> Column:
    """Distinct pairs of neighbouring words, lower-cased and space-joined."""
    words = F.array_remove(F.split(ascii_lower(text), NOT_WORD), "")
    return let(words, lambda w: F.array_distinct(F.array_compact(
        F.transform(w, lambda x, i: F.concat(x, F.lit(" "), F.get(w, i + 1))))))


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (line number from 0) and text of each line of ``docs``."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))


def notices(spark: SparkSession) -> DataFrame:
    """The notices with their family and word pairs."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, notice string").withColumn("grams", grams(F.col("notice")))


def _probabilities(summed: Column, constants: list[float]) -> Column:
    """Class probabilities from an array of summed weights."""
    powers = F.transform(summed, lambda w, i: F.exp(w + F.get(F.array(*map(F.lit, constants)), i)))
    return let(powers, lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)))


def _scored(exploded: DataFrame, keys: list[str], classes: list[str], weights: DataFrame,
            constants: list[float]) -> DataFrame:
    """``keys`` with the class probabilities of each text that has a weighted word pair."""
    # A set, so that repeated rows do not count twice.
    found = exploded.join(weights, "gram").groupBy(*keys).agg(F.collect_set(F.struct("gram", "weights")).alias("found"))
    zero = F.array(*[F.lit(0.0)] * len(classes))
    summed = F.aggregate("found", zero, lambda total, g: F.zip_with(total, g["weights"], lambda x, y: x + y))
    return found.select(*keys, _probabilities(summed, constants).alias("p"))


def other_text(docs: DataFrame, known: DataFrame) -> DataFrame:
    """How many different paragraphs of ``docs`` hold which word pairs of the ``known`` notices.

    Returns ``grams`` (sorted, empty for paragraphs with none) and ``n``. Paragraphs that hold half of
    a notice's pairs are left out. Only pairs of the notices can carry weight, so this small table
    stands for all other text of the corpus.
    """
    lines = paragraphs(docs).select(F.xxhash64("text").alias("line"), "text")
    n_lines = lines.agg(F.count_distinct("line")).first()[0]
    vocabulary = known.select(F.explode("grams").alias("gram")).distinct()
    held = stored(lines.select("line", F.explode(grams(F.col("text"))).alias("gram")).join(
        F.broadcast(vocabulary), "gram").groupBy("line").agg(F.array_sort(F.collect_set("gram")).alias("grams")
                                                             ).groupBy("grams").agg(F.count(F.lit(1)).alias("n")),
                  "licence-pairs")
    alike = F.exists(F.array(*[F.array(*map(F.lit, r["grams"])) for r in known.collect()]),
                     lambda notice: F.size(F.array_intersect("grams", notice)) * 2 >= F.size(notice))
    n_held = held.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    without = docs.sparkSession.createDataFrame([([], n_lines - n_held)], held.schema)
    return held.where(~alike).union(without.where("n > 0"))


def train(docs: DataFrame) -> Model:
    """Learn from the notices, and from all paragraphs of ``docs`` unlike them as examples of other text.

    The least probability of a finding is one that only FALSE_ALARMS of those paragraphs exceed.
    """
    spark = docs.sparkSession
    known = stored(notices(spark), "licence-notices")
    other = stored(other_text(docs, known), "licence-other")
    n_other = max(1, other.agg(F.sum("n")).first()[0] or 0)
    n_known = known.count()
    examples = known.select("family", "grams", F.lit(n_other / n_known).alias("balance")).union(
        other.select(F.lit(NONE), "grams", F.col("n").cast("double")))
    classes = [NONE, *sorted(NOTICES)]
    number = F.array_position(F.array(*map(F.lit, classes)), F.col("family")) - 1
    counted = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=1.0).fit(known)
    fitted = LogisticRegression(
        family="multinomial", standardization=False, regParam=SPARSITY, elasticNetParam=1.0,
        weightCol="balance", maxIter=100).fit(
        counted.transform(examples).withColumn("label", number.cast("double")))
    matrix = fitted.coefficientMatrix.toArray()
    rows = [(gram, [float(w) for w in matrix[:, i]]) for i, gram in enumerate(counted.vocabulary)
            if abs(matrix[:, i]).max() > 0]
    weights = stored(spark.createDataFrame(rows, "gram string, weights array<double>"), "licence-weights")
    constants = [float(c) for c in fitted.interceptVector]
    tried = _scored(other.select("grams", "n", F.explode("grams").alias("gram")), ["grams", "n"], classes, weights,
                    constants).select("n", (1 - F.get("p", F.lit(0))).alias("p"))
    placed = with_positions(stored(tried, "licence-alarms"), [("p", False)], weight="n", out="above")
    least = placed.where(F.col("above") <= int(FALSE_ALARMS * n_other)).agg(F.min("p")).first()[0]
    return Model(classes, weights, constants, max(0.5, least or 0.5))


def find_licenses(docs: DataFrame, model: Model) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text), one row per paragraph that holds one.

    Returns doc_id, paragraph (line number from 0), family (``unknown`` where no known notice
    confirms the prediction; paragraphs unlike all notices are left out), probability (that the paragraph is about a licence), match (share of
    the closest notice's word pairs found) and text. Null and empty texts hold none.
    """
    marked = docs.select("doc_id", F.xxhash64("text").alias("draw"), "text")
    lines = marked.select("doc_id", "draw", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    scored = _scored(lines.select("doc_id", "draw", "paragraph", F.explode(grams(F.col("line"))).alias("gram")),
                     ["doc_id", "draw", "paragraph"], model.classes, model.weights, model.constants)
    likely = scored.where(1 - F.get("p", F.lit(0)) > model.least).select(
        F.col("doc_id").alias("hit_id"), F.col("draw").alias("hit_draw"), "paragraph", "p")
    likely = stored(likely, "licence-candidates")
    text = F.get(F.split("text", "\n"), F.col("paragraph"))
    found = marked.join(likely, marked["doc_id"].eqNullSafe(likely["hit_id"]) & (marked["draw"] == likely["hit_draw"])
                        ).select("doc_id", "paragraph", "p", text.alias("text"))

    # The template that a paragraph repeats most of, among those of its likeliest family.
    families = F.slice("p", 2, len(model.classes) - 1)
    guess = F.get(F.array(*map(F.lit, model.classes[1:])), F.array_position(families, F.array_max(families)).cast("int") - 1)
    templates = {family: [r["grams"] for r in rows] for family, rows in _by_family(notices(docs.sparkSession)).items()}
    own = grams(F.col("text"))

    def share(pairs: list[str]) -> Column:
        return F.size(F.array_intersect(F.col("own"), F.array(*map(F.lit, pairs)))) / len(pairs)

    match = F.coalesce(*[F.when(F.col("guess") == family, F.array_max(F.array(*map(share, texts))))
                         for family, texts in templates.items()])
    confirmed = (F.col("guess") != UNKNOWN) & (F.col("match") >= LEAST_MATCH)
    judged = found.withColumns({"guess": guess, "own": own}).withColumn("match", match)
    return judged.where(F.col("match") >= LEAST_LIKENESS).select(
        "doc_id", "paragraph", F.when(confirmed, F.col("guess")).otherwise(UNKNOWN).alias("family"),
        (1 - F.get("p", F.lit(0))).alias("probability"), "match", "text")


def _by_family(known: DataFrame) -> dict[str, list]:
    out: dict[str, list] = {}
    for row in known.collect():
        out.setdefault(row["family"], []).append(row)
    return out


def license_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return find_licenses(docs, train(docs))
