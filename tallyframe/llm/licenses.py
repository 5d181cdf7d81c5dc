"""Finds licence notices in texts and names their licence family.

Paragraphs that speak of a licence, copyright, warranty or permission are classified by a
multinomial logistic regression over single words and word pairs. A prediction counts if its
probability reaches a cut measured on notices kept out of training, and if the paragraph also
matches one of the family's known notices. Else the family is ``unknown``.

The training set is made of known notices with words left out. The class ``unknown`` is trained on
the same notices without the words that few families use. Everything runs as DataFrame
operations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored

# Short notices in general use, by family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "This software is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under GPL v2 or later.",
        "SPDX-License-Identifier: GPL-3.0-only",
        "GNU General Public License",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "Licensed under AGPL v3 or later.",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "GNU Affero General Public License",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "GNU Lesser General Public License",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Creative Commons Attribution 4.0",
        "CC BY 4.0",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "Creative Commons Attribution-ShareAlike 4.0",
        "CC BY-SA 4.0",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Creative Commons Attribution-NonCommercial 4.0",
        "CC BY-NC 4.0",
    ],
    "CC-BY-ND": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
        "Creative Commons Attribution-NoDerivatives 4.0",
        "CC BY-ND 4.0",
    ],
    "CC-BY-NC-SA": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
        "CC BY-NC-SA 4.0",
    ],
    "CC-BY-NC-ND": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
        "CC BY-NC-ND 4.0",
    ],
    "public domain": [
        "This work has been released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0.",
        "CC0 1.0 Universal",
        "No rights reserved.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "This document is proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced or distributed in any form without the prior written permission of the publisher.",
    ],
}
# Every notice above holds one of these, and so does any other statement of rights. A clause numbered
# (c) is let in too: it costs a row of family unknown, while a missed statement would pass for free text.
SPEAKS_OF_LICENCE = (
    r"(?i)li[cz]en[csz]|gpl(?:\b|v?\d)|copyright|copyleft|©|\(c\)|permission|permitted|warrant|public\W+domain|spdx"
    r"|rights?\W+reserved|rechte\W+vorbehalten|droits\W+r[ée]serv[ée]s|derechos\W+reservados"
    r"|creative\W+commons|\bcc\W?(?:0|zero|by)\b|proprietary|unauthori[sz]ed\W+(?:copy|use|reproduc|distribut)"
)
NOTICE_WORDS = [re.findall(r"[^\W_]+", text.lower()) for texts in NOTICES.values() for text in texts]
NOTICE_PAIRS = sorted({f"{a} {b}" for words in NOTICE_WORDS for a, b in zip(words, words[1:])})
WRAPPED = 40  # characters from which a line may have been broken for its length alone
UNKNOWN = "unknown"
FEATURES = 1 << 14


def grams(text: Column) -> Column:
    """The distinct words of a paragraph and its distinct pairs of neighbouring words, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    pairs = lambda found: F.transform(F.slice(found, 2, F.size(found)), lambda word, k: F.concat_ws(" ", F.get(found, k), word))
    return F.transform(F.array(words), lambda found: F.array_distinct(F.concat(found, pairs(found))))[0]


def goes_on(line: Column, following: Column) -> Column:
    """Whether a sentence runs from ``line`` into the ``following`` one; marks of source comments do not matter.

    It does if a known notice has the two words at the break side by side, if the line ends in a
    hyphen, comma or small word, or if a long line is followed by a lower-case letter. Lines of a list stay apart.
    """
    end = F.substring(line, -40, 40)
    last, first = F.regexp_extract(end, r"([\p{L}\p{N}]+)[^\p{L}\p{N}]*$", 1), F.regexp_extract(following, r"[\p{L}\p{N}]+", 0)
    known = F.lower(F.concat_ws(" ", last, first)).isin(NOTICE_PAIRS)
    is_open = end.rlike(r"(?:[-,(]|\b(?:an?|and|as|at|by|for|from|in|is|of|on|or|the|to|under|with))\s*$")
    wrapped = (F.char_length(line) >= WRAPPED) & following.rlike(r"^[^\p{L}\p{N}]*\p{Ll}")
    # The dot of "v. 2.0" ends no sentence.
    return (last != "") & (first != "") & ~end.rlike(r"(?<!\bv)[.!?][\"')\]]*\s*$") & (known | is_open | wrapped)


def paragraphs(text: Column) -> Column:
    """The lines of a text, those of a wrapped sentence together: an array of ``line`` (from 0) and ``paragraph``."""

    def joined(lines: Column, starts: Column) -> Column:
        until = lambda k: F.coalesce(F.get(starts, k + 1), F.size(lines))
        return F.transform(starts, lambda start, k: F.struct(start.alias("line"), F.array_join(F.slice(lines, start + 1, until(k) - start), "\n").alias("paragraph")))

    def starts_of(lines: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda k: (k == 0) | ~goes_on(F.get(lines, k - 1), F.get(lines, k)))

    # As variables of a transform the lines and their starts are worked out once, not at every use.
    return F.transform(F.array(F.split(text, "\n")), lambda lines: F.transform(F.array(starts_of(lines)), lambda starts: joined(lines, starts))[0])[0]


@dataclass(frozen=True)
class LicenseModel:
    """The fitted classifier, its families in the order of its classes, and the probability a prediction needs."""

    regression: LogisticRegressionModel
    families: tuple[str, ...]
    cut: float

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """``paragraphs`` (with ``grams``) with the likeliest family and its probability."""
        hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(paragraphs)
        scored = self.regression.transform(hashed).withColumn("probability", F.array_max(vector_to_array("probability")))
        names = F.array(*map(F.lit, self.families))
        return scored.withColumn("family", F.get(names, F.col("prediction").cast("int"))).drop("features", "rawPrediction", "prediction")


def notice_variants(spark: SparkSession, variants: int = 60) -> DataFrame:
    """Training rows ``family``, ``variant`` and ``grams``: each notice with up to a third of its words left out.

    Every third row has the family ``unknown`` and lacks all words that at most seven families use,
    so that words shared by all Creative Commons licences still tell them from others.
    """
    notices = spark.createDataFrame([(family, text) for family, texts in NOTICES.items() for text in texts], "family string, text string")
    words = notices.withColumn("words", F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda word: word != ""))
    own = words.select("family", F.explode("words").alias("word")).groupBy("word").agg(F.collect_set("family").alias("families"))
    own = own.where(F.size("families") <= 7).select("word", F.explode("families").alias("family")).groupBy("family").agg(F.collect_list("word").alias("own"))
    rows = words.join(own, "family").withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(variants - 1))))
    bare = F.col("variant") % 3 == 2
    dropped = lambda word, k: F.pmod(F.xxhash64("text", "variant", k), F.lit(12)) < F.col("variant") % 5
    left = F.filter("words", lambda word, k: ~F.when(bare, F.array_contains("own", word)).otherwise(dropped(word, k) & ~F.array_contains("own", word)))
    return rows.select(F.when(bare, UNKNOWN).otherwise(F.col("family")).alias("family"), "variant", grams(F.concat_ws(" ", left)).alias("grams"))


def train_license_model(spark: SparkSession) -> LicenseModel:
    """Fit on four fifths of the notice variants; the cut lets 99 % of the others' right predictions pass."""
    families = (*NOTICES, UNKNOWN)
    number = F.map_from_arrays(F.array(*map(F.lit, families)), F.array(*(F.lit(float(k)) for k in range(len(families)))))
    rows = stored(notice_variants(spark).withColumn("label", number[F.col("family")]), "notice-variants")
    fitted = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(rows.where("variant % 5 <> 4"))
    regression = LogisticRegression(family="multinomial", regParam=0.002, maxIter=60).fit(fitted.coalesce(1))
    model = LicenseModel(regression, families, 0.0)
    held = model.classify(rows.where("variant % 5 = 4").withColumnRenamed("family", "truth")).where("family = truth and truth <> 'unknown'")
    cut = held.agg(F.percentile("probability", F.lit(0.01))).first()[0]
    return LicenseModel(regression, families, cut or 0.0)


def license_notices(docs: DataFrame, model: LicenseModel, least_match: float = 0.5) -> DataFrame:
    """One row per paragraph that speaks of a licence: its first line in the text from 1, family and evidence.

    A paragraph is a line, or the lines over which a sentence is wrapped.
    ``template_match`` is the largest share of words and pairs common to the paragraph and a known
    notice of the predicted family, measured on the shorter of the two. Null texts have no notices.
    """
    spark = docs.sparkSession
    parts = docs.where(F.col("text").rlike(SPEAKS_OF_LICENCE)).select("doc_id", F.inline(paragraphs(F.col("text"))))
    found = parts.where(F.col("paragraph").rlike(SPEAKS_OF_LICENCE)).withColumn("grams", grams(F.col("paragraph")))
    known = spark.createDataFrame([(family, text) for family, texts in NOTICES.items() for text in texts], "family string, text string")
    known = known.groupBy("family").agg(F.collect_list(grams(F.col("text"))).alias("notices"))
    share = lambda notice: F.size(F.array_intersect("grams", notice)) / F.least(F.size("grams"), F.size(notice))
    # The notices are the constant above, so this side never grows.
    scored = model.classify(found).join(F.broadcast(known), "family", "left")
    match = F.coalesce(F.array_max(F.transform("notices", share)), F.lit(0.0))
    scored = scored.select("doc_id", "line", "paragraph", "family", "probability", match.alias("template_match"))
    sure = (F.col("probability") >= model.cut) & (F.col("template_match") >= least_match)
    return scored.select("doc_id", (F.col("line") + 1).alias("paragraph_no"), F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("family"), "probability", "template_match", "paragraph")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents with its family, to keep or drop texts by their terms."""
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"), train_license_model(spark))
