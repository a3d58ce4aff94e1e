"""Licence notices in the paragraphs of documents, found by a trained word n-gram classifier.

A softmax regression over the two- and three-word sequences of a paragraph tells
licence families from each other and from an unknown class, whose bias is set so
that texts which only talk about licences stay unknown.  A prediction counts as
confirmed if the paragraph holds most of the sequences of one of the family's
notices, and most of those that set the notice apart from related licences.  Blank lines end paragraphs.  As many texts have a paragraph on each line
instead, every line is judged by itself too.  The model is a small table; scanning is
joins, sums and rankings only.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common notices of each licence family.
NOTICES = {
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC BY-NC-ND": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC BY-NC-SA": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
#: Sentences with the words of notices that grant nothing.
UNLICENSED = [
    "You need a license to drive a car in this country.",
    "The general public was not admitted to the free software fair.",
    "This work is under review and the terms of the contract are open.",
    "Version 2.0 of the report was released under the old name.",
    "The license fee for the mobile radio service is due in March.",
    "A copy of the letter was sent to the public library.",
    "The Free Software Foundation published a report on the general public.",
    "Creative Commons is an organisation with an international board.",
    "Students compared the Apache License with the MIT License in class.",
    "Permission to enter the building is granted to any person with a pass.",
    "The library is open to the general public, free of charge.",
    "All rights reserved. No part of this work may be copied without permission.",
]
BREAKS = "[^a-z0-9]+"
STEP = 1000
FAMILIES = [*NOTICES, "unknown"]


def sequences(text: str) -> set[str]:
    """The distinct two- and three-word sequences of a text."""
    words = [word for word in re.split(BREAKS, text.lower()) if word]
    return {" ".join(words[i : i + n]) for n in (2, 3) for i in range(len(words) - n + 1)}


def telling(family: str, notice: str) -> set[str]:
    """The sequences of a family's notice that no other family's notices have."""
    others = [sequences(other) for name, notices in NOTICES.items() if name != family for other in notices]
    return sequences(notice).difference(*others)


@lru_cache(maxsize=1)
def train() -> tuple[list[str], np.ndarray, np.ndarray]:
    """The sequences known, their weight for each family, and the families' biases."""
    draw = np.random.default_rng(10)
    rows, labels = [], []
    for family, notices in NOTICES.items():
        for notice in notices:
            for _ in range(40):  # notices with words missing, as in edited or cut copies
                words = notice.split()
                kept = draw.random(len(words)) > draw.choice([0, 0.05, 0.15])
                rows.append(sequences(" ".join(w for w, k in zip(words, kept, strict=True) if k)))
                labels.append(FAMILIES.index(family))
    everything = [n for notices in NOTICES.values() for n in notices]
    for text in [*UNLICENSED * 20, *everything * 10]:
        words = text.split()
        mixed = text if text in UNLICENSED else " ".join(draw.permutation(words))
        rows.append(sequences(mixed))
        labels.append(len(FAMILIES) - 1)
    known = sorted(set().union(*map(sequences, [*everything, *UNLICENSED])))
    place = {s: i for i, s in enumerate(known)}
    x = np.zeros((len(rows), len(known)))
    for i, row in enumerate(rows):
        x[i, [place[s] for s in row if s in place]] = 1
    y = np.eye(len(FAMILIES))[labels]
    weights, bias = np.zeros((len(known), len(FAMILIES))), np.zeros(len(FAMILIES))
    for _ in range(400):
        odds = x @ weights + bias
        share = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = share / share.sum(axis=1, keepdims=True) - y
        weights -= 0.5 * (x.T @ error / len(x) * 4 + 1e-3 * weights)
        bias -= 0.5 * error.mean(axis=0)
    # Calibrate: the unknown class lies halfway between the weakest whole notice and the strongest other text.
    odds = x @ weights + bias
    lead = odds[:, :-1].max(axis=1) - odds[:, -1]
    unknown = y[:, -1] == 1
    bias[-1] += (np.quantile(lead[~unknown], 0.05) + np.quantile(lead[unknown], 0.995)) / 2
    return known, weights, bias


def word_sequences(words: Column, first: Column) -> Column:
    """The two- and three-word sequences that begin at the ``first`` words of an array; the last ones can be shorter."""
    runs = F.arrays_zip(*[F.slice(words, F.lit(n + 1), first).alias(name) for n, name in enumerate("abc")])
    pairs = F.transform(runs, lambda run: F.concat_ws(" ", run["a"], run["b"]))
    triples = F.transform(runs, lambda run: F.concat_ws(" ", run["a"], run["b"], run["c"]))
    return F.concat(pairs, triples)


def lines_of(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Each line of each text: ``key``, ``form`` (the text's hash), ``line``, its ``words`` and the two after it, ``own`` (how many are its).

    No words follow across a blank line, which is one without letters a to z and digits.
    """
    split = F.transform(F.split(F.lower(docs[text]), "\n"), lambda line: F.array_remove(F.split(line, BREAKS), ""))
    texts = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("form"), split.alias("lines"))
    count = F.when(F.size("lines") > 0, F.size("lines")).otherwise(0)
    near = F.arrays_zip(*[F.slice("lines", F.lit(n + 1), count).alias(name) for n, name in enumerate("abc")])
    lines = texts.select("key", "form", F.posexplode(near).alias("line", "near"))
    none = F.array().cast("array<string>")
    then = F.when(F.size("near.b") > 0, F.concat("near.b", F.coalesce("near.c", none))).otherwise(none)
    own = F.size("near.a")
    words = F.when(own > 0, F.concat("near.a", F.slice(then, 1, 2))).otherwise(none)
    return lines.select("key", "form", "line", words.alias("words"), own.alias("own"))


def find_licences(docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = 0.6) -> DataFrame:
    """One row per licence notice: the key, ``paragraph`` (the line where it begins, from 0), ``family``, ``probability``, ``confirmed``.

    ``confirmed`` means that the line or paragraph has at least ``least`` of the word
    sequences of one of the family's notices, and of those that no other family's have.  Lines that hold a whole notice each count.
    Otherwise a family counts once for a paragraph: as a notice wrapped over its lines,
    which begins with the paragraph, or else as its likeliest line.  Null and empty texts
    have none; equal rows are scanned as one, and other columns are left out.
    """
    known, weights, bias = train()
    notices = [(family, sequences(notice), telling(family, notice)) for family, texts in NOTICES.items() for notice in texts]
    # One number counts both: every sequence adds one, a telling one ``STEP`` more.
    model = [
        (s, *map(float, weights[i]), *((s in every) + STEP * (s in own) for _, every, own in notices)) for i, s in enumerate(known)
    ]
    odds, held = [f"odds{i}" for i in range(len(FAMILIES))], [f"held{i}" for i in range(len(notices))]
    schema = ", ".join(["sequence string", *(f"{c} double" for c in odds), *(f"{c} int" for c in held)])
    table = docs.sparkSession.createDataFrame(model, schema)

    # A blank line gives one empty sequence, by which later lines know where their paragraph begins.
    sequence = F.when(F.col("own") > 0, word_sequences(F.col("words"), F.col("own"))).otherwise(F.array(F.lit("")))
    found = lines_of(docs, text, key).select("key", "form", "line", F.explode(sequence).alias("sequence"))
    # The model's sequences alone go on.
    marks = table.select("sequence").union(docs.sparkSession.createDataFrame([("",)], "sequence string"))
    found = found.join(F.broadcast(marks), "sequence", "left_semi")
    before = Window.partitionBy("key", "form").orderBy("line")
    start = F.coalesce(F.max(F.when(F.col("sequence") == "", F.col("line") + 1)).over(before), F.lit(0))
    found = found.withColumn("start", start).where("sequence <> ''")
    units = F.array(*[F.struct(F.lit(whole).alias("whole"), F.col(at).alias("paragraph")) for whole, at in ((False, "line"), (True, "start"))])
    # Each sequence counts once for a line and once for a paragraph, also if its row is repeated.
    found = found.select("key", "form", "start", "sequence", F.inline(units)).distinct()
    unit = ["key", "form", "start", "whole", "paragraph"]
    totals = F.array(*[F.sum(c) + float(b) for c, b in zip(odds, bias, strict=True)])
    scored = found.join(F.broadcast(table), "sequence").groupBy(unit).agg(totals.alias("odds"), F.array(*map(F.sum, held)).alias("held"))
    best = F.array_max("odds")
    family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("odds", best).cast("int"))
    share = 1 / F.aggregate("odds", F.lit(0.0), lambda total, one: total + F.exp(one - best))
    # How many sequences of each notice it takes, of all and of the telling ones.
    needed = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(least * len(e)).alias("all"), F.lit(least * len(o)).alias("own")) for n, e, o in notices])
    met = F.zip_with(needed, "held", lambda n, h: F.when((h % STEP >= n["all"]) & (F.floor(h / STEP) >= n["own"]), n["name"]))
    judged = scored.select(*unit, family.alias("family"), share.alias("probability"), met.alias("notices"))
    judged = judged.where(F.col("family") != "unknown")
    judged = judged.withColumn("confirmed", F.coalesce(F.array_contains("notices", F.col("family")), F.lit(False)))
    # Whole notices on a line come first, then wrapped ones, likely lines, and likely paragraphs without any of these.
    rank = F.when(F.col("confirmed"), F.when(F.col("whole"), 2).otherwise(3)).otherwise(F.when(F.col("whole"), 0).otherwise(1))
    judged = judged.withColumn("rank", rank)
    paragraph = Window.partitionBy("key", "form", "start")
    alike = Window.partitionBy("key", "form", "start", "family").orderBy(F.desc("rank"), F.desc("probability"), "paragraph")
    judged = judged.withColumns({"best": F.max("rank").over(paragraph), "place": F.row_number().over(alike)})
    counted = judged.where("rank = 3 or place = 1 and (rank > 0 or best = 0)")
    return counted.select(F.col("key").alias(key), "paragraph", "family", "probability", "confirmed")
