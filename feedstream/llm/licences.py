"""Licence notices in texts.

Texts are cut into overlapping windows of words.  MinHash bands of a window and of
the known notices retrieve the notices it may hold, and the share of a notice's
word runs that the window really has decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.llm.licence_texts import LICENCE_TEXTS
from feedstream.llm.tables import saved
from feedstream.llm.text import let, run_hashes, words

#: Public licence notices, as their licences ask for them or as they are usually given.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-SA-4.0": ["licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3"],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
SHINGLE = 5
CONTAINED = 0.8
#: A notice of n word runs is looked for in windows of at most 4n, so they share at
#: least 0.19 of their runs if 0.8 of the notice is there.  With bands of one minimum
#: each, they meet in none with a probability of at most 0.81^64, or about 10^-6.
BANDS = 64


def _minima(runs: Column) -> Column:
    """The smallest value of the runs' hashes under each of ``BANDS`` hash functions."""
    return let(runs, lambda r: F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(F.transform(r, lambda x: F.xxhash64(x, band)))
    ))


def _merged(spans: Column) -> Column:
    """Sorted spans, with those that overlap as one."""
    kind = "array<struct<start:bigint,end:bigint>>"

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        overlap = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] > span["start"])
        return F.when(overlap, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(wider))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(spans, F.array().cast(kind), add)


def _retrieval(df: DataFrame, *keep: str) -> DataFrame:
    return df.select(*keep, "size", F.posexplode(_minima(F.col("runs"))).alias("band", "minimum"))


def known_notices(spark: SparkSession) -> DataFrame:
    """``licence`` and ``notice`` of the notices and whole licences that come with the library."""
    rows = [(k, t) for k, texts in NOTICES.items() for t in texts]
    return spark.createDataFrame([*rows, *LICENCE_TEXTS.items()], "licence string, notice string")


def licence_notices(docs: DataFrame, notices: DataFrame | None = None, contained: float = CONTAINED) -> DataFrame:
    """Which licences each text names, and where.

    ``docs`` needs ``doc_id`` and ``text``; ``notices`` has ``licence`` and ``notice``, a
    sentence or a whole licence (``known_notices`` if not given; ``read_licence_texts``
    reads a folder).  A notice is found where a window has at
    least ``contained`` of its runs of five words, whatever their case and
    punctuation, among them one that tells it from each similar notice of another
    licence; notices of fewer than five words are never found.  Returns one row for each row
    of ``docs``: ``doc_id``, ``n_words`` and ``notices``, an array of ``start``,
    ``end`` (in words, end exclusive) and ``licence``, in order.  A null text has none.
    """
    spark = docs.sparkSession
    known = (
        (known_notices(spark) if notices is None else notices.select("licence", "notice"))
        .withColumn("ws", words(F.lower("notice")))
        .where(F.size("ws") >= SHINGLE)
        .withColumn("runs", F.array_distinct(F.slice(run_hashes(F.col("ws"), SHINGLE), F.lit(1), F.size("ws") - SHINGLE + 1)))
        # Windows come in sizes of 2, 4, 8, ... runs and start at every half.
        .withColumn("size", F.pow(F.lit(2), F.ceil(F.log2(F.size("runs").cast("double"))) + 1).cast("int"))
        .drop("ws")
    )
    # Notices may differ in little more than a version.  Where another licence's notice
    # has enough of a notice to pass for it, a run that only this one has must be there.
    others = known.select(F.col("licence").alias("other"), F.col("runs").alias("other_runs"))
    alike = F.size(F.array_intersect("runs", "other_runs")) >= contained * F.size("runs")
    own = F.array_except("runs", "other_runs")
    known = saved(
        known.join(others, (F.col("licence") != F.col("other")) & alike & (F.size(own) > 0), "left")
        .groupBy("licence", "notice", "runs", "size")
        .agg(F.collect_set(F.when(F.col("other").isNotNull(), own)).alias("telling")),
        "notices",
    )
    # As many values as the given notices have runs and sizes.
    vocabulary = [r["run"] for r in known.select(F.explode("runs").alias("run")).distinct().collect()]
    sizes = [r["size"] for r in known.select("size").distinct().collect()]

    texts = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            let(words(F.lower("text")), lambda ws: F.struct(F.size(ws).alias("n"), run_hashes(ws, SHINGLE).alias("runs"))).alias("t"),
        ).select(
            "row",
            "doc_id",
            F.col("t.n").alias("n_words"),
            # A text without any run of a notice can't share a minimum with one.
            F.when(F.arrays_overlap("t.runs", F.lit(vocabulary).cast("array<bigint>")), F.col("t.runs")).alias("runs"),
        ),
        "licence-texts",
    )
    wanted = F.lit(vocabulary).cast("array<bigint>")
    windows = saved(
        reduce(
            DataFrame.unionByName,
            [
                texts.where("runs IS NOT NULL")
                .select("row", "runs", F.explode(F.sequence(F.lit(0), F.size("runs") - 1, F.lit(max(1, n // 2)))).alias("at"))
                .select("row", "at", F.lit(n).alias("size"), F.slice("runs", F.col("at") + 1, F.lit(n)).alias("runs"))
                .where(F.arrays_overlap("runs", wanted))
                for n in sizes
            ],
            spark.createDataFrame([], "row long, at int, size int, runs array<long>"),
        ),
        "licence-windows",
    )
    retrieved = (
        _retrieval(windows, "row", "at")
        .join(_retrieval(known, "licence", "notice"), ["size", "band", "minimum"])
        .select("row", "at", "size", "licence", "notice")
        .distinct()
    )
    shared = F.array_intersect("notice_runs", "runs")
    found = (
        retrieved.join(windows, ["row", "at", "size"])
        .join(known.select("licence", "notice", F.col("runs").alias("notice_runs"), "telling"), ["licence", "notice"])
        .where(F.size(shared) >= contained * F.size("notice_runs"))
        .where(F.forall("telling", lambda own: F.arrays_overlap(own, F.col("runs"))))
        .withColumn("places", F.filter(
            F.transform("runs", lambda x, i: F.when(F.array_contains("notice_runs", x), i)), lambda i: i.isNotNull()
        ))
        .select(
            "row",
            "licence",
            (F.col("at") + F.array_min("places")).cast("long").alias("start"),
            (F.col("at") + F.array_max("places") + SHINGLE).cast("long").alias("end"),
        )
        .groupBy("row", "licence")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
        # Neighbouring windows may each hold most of one notice.
        .select("row", "licence", F.explode(_merged(F.col("spans"))).alias("span"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("span.start", "span.end", "licence"))).alias("notices"))
    )
    return texts.join(found, "row", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("notices", F.array().cast("array<struct<start:bigint,end:bigint,licence:string>>")).alias("notices"),
    )
