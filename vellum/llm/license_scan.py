"""License mentions in texts, found by diagonal voting.

Every run of ``GRAM`` words in a text is hashed and joined to the same runs in the
templates.  A hit at word i of the text and word j of a template votes for the
diagonal i - j, where the template would begin, if both words are indeed the same.
A short phrase counts where its diagonal has all votes, which means that its words
stand there one after another.  For notices and whole license texts, diagonals a few
words apart are merged, as words may be missing or added, and the merged span counts
if enough of the template's word runs were found in it, each counted once.  Versions
of one license are told apart: where several templates claim the same place, the one
with the most runs found, less those missing, is kept.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z.
Null, empty and wordless texts have no labels and score 0; repeated rows are each
reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.operators.enrich import broadcast_if_small

GRAM = 3
DRIFT = 4
SHARE = 0.6

# Phrases that name a license outright.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening sentences of published license notices, recognised with small changes.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This work is licensed under a Creative Commons Attribution NonCommercial": "cc-by-nc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
}


def _words(text: Column) -> Column:
    # The Kelvin sign and the dotted I are the only other characters whose small letters begin with an ASCII letter.
    plain = F.replace(F.replace(text, F.lit("K"), F.lit("ä")), F.lit("İ"), F.lit("ä"))
    return F.regexp_extract_all(F.lower(plain), F.lit(r"([0-9a-z\x{80}-\x{10FFFF}]+)"), F.lit(1))


def _grams(words: str) -> Column:
    """A hash for each run of ``GRAM`` words, and the first of them."""
    runs = F.sequence(F.lit(1), F.size(words) - (GRAM - 1))
    hashes = F.transform(runs, lambda i: F.struct(F.xxhash64(*[F.get(F.col(words), i + (k - 1)) for k in range(GRAM)]).alias("gram"), F.get(F.col(words), i - 1).alias("word")))
    return F.when(F.size(words) >= GRAM, hashes)


def _listed(spark: SparkSession, texts: dict[str, str]) -> DataFrame:
    rows = [F.struct(F.lit(text).alias("text"), F.lit(label).alias("label")) for text, label in texts.items()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def templates(spark: SparkSession, licenses: DataFrame | None = None) -> DataFrame:
    """One row for each word run of each phrase and of each license text, or of ``NOTICES``."""
    phrases = _listed(spark, PHRASES).withColumn("whole", F.lit(True))
    longer = (_listed(spark, NOTICES) if licenses is None else licenses.select("text", "label").dropna().distinct()).withColumn("whole", F.lit(False))
    listed = phrases.unionByName(longer).select(F.xxhash64("text", "label", "whole").alias("template"), "label", "whole", _words(F.col("text")).alias("words"))
    hashed = listed.withColumn("grams", _grams("words")).withColumn("needed", F.size("grams"))
    return hashed.select("template", "label", "whole", "needed", F.posexplode("grams").alias("place", "_g")).select("*", "_g.gram", F.col("_g.word").alias("expected")).drop("_g")


def _best_readings(spans: DataFrame) -> DataFrame:
    """Add ``kept``: false for all but the best of the templates that claim one place.

    A span that begins in the first half of an earlier one reads the same place.
    """
    notice = F.col("good") & ~F.col("whole")
    in_order = Window.partitionBy("row").orderBy("start", "template")
    reach = F.max(F.when(notice, F.col("start") + F.col("needed") / 2)).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = notice & (F.col("start") >= F.coalesce(reach, F.lit(float("-inf"))))
    placed = spans.withColumn("_new", begins.cast("int")).withColumn("_place", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    reading = F.struct(2 * F.col("found") - F.col("needed"), -F.col("start"), F.col("template"))
    best = F.max(F.when(notice, reading)).over(Window.partitionBy("row", "_place"))
    return placed.withColumn("kept", F.col("good") & (F.col("whole") | (reading == best)))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", licenses: DataFrame | None = None) -> DataFrame:
    """One row for each row of ``docs``: the key, ``n_words`` and the ``spans`` found.

    ``licenses`` has the ``text`` and ``label`` of notices or whole licenses to look for in
    place of ``NOTICES``; rows with a null, and texts of under ``GRAM`` words, find nothing.
    A span has its label, the first word found in it, whether it is a whole phrase, and the
    share of the template's word runs that it holds.
    """
    rows = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), _words(F.coalesce(F.col(text), F.lit(""))).alias("words"))
    grams = rows.select("key", "row", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(_grams("words")).alias("at", "_g"))
    looked_up = templates(docs.sparkSession, licenses)
    looked_up = F.broadcast(looked_up) if licenses is None else broadcast_if_small(looked_up)
    grams = grams.select("key", "row", "n_words", "at", F.col("_g.gram").alias("gram"), F.col("_g.word").alias("word"))
    hits = grams.join(looked_up, (grams["gram"] == looked_up["gram"]) & (F.col("word") == F.col("expected")), "left")
    # Runs of words without a hit fall together here, before anything is shuffled.  The places
    # found in a template are kept as bits, 64 to a number, so that none counts twice.
    template = ["row", "key", "n_words", "template", "label", "whole", "needed"]
    block, bit = F.floor(F.col("place") / 64).alias("block"), F.expr("shiftleft(1L, place % 64)")
    votes = hits.groupBy(*template, (F.col("at") - F.col("place")).alias("diagonal"), block).agg(F.bit_or(bit).alias("places"), F.min("at").alias("start"))
    near = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > F.when(F.col("whole"), 0).otherwise(DRIFT), F.lit(True))
    merged = votes.withColumn("_new", apart.cast("int")).withColumn("span", F.sum("_new").over(near))
    blocks = merged.groupBy(*template, "span", "block").agg(F.bit_or("places").alias("places"), F.min("start").alias("start"))
    spans = blocks.groupBy(*template, "span").agg(F.min("start").cast("long").alias("start"), F.sum(F.bit_count("places")).alias("found"))
    share = F.col("found") / F.col("needed")
    good = F.coalesce(share >= F.when(F.col("whole"), F.lit(1.0)).otherwise(F.lit(SHARE)), F.lit(False))
    kept = _best_readings(spans.withColumns({"share": share, "good": good}))
    return kept.groupBy("row", "key", "n_words").agg(F.collect_list(F.when(F.col("kept"), F.struct("label", "start", "whole", "share"))).alias("spans")).drop("row")


def license_scan_query(spark: SparkSession, base: str) -> DataFrame:
    """License mentions of every document."""
    found = scan_licenses(spark.read.parquet(f"{base}/documents.parquet"))
    phrases = F.filter("spans", lambda s: s["whole"])
    starts = F.transform(phrases, lambda s: s["start"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        F.col("key").alias("doc_id"), "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
