"""License notices in documents by diagonal voting.

Every two-word run of every document is joined with the places where it stands in the templates.  A
hit votes for the diagonal "position less place", which is where the template would start.  All
votes on one diagonal mean a word-for-word copy; neighbouring diagonals are merged, because a changed
copy drifts by the words put in or left out.  A merged span counts if enough of its template's runs are
there, within about the template's length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corater.llm.tables import texts
from corater.llm.wordhash import Words, grams, hash_text, slices, words

#: Phrases that are reported wherever their words stand consecutively, by label.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
#: Opening words of public license notices, by label; at most 64 words each.
NOTICES = {
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
           "public license as published by the free software foundation",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
}
RUN = 2
#: Words by which neighbouring diagonals may differ, and the share of a notice's runs that has to be there.
DRIFT, COVERED = 3, 0.75


def template_places(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple]:
    """``template, label, exact, runs, gram, place`` for each two-word run of each template."""
    rows = []
    for k, (label, text, exact) in enumerate([*((n, t, True) for n, t in phrases.items()),
                                              *((n, t, False) for n, t in notices.items())]):
        hashes = hash_text(text)
        if not RUN <= len(hashes) <= 64:
            raise ValueError(f"template {label!r} has {len(hashes)} words; {RUN} to 64 are possible")
        found, _ = grams(Words(hashes, np.array([0, len(hashes)])), RUN)
        rows += [(k, label, exact, len(found), int(g), i) for i, g in enumerate(found.view(np.int64))]
    return rows


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, position, gram`` of all two-word runs; each document also has position -1 with its word count."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for b in batches:
            for part in slices(b.column("text")):
                found = words(part)
                gram, first = grams(found, RUN)
                owner = found.text_of[first] if len(first) else first
                row = np.concatenate([np.arange(len(part)), owner])
                position = np.concatenate([np.full(len(part), -1), first - found.bounds[owner]])
                gram = np.concatenate([found.counts, gram.view(np.int64)])
                yield pa.RecordBatch.from_arrays([b.column("doc_id").take(pa.array(row + part.first)), pa.array(position),
                                                  pa.array(gram)], names=["doc_id", "position", "gram"])

    return texts(docs).mapInArrow(run, f"doc_id {kind}, position long, gram long")


def license_scan(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """License phrases and notices in every whole text.

    Words are runs of letters and digits, ``A-Z`` lower-cased.  One row per document: ``doc_id, n_words``;
    ``n_base``, ``first_word``, ``last_word``: how often the phrases stand word for word, and the smallest
    and largest start (null if nowhere); ``base_labels``: the phrases' labels; ``labels``: these and the
    notices'; ``spans``: label, first word and end of each; ``score``: how much of the best match is there.
    Null texts are empty.
    """
    spark = docs.sparkSession
    templates = F.broadcast(spark.createDataFrame(  # as many rows as the templates have words
        template_places(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices),
        "template int, label string, exact boolean, runs int, gram long, place int"))
    hits = (word_runs(docs).join(templates, "gram", "left").where("template is not null or position = -1")
            .repartition("doc_id"))
    votes = hits.groupBy("doc_id", "template", "label", "exact", "runs", (F.col("position") - F.col("place")).alias("start")).agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"), F.max("position").alias("last"),
        F.max(F.when(F.col("position") == -1, F.col("gram"))).alias("n_words"))
    order = Window.partitionBy("doc_id", "template").orderBy("start")
    apart = F.coalesce(F.col("exact") | (F.col("start") - F.lag("start").over(order) > DRIFT), F.lit(True))
    merged = (votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
              .groupBy("doc_id", "template", "label", "exact", "runs", "span")
              .agg(F.min("start").alias("start"), (F.max("last") + RUN).alias("end"), F.bit_or("places").alias("places"),
                   F.max("n_words").alias("n_words"))
              .withColumn("share", F.bit_count("places") / F.col("runs")))
    phrase = F.col("exact") & (F.col("share") == 1)
    notice = ~F.col("exact") & (F.col("share") >= COVERED) & (F.col("end") - F.col("start") <= 1.5 * F.col("runs") + 2 * DRIFT)
    names = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return merged.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"), names(phrase).alias("base_labels"),
        names(phrase | notice).alias("labels"), F.coalesce(F.max(F.when(phrase | notice, F.col("share"))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(phrase | notice, F.struct("start", "end", "label")))).alias("spans"))
