"""Licence notices in texts: known phrases, and blocks that contain a notice template.

A phrase counts where its words stand next to each other. Notices that are worded
or wrapped differently are found by an exact set-similarity join between text
blocks and templates: a block is a window of twice the longest template's words,
and windows overlap by half, so every notice lies whole in one. A template is
found where a block contains at least a given share of its distinct words.

The words of all templates are ordered by how many texts have them, rarest first,
and both sides keep their words in that order. Three filters then spare nearly all
comparisons without losing a match:

- length: a block needs as many template words as the overlap asked for;
- prefix: both sides share one of their rarest words;
- position: from the first shared word on, both sides have enough words left.

Templates are a short list, so they travel with the query. Texts are never
shuffled, and everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence outright, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Opening sentences of public licence notices, and their labels.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "licensed under the Creative Commons Attribution NonCommercial License"),
    ("cc-by-sa", "licensed under the Creative Commons Attribution ShareAlike License"),
)
LEAST_SHARE = 0.9

# Everything but figures, letters and what lies beyond ASCII, once A-Z are lower-cased.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_PLACES = "array<struct<label:string,place:struct<n:long,first:long,last:long>>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spaced(text: Column) -> Column:
    """The words of a text with one blank before and after each."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(lower, F.lit("")), F.lit(" ")),
                            _GAPS, " ")


def _blanks(value: Column) -> Column:
    return F.char_length(value) - F.char_length(F.replace(value, F.lit(" "), F.lit("")))


def _words(spaced: Column) -> Column:
    inner = F.trim(spaced)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, " "))


def _phrase_places(spaced: Column, phrase: str) -> Column:
    """How often a phrase stands in a text, and the first and last word it starts at."""
    # Cut before each place; the mark in front lets a place at the very start count too.
    parts = F.split(F.concat(F.lit("."), spaced), f"(?= {phrase} )")
    places = _let(parts, lambda p: F.struct(
        (F.size(p) - 1).alias("n"), _blanks(F.element_at(p, 1)).alias("first"),
        (_blanks(spaced) - _blanks(F.element_at(p, -1))).alias("last")))
    return F.when(spaced.contains(f" {phrase} "), places)


def template_words(text: str) -> list[str]:
    """The words of a template, repeats included."""
    return [w for w in re.split(_GAPS, text.lower()) if w]


def by_rarity(df: DataFrame, words: set[str], text_col: str = "text") -> list[str]:
    """``words`` ordered by the number of texts in ``df`` that have them, rarest first."""
    wanted = F.array(*map(F.lit, sorted(words))).cast("array<string>")
    found = df.select(F.explode(F.array_intersect(
        wanted, _words(_spaced(F.col(f"`{text_col}`"))))).alias("word"))
    texts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return sorted(words, key=lambda w: (texts.get(w, 0), w))


def contained_share(blocks: Column, template: list[str], least_share: float) -> Column:
    """The largest share of ``template`` in one of the blocks, null below ``least_share``.

    The template's words are distinct; they and those of each block stand in one common order.
    """
    size = len(template)
    overlap = math.ceil(least_share * size - 1e-9)
    whole = F.array(*map(F.lit, template))
    rarest = F.array(*map(F.lit, template[:size - overlap + 1]))

    def enough_left(block: Column) -> Column:
        shared = F.array_intersect(rarest, F.slice(block, F.lit(1), F.size(block) - overlap + 1))
        return F.when(F.size(shared) > 0, _let(F.get(shared, 0), lambda word: 1 + F.least(
            size - F.array_position(whole, word),
            F.size(block) - F.array_position(block, word)) >= overlap)).otherwise(False)

    likely = F.filter(F.filter(blocks, lambda b: F.size(b) >= overlap), enough_left)
    most = F.array_max(F.transform(likely, lambda b: F.size(F.array_intersect(whole, b))))
    return F.when(most >= overlap, most / size)


def with_licences(df: DataFrame, text_col: str = "text", phrases: dict[str, str] | None = None,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """``df`` with a struct ``licences`` for each text.

    Its fields: ``n_words``; ``n_base``, the places of all phrases; ``first_word``
    and ``last_word``, the first and last word (from 0) at which a phrase starts,
    null without one; ``base_labels``, those of the phrases, and ``labels``, also
    those of templates, both distinct and sorted; ``score``, the largest share of a
    template found, 1 with a phrase and 0 with neither.

    A null text is empty: no words and no labels. Texts of any length are read
    whole. Rows, repeated ones too, and other columns stay (an earlier
    ``licences`` is replaced). An empty table gives an empty one.
    """
    phrases = PHRASES if phrases is None else phrases
    parsed = [(label, template_words(text)) for label, text in templates]
    order = by_rarity(df, {w for _, words in parsed for w in words}, text_col)
    longest = max((len(words) for _, words in parsed), default=1)
    known = F.array(*map(F.lit, order)).cast("array<string>")

    def blocks(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(longest))
        return F.transform(starts, lambda at: F.array_intersect(
            known, F.slice(words, at, F.lit(2 * longest))))

    def scan(spaced: Column) -> Column:
        places = [(label, _phrase_places(spaced, " ".join(template_words(phrase))))
                  for phrase, label in phrases.items()]
        shares = _let(_words(spaced), lambda words: _let(blocks(words), lambda found: F.array(*[
            F.struct(F.lit(label).alias("label"), contained_share(
                found, [w for w in order if w in words_of], least_share).alias("share"))
            for label, words_of in parsed]).cast("array<struct<label:string,share:double>>")))
        return F.struct((_blanks(spaced) - 1).alias("n_words"),
                        F.array(*[F.struct(F.lit(label).alias("label"), place.alias("place"))
                                  for label, place in places]).cast(_PLACES).alias("places"),
                        shares.alias("shares"))

    def result(found: Column) -> Column:
        base = F.filter(found["places"], lambda p: p["place"].isNotNull())
        similar = F.filter(found["shares"], lambda s: s["share"].isNotNull())

        def labels(entries: Column) -> Column:
            return F.array_sort(F.array_distinct(F.transform(entries, lambda e: e["label"])))

        def place(name: str) -> Column:
            return F.transform(base, lambda p: p["place"][name])

        return F.struct(
            found["n_words"].cast("long").alias("n_words"),
            F.aggregate(place("n"), F.lit(0).cast("long"), lambda a, b: a + b).alias("n_base"),
            F.array_min(place("first")).alias("first_word"),
            F.array_max(place("last")).alias("last_word"),
            labels(base).alias("base_labels"),
            F.array_sort(F.array_union(labels(base), labels(similar))).alias("labels"),
            F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform(
                similar, lambda s: s["share"])), F.lit(0.0))).alias("score"))

    return df.withColumn("licences", _let(_let(_spaced(F.col(f"`{text_col}`")), scan), result))
