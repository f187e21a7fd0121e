"""License notices in texts, found by their rarest words.

Notices share most of their words with ordinary writing, but each has a few that
the corpus hardly uses.  Only a text with such a word is looked at further: the
word's place there and in the notice gives an alignment, on which a mandatory
phrase must stand word for word.  Everything runs on Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What stands between words once a text is in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rarest words looked up per notice.
RARE_WORDS = 2
#: Words behind a phrase among which its version is looked for, as in "either version 3 of the License".
VERSION_WITHIN = 6


@dataclass(frozen=True)
class Notice:
    """Words of a license notice, and the phrase in it that has to be there.

    ``version``, if given, has to stand among the ``VERSION_WITHIN`` words behind the phrase.
    """

    label: str
    text: str
    phrase: str
    version: str = ""

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def phrase_at(self) -> int:
        size = len(self.phrase.split())
        return next(i for i in range(len(self.words)) if self.words[i : i + size] == self.phrase.split())


#: Phrases that name a license by themselves.
NAMES = (
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
)


def _header(label: str, family: str, version: str) -> Notice:
    """The notice that source files under a GNU license carry at their top."""
    text = f"gnu {family} public license as published by the free software foundation"
    return Notice(label, text, text, version)


#: Headers of source files. Version 2 of the lesser license was first called the library license.
HEADERS = (
    _header("gpl-2", "general", "version 2"),
    _header("gpl-3", "general", "version 3"),
    _header("lgpl-2", "library general", "version 2"),
    _header("lgpl-2", "lesser general", "version 2 of"),
    _header("lgpl-2.1", "lesser general", "version 2 1"),
    _header("lgpl-3", "lesser general", "version 3"),
    _header("agpl-3", "affero general", "version 3"),
)
#: Identifiers that stand behind "SPDX-License-Identifier:", in words, and their labels.
IDENTIFIERS = {
    "mit": "mit",
    "apache 2 0": "apache-2",
    "gpl 2 0": "gpl-2",
    "gpl 3 0": "gpl-3",
    "lgpl 2 1": "lgpl-2.1",
    "lgpl 3 0": "lgpl-3",
    "agpl 3 0": "agpl-3",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "isc": "isc",
    "mpl 2 0": "mpl-2",
    "bsl 1 0": "boost",
    "cc by 4 0": "cc-by",
    "cc by sa 4 0": "cc-by-sa",
    "cc0 1 0": "cc0",
}
#: Short names in one word.
SHORT_NAMES = {"gplv2": "gpl-2", "gplv3": "gpl-3", "lgplv3": "lgpl-3", "agplv3": "agpl-3"}


def _phrase(label: str, phrase: str) -> Notice:
    return Notice(label, phrase, phrase)


#: Usual notices of common licenses.
NOTICES = (
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files",
        "to any person obtaining a copy of this software and associated documentation files",
    ),
    Notice(
        "boost",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"
        " and accompanying documentation covered by this license",
        "to any person or organization obtaining a copy of the software and accompanying documentation",
    ),
    Notice(
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance"
        " with the license",
        "the apache license version 2",
    ),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice(
        "lgpl-2.1",
        "under the gnu lesser general public license version 2 1",
        "gnu lesser general public license version 2 1",
    ),
    Notice(
        "lgpl-3",
        "under the gnu lesser general public license version 3",
        "gnu lesser general public license version 3",
    ),
    Notice(
        "agpl-3",
        "under the gnu affero general public license version 3",
        "gnu affero general public license version 3",
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted",
        "copy modify and or distribute this software",
    ),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc0", "dedicated to the public domain under cc0 1 0", "cc0 1 0"),
    *(_phrase(label, f"spdx license identifier {name}") for name, label in IDENTIFIERS.items()),
    *(_phrase(label, name) for name, label in SHORT_NAMES.items()),
    *HEADERS,
)


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS), "")


def _literals(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def rare_words(worded: DataFrame, notices: tuple[Notice, ...], most: int = RARE_WORDS) -> dict[Notice, list[str]]:
    """The words of each notice's phrase that fewest texts have, counted over all texts.

    The phrase has to be there as a whole, so whichever of its words are looked up,
    the same places are found: a text's labels don't depend on other texts.
    """
    vocabulary = sorted({w for n in notices for w in n.phrase.split()})
    found = worded.select(F.explode(F.array_intersect("_words", _literals(vocabulary))).alias("word"))
    frequency = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return {n: sorted(set(n.phrase.split()), key=lambda w: (frequency.get(w, 0), w))[:most] for n in notices}


def _alignments(notice: Notice, rare: list[str]) -> Column:
    """Where the notice would have to start for its rare words to be in place, if its phrase stands there."""

    def starts_for(word: str) -> Column:
        places = (notice.phrase_at + i for i, w in enumerate(notice.phrase.split()) if w == word)
        return F.flatten(F.array(*(F.transform(F.filter("_hits", _has_word(word)), _minus(p)) for p in places)))

    starts = F.array_distinct(reduce(F.array_intersect, map(starts_for, rare)))
    phrase = notice.phrase.split()

    def stands(start: Column) -> Column:
        there = reduce(
            Column.__and__,
            (F.get("_words", start + notice.phrase_at + i).eqNullSafe(F.lit(w)) for i, w in enumerate(phrase)),
        )
        if not notice.version:
            return there
        behind = F.slice("_words", start + notice.phrase_at + len(phrase) + 1, VERSION_WITHIN)
        return there & F.concat(F.lit(" "), F.array_join(behind, " "), F.lit(" ")).contains(f" {notice.version} ")

    return F.filter(starts, stands)


def _has_word(word: str):
    return lambda hit: hit["word"] == word


def _minus(place: int):
    return lambda hit: hit["at"] - place


def _agreement(notice: Notice, starts: Column) -> Column:
    """Highest share of the notice's words that stand in place at one of the alignments."""
    words = notice.words

    def share(start: Column) -> Column:
        in_place = (F.get("_words", start + i).eqNullSafe(F.lit(w)).cast("int") for i, w in enumerate(words))
        return reduce(Column.__add__, in_place) / len(words)

    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def scan_licenses(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Licenses named in each whole text.

    Returns the ``keep`` columns with n_words, n_base (places where a license is
    named), first_word and last_word (smallest and largest of these, words from
    0), base_labels (licenses named), labels (with those whose notice was found)
    and score (share of the best notice that is there).  A null or empty text has
    no words and no labels.  Repeated rows are kept; other input columns are not.
    """
    worded = docs.select(*keep, _words(text).alias("_words"))
    rare = rare_words(worded, NAMES + NOTICES)
    looked_up = sorted({w for words in rare.values() for w in words})
    hits = F.when(
        F.arrays_overlap("_words", _literals(looked_up)),
        F.filter(
            F.transform("_words", lambda word, at: F.struct(word.alias("word"), at.alias("at"))),
            lambda hit: hit["word"].isin(looked_up),
        ),
    )
    found = {n: f"_starts{i}" for i, n in enumerate(NAMES + NOTICES)}
    with_hits = worded.withColumn("_hits", hits)
    aligned = with_hits.select(
        *keep, "_words", *(F.when(F.col("_hits").isNotNull(), _alignments(n, rare[n])).alias(c) for n, c in found.items())
    )
    places = F.flatten(F.array(*(F.coalesce(found[n], F.array().cast("array<int>")) for n in NAMES)))

    def labels(notices: tuple[Notice, ...]) -> Column:
        there = F.array(*(F.when(F.size(found[n]) > 0, F.lit(n.label)) for n in notices))
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(there))), ",")

    return aligned.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        labels(NAMES).alias("base_labels"),
        labels(NAMES + NOTICES).alias("labels"),
        F.greatest(*(_agreement(n, F.col(c)) for n, c in found.items())).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
