"""Licence notices in texts, and what the licences named there allow.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass over a
text's words. The expression after a tag, such as ``MIT or (GPL-2.0 with Classpath-exception-2.0)``,
is read by a shunting-yard parser: ``or`` leaves the freer side, ``and`` adds both up, and
``with`` eases a licence by an exception.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isoterma.llm.words import text_bytes

#: Notices that every scan looks for, as lower-case words, with their labels.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Further notices with their labels.
OTHER_NOTICES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}

#: The words of the tag that stands before a licence expression.
TAG = "spdx license identifier"

#: How far each licence restricts reuse, from 0 (not at all) to 1 (no reuse).
RESTRICTION = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "0bsd": 0.0,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.9,
    "cc-by-nc": 0.9,
    "reserved": 1.0,
}

#: Label and restriction of licences that are not listed.
OTHER, OTHER_RESTRICTION = "other", 0.5

#: How tightly each operator binds.
BINDING = {"or": 1, "and": 2, "with": 3}

#: Characters of text that the automaton takes at once.
PIECE = 1 << 20

_SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_SPACES = re.compile(rb"  +")
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_TOKEN = re.compile(r"[ \t]*:?[ \t]*([()]|[a-z0-9.+-]*[a-z0-9+])")

PLACES = "array<struct<phrase string, start bigint>>"
TERMS = "array<struct<expression string, labels array<string>, restriction double>>"


class Terms(NamedTuple):
    labels: frozenset[str]
    restriction: float


def licence_terms(name: str) -> Terms:
    """Terms of one licence by its lower-case identifier; versions and suffixes after the known part don't matter."""
    known = name.rstrip("+")
    while known and known not in RESTRICTION:
        known = known.rpartition("-")[0]
    return Terms(frozenset([known or OTHER]), RESTRICTION.get(known, OTHER_RESTRICTION))


def _combined(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "or":
        return min(left, right, key=lambda t: t.restriction)
    if operator == "and":
        return Terms(left.labels | right.labels, max(left.restriction, right.restriction))
    return Terms(left.labels, left.restriction / 2)


def evaluate(text: str) -> tuple[str, Terms] | None:
    """The licence expression at the start of a lower-case text, and its terms.

    It ends where the grammar does. Open brackets are closed there, and an operator
    that lacks its right side is left out. None if no licence is named.
    """
    values: list[Terms] = []
    waiting: list[str] = []
    opened, end, operand = 0, 0, True

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append(_combined(operator, left, right))

    at = 0
    while found := _TOKEN.match(text, at):
        token, at = found[1], found.end()
        if operand and token == "(":
            waiting.append(token)
            opened += 1
        elif operand and token != ")" and token not in BINDING:
            values.append(licence_terms(token))
            operand, end = False, at
        elif not operand and token in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[token]:
                apply()
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and opened:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
            opened, end = opened - 1, at
        else:
            break
    if not values:
        return None
    if operand:
        while waiting[-1] == "(":
            waiting.pop()
        waiting.pop()
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return text[:end].lstrip(" \t:"), values[0]


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase.encode().decode('latin-1')} ", (phrase, phrase.count(" ") + 1))
    automaton.make_automaton()
    return automaton


def find_phrases(text: bytes, phrases: tuple[str, ...]) -> tuple[int, list[tuple[str, int]]]:
    """Number of words of a lower-case text, and each place of a phrase as the number of its first word."""
    words = b" " + _SPACES.sub(b" ", text.translate(_SEPARATORS)).strip(b" ") + b" "
    if len(words) == 2:
        return 0, []
    search, places = _automaton(phrases).iter(""), []
    before, counted = 0, 0
    for at in range(0, len(words), PIECE):
        search.set(words[at : at + PIECE].decode("latin-1"))
        for end, (phrase, length) in search:
            before, counted = before + words.count(b" ", counted, end), end
            places.append((phrase, before - length))
    return words.count(b" ") - 1, places


def tagged_terms(text: bytes, tags: list[int]) -> Iterator[tuple[str, Terms]]:
    """The expressions that follow the tags whose first words have these numbers."""
    ends = {first + TAG.count(" ") for first in tags}
    for i, word in enumerate(_WORD.finditer(text)):
        if i in ends:
            line = text.find(b"\n", word.end())
            rest = text[word.end() : line if line >= 0 else len(text)]
            if found := evaluate(rest.decode("utf-8", "replace")):
                yield found


def _scan(phrases: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, terms = [], [], []
            for text in text_bytes(batch["text"]):
                lower = text.lower()
                count, found = find_phrases(lower, phrases)
                tags = [start for phrase, start in found if phrase == TAG]
                counts.append(count)
                places.append([{"phrase": phrase, "start": start} for phrase, start in found if phrase != TAG])
                terms.append(
                    [{"expression": e, "labels": sorted(t.labels), "restriction": t.restriction} for e, t in tagged_terms(lower, tags)] if tags else []
                )
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(counts, pa.int64()),
                    pa.array(places, pa.list_(pa.struct([("phrase", pa.string()), ("start", pa.int64())]))),
                    pa.array(terms, pa.list_(pa.struct([("expression", pa.string()), ("labels", pa.list_(pa.string())), ("restriction", pa.float64())]))),
                ],
                names=["doc_id", "n_words", "places", "terms"],
            )

    return run


def licence_notices(docs: DataFrame, notices: dict[str, str] = BASE_NOTICES | OTHER_NOTICES) -> DataFrame:
    """``(doc_id, n_words, places, terms)``: every notice and licence expression of each text.

    Words are runs of digits, a-z and non-ASCII characters, after A-Z are lower-cased. ``places`` has each
    place where a phrase's words stand one after another, with the number of its first word from 0. ``terms`` has
    each tagged expression with its labels and restriction. Null and empty texts have none; repeated rows are
    scanned each; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan((*sorted(notices), TAG)), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, places {PLACES}, terms {TERMS}"
    )


def _joined(labels: Column) -> Column:
    return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of each document of the ``documents`` table.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the base notices, ``labels`` of all
    notices and expressions. ``score`` is the strictest restriction found, 0 if there is none.
    """
    notices = BASE_NOTICES | OTHER_NOTICES
    labels = F.create_map(*[F.lit(x) for pair in notices.items() for x in pair])
    restrictions = F.create_map(*[F.lit(x) for pair in RESTRICTION.items() for x in pair])
    found = licence_notices(spark.read.parquet(f"{tables}/documents.parquet"), notices)
    base = F.filter("places", lambda p: p["phrase"].isin(list(BASE_NOTICES)))
    named = F.transform("places", lambda p: labels[p["phrase"]])
    found = found.withColumns({"base": base, "named": named})
    starts = F.transform("base", lambda p: p["start"])
    strictest = F.array_max(F.concat(F.transform("named", lambda x: restrictions[x]), F.transform("terms", lambda t: t["restriction"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _joined(F.transform("base", lambda p: labels[p["phrase"]])).alias("base_labels"),
        _joined(F.concat("named", F.flatten(F.transform("terms", lambda t: t["labels"])))).alias("labels"),
        F.coalesce(strictest, F.lit(0.0)).alias("score"),
    )
