"""Licence notices in text: phrases by Aho-Corasick, tag expressions by operator precedence."""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame

from schoolpulse.llm.rows import flat_map

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices, which only add labels.
MORE_PHRASES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "isc license": "isc",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "boost software license": "bsl",
    "licensed under the apache license": "apache-2",
    "apache 2 0 license": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu free documentation license": "gfdl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "attribution noncommercial": "cc-by-nc",
    "attribution sharealike": "cc-by-sa",
    "attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "no rights reserved": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: How freely a text under a licence may be reused, from 0 (not at all) to 1.
FREEDOM = {
    "mit": 1.0,
    "apache-2": 1.0,
    "bsd": 1.0,
    "isc": 1.0,
    "bsl": 1.0,
    "public-domain": 1.0,
    "cc-by": 0.9,
    "mpl": 0.7,
    "epl": 0.7,
    "cc-by-sa": 0.6,
    "lgpl": 0.6,
    "gpl": 0.5,
    "gfdl": 0.5,
    "agpl": 0.4,
    "cc-by-nd": 0.2,
    "cc-by-nc": 0.2,
    "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.3
#: Licences whose identifiers go on with a version or variant, as in GPL-2.0-only or BSD-3-Clause.
FAMILIES = (
    "apache", "bsd", "mit", "gpl", "lgpl", "agpl", "gfdl", "mpl", "epl", "bsl", "cc-by", "cc-by-sa", "cc-by-nd", "cc-by-nc",
    "afl", "artistic", "busl", "cddl", "cpl", "ecl", "eupl", "lppl", "ofl", "osl", "php", "psf", "python", "sspl", "upl", "zend", "zpl",
)
#: Identifiers without a version, and those that put a text in the public domain.
SINGLE = {"isc", "zlib", "ncsa", "x11", "curl", "ruby", "vim", "wtfpl", "openssl", "postgresql", "libpng", "ms-pl", "ms-rl"}
PUBLIC_DOMAIN = {"cc0-1.0", "unlicense", "0bsd"}
#: An exception ("gpl-2.0 with classpath-exception-2.0") lifts part of a licence's duties.
EXCEPTION_FREEDOM = 0.2

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TAG_LINE = re.compile(r"spdx-license-identifier\s*:\s*([^\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
#: Bytes to words: A-Z become lower case, other ASCII than letters and digits a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def label_of(identifier: str) -> str | None:
    """The label of a licence identifier such as ``Apache-2.0`` or ``GPL-3.0-only``; None for any other word.

    Identifiers that begin with ``LicenseRef-`` name a licence of the text's own.
    """
    name = identifier.lower().rstrip(".+")
    if name in PUBLIC_DOMAIN:
        return "public-domain"
    if name in SINGLE or name.startswith("licenseref-"):
        return name
    family = re.fullmatch(r"(.+?)(-nc-(?:sa|nd))?(-[0-9].*)?", name)
    label = family[1] + "-nc" * bool(family[2])
    return {"apache": "apache-2"}.get(label, label) if label in FAMILIES else None


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The labels in a licence expression and how freely it lets a text be reused.

    ``or`` gives a choice, so the freest side counts; ``and`` asks for both, so the
    strictest does; ``with`` adds an exception. Reading stops where the text no longer
    continues the expression, as at a word that is no known identifier; one that never becomes
    complete gives None.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        (right, b), (left, a) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, min(1.0, a + EXCEPTION_FREEDOM)))
        else:
            values.append((left | right, max(a, b) if operator == "or" else min(a, b)))

    wants_value = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if wants_value and token == "(":
            waiting.append(token)
        elif wants_value and (label := word if "exception" in word and waiting[-1:] == ["with"] else label_of(token)):
            values.append(({label}, FREEDOM.get(label, UNKNOWN_FREEDOM)))
            wants_value = False
        elif not wants_value and token == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                apply(top)
        elif not wants_value and word in _PRECEDENCE:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[word]:
                apply(waiting.pop())
            waiting.append(word)
            wants_value = True
        else:
            break
    if wants_value and waiting and waiting[-1] != "(":
        waiting.pop()
    while waiting:
        if (top := waiting.pop()) != "(" and len(values) > 1:
            apply(top)
    return values[0] if values else None


def automaton() -> ahocorasick.Automaton:
    """Finds all phrases and the identifier tag as whole words in space-joined words."""
    found = ahocorasick.Automaton()
    for phrase in {**MORE_PHRASES, **BASE_PHRASES, TAG: ""}:
        label = BASE_PHRASES.get(phrase) or MORE_PHRASES.get(phrase, "")
        found.add_word(f" {phrase} ", (phrase in BASE_PHRASES, label, len(phrase)))
    found.make_automaton()
    return found


def scan(text: str | None, phrases: ahocorasick.Automaton) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    joined = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    places: list[int] = []
    base: set[str] = set()
    freedoms: dict[str, float] = {}
    tagged = False
    for end, (is_base, label, length) in phrases.iter(joined):
        if is_base:
            places.append(end - length)
            base.add(label)
        if label:
            freedoms[label] = FREEDOM[label]
        else:
            tagged = True
    for line in _TAG_LINE.findall(text) if tagged else ():
        if found := evaluate(line):
            for label in found[0]:
                freedoms[label] = max(freedoms.get(label, 0.0), found[1])
    first, last = (joined.count(" ", 1, min(places)), joined.count(" ", 1, max(places))) if places else (None, None)
    return (
        len(words),
        len(places),
        first,
        last,
        ",".join(sorted(base)),
        ",".join(sorted(freedoms)),
        min(freedoms.values(), default=0.0),
    )


def license_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the places of
    ``BASE_PHRASES``; ``labels`` adds other notices and the licences of identifier tags.
    ``score`` says how freely the text may be reused: all notices bind, so the strictest
    counts, and a choice inside a tag counts by its freest side; 0 if nothing was found.
    Null and empty texts have no words and no notice; repeated rows are scanned alike.
    """

    def prepare():
        phrases = automaton()
        return lambda key, value: [(key, *scan(value, phrases))]

    return flat_map(
        docs.select(doc_id, text),
        prepare,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
