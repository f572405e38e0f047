"""Personal data in text: fixed patterns, and a skip-chain model for forms they miss."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from schoolpulse.llm.rows import even_sample, flat_map

KINDS = ("email", "ip", "card", "phone")
#: Bound of the documents whose mentions the model is fitted on.
TRAIN_DOCUMENTS = 5_000
#: Bound of the mentions in each of these documents that the model is fitted on.
TRAIN_MENTIONS = 200
#: A further mention needs this much probability for one kind.
LEAST_PROBABILITY = 0.7
_LABELS = ("none", *KINDS)
#: Messages have settled once none would still change by this much.
_SETTLED = 1e-3
#: Log-potential of a label that is ruled out, however much speaks for it.
_NEVER = -1e9

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MENTION = re.compile(r"\+?\(?(?<![0-9])[0-9](?:[ ().-]{0,2}[0-9]){6,}|[^\s@]{1,64}(?:@|\(at\)|\[at\])[^\s@]{1,255}")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) in code points of all matches of the fixed patterns, by kind."""
    spans: list[Span] = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


@dataclass(frozen=True)
class Mention:
    """A stretch of text that may be personal data."""

    start: int
    end: int
    key: str  # equal for mentions of one number or address, however written
    features: tuple[str, ...]
    label: int  # of a pattern match; 0 for any other mention


def mentions(text: str, spans: list[Span]) -> list[Mention]:
    """Pattern matches and other number-like or address-like stretches, in text order."""
    taken = sorted((start, end, _LABELS.index(kind)) for kind, start, end in spans)
    found, i = [], 0
    for m in _MENTION.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if i == len(taken) or taken[i][0] >= m.end():
            found.append((*m.span(), 0))
    made = []
    for start, end, label in sorted(taken + found):
        surface = text[start:end]
        digits = "".join(c for c in surface if c.isdigit())
        address = "@" in surface or "at)" in surface or "at]" in surface
        before = re.findall(r"[^\W\d_]+", text[max(0, start - 24) : start])
        features = (
            "bias",
            f"digits {len(digits)}",
            f"dots {min(4, surface.count('.'))}",
            f"address {address}",
            f"signs {''.join(sorted(set(surface) & set('+()- ')))}",
            f"before {before[-1].lower() if before else ''}",
        )
        key = re.sub(r"[(\[]at[)\]]", "@", surface.lower()).strip(".,;:!?") if address else digits[-10:]
        made.append(Mention(start, end, key, features, label))
    return made


def numbers(found: list[Mention]) -> tuple[np.ndarray, np.ndarray]:
    """The index of each mention's number or address, and how often each of these has each label."""
    index: dict[str, int] = {}
    own = np.array([index.setdefault(m.key, len(index)) for m in found], int)
    seen = np.zeros((len(index), len(_LABELS)), int)
    np.add.at(seen, (own, [m.label for m in found]), 1)
    return own, seen


@dataclass(frozen=True)
class Model:
    """Log-potentials: of a feature and label, and of two labels on each type of edge.

    Edges of type 0 join neighbours. Those of type 1 join each mention to one node for its
    number or address, so edges grow with the text and all mentions are equally near.
    """

    features: dict[str, np.ndarray]
    pairs: np.ndarray  # type, label, label

    def marginals(self, found: list[Mention]) -> np.ndarray:
        """Label probabilities by loopy belief propagation.

        Pattern matches keep their label, and a number with matches has one of their labels,
        however often it stands elsewhere in another form.
        """
        zero = np.zeros(len(_LABELS))
        own = np.array([sum((self.features.get(f, zero) for f in m.features), zero) for m in found])
        for row, mention in zip(own, found):
            if mention.label:
                row[:] = _NEVER
                row[mention.label] = 0.0
        number, seen = numbers(found)
        matched = seen[:, 1:].any(axis=1)
        shared = np.zeros(seen.shape)
        shared[matched] = np.where(seen[matched] > 0, np.log(np.maximum(seen[matched], 1)), _NEVER)
        shared[matched, 0] = _NEVER
        own = np.concatenate([own, shared])
        places = np.arange(len(found))
        repeated = places[seen.sum(axis=1)[number] > 1]
        left = np.concatenate([places[:-1], repeated])
        right = np.concatenate([places[1:], len(found) + number[repeated]])
        kind = np.repeat([0, 1], [len(found) - 1, len(repeated)])
        source, target = np.concatenate([left, right]), np.concatenate([right, left])
        tables = np.concatenate([self.pairs[kind], self.pairs[kind].transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(left), 2 * len(left)), np.arange(len(left))])
        messages = np.zeros((len(source), len(_LABELS)))
        change, turn = np.inf, 0
        while len(left) and change > _SETTLED:
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + tables
            top = sent.max(axis=1)
            new = top + np.log(np.exp(sent - top[:, None, :]).sum(axis=1))
            # Steps get shorter in the long run, so that messages which swing to and fro settle too.
            step = 0.5 ** (1 + turn // 200) * (new - new.max(axis=1, keepdims=True) - messages)
            messages += step
            change, turn = np.abs(step).max(), turn + 1
        np.add.at(own, target, messages)
        return _softmax(own[: len(found)])


def _softmax(values: np.ndarray) -> np.ndarray:
    raised = np.exp(values - values.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Example:
    """What a model learns from a mention: its label, given its features and the labels near it."""

    features: tuple[str, ...]
    label: int
    near: tuple[tuple[int, int], ...]  # type of edge, label at its other end


def examples(found: list[Mention]) -> list[Example]:
    """Examples from the mentions in one text, in text order.

    Other forms of a number that matches a pattern elsewhere in the text have no known label,
    so nothing is learned from them.
    """
    number, seen = numbers(found)
    known = [bool(m.label) or not seen[n, 1:].any() for m, n in zip(found, number)]
    made = []
    for i, (mention, n) in enumerate(zip(found, number)):
        if not known[i]:
            continue
        near = [(0, found[j].label) for j in (i - 1, i + 1) if 0 <= j < len(found) and known[j]]
        others = seen[n].copy()
        others[mention.label] -= 1
        if mention.label:
            others[0] = 0
        if others.any():
            near.append((1, int(others.argmax())))
        made.append(Example(mention.features, mention.label, tuple(near)))
    return made


def even_choice(given: list[Example], most: int) -> list[Example]:
    """At most ``most`` examples from anywhere in a text, chosen by a hash of their place."""
    chosen = sorted(range(len(given)), key=lambda i: zlib.crc32(i.to_bytes(8, "little")))[:most]
    return [given[i] for i in sorted(chosen)]


def fit(given: list[Example], steps: int = 200, pull: float = 0.02) -> Model:
    """Fit the potentials by pseudo-likelihood: each label given the labels next to it.

    Weights are pulled towards a start at which mentions of one number or address agree,
    so that rule holds unless the examples speak against it.
    """
    prior = np.zeros((2, len(_LABELS), len(_LABELS)))
    prior[1] = 4.0 * np.eye(len(_LABELS))
    names = {f: i for i, f in enumerate(sorted({f for e in given for f in e.features}))}
    if not names:
        return Model({}, prior)
    rows, labels = np.array([[names[f] for f in e.features] for e in given]), np.array([e.label for e in given])
    at, kind, other = np.array([(i, *near) for i, e in enumerate(given) for near in e.near], int).reshape(-1, 3).T
    target = np.eye(len(_LABELS))[labels]
    weights, pairs = np.zeros((len(names), len(_LABELS))), prior.copy()
    for _ in range(steps):
        score = weights[rows].sum(axis=1)
        np.add.at(score, at, pairs[kind, other])
        error = (target - _softmax(score)) / len(labels)
        change = np.zeros_like(weights)
        for column in rows.T:
            np.add.at(change, column, error)
        weights += 2.0 * (change - pull * weights / len(labels) ** 0.5)
        change = np.zeros_like(pairs)
        np.add.at(change, (kind, other), error[at])
        pairs += 2.0 * ((change + change.transpose(0, 2, 1)) / 2 - pull * (pairs - prior))
    return Model({name: weights[i] for name, i in names.items()}, pairs)


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", most_mentions: int = TRAIN_MENTIONS) -> Model:
    """A model from the mentions in about ``TRAIN_DOCUMENTS`` documents, labelled by the patterns.

    Of a document with more than ``most_mentions``, so many from all over its text are used,
    each with the labels that stand near it in the whole text.
    """
    sample = even_sample(docs.select(doc_id, text), doc_id, TRAIN_DOCUMENTS)

    def prepare():
        def found(key, value):
            own = even_choice(examples(mentions(value or "", pattern_spans(value or ""))), most_mentions)
            return [(str(key), [(e.features, e.label, e.near) for e in own])] if own else []

        return found

    schema = "key string, own array<struct<features: array<string>, label: int, near: array<struct<edge: int, label: int>>>>"
    rows = flat_map(sample, prepare, schema).collect()
    return fit([Example(tuple(e[0]), e[1], tuple(map(tuple, e[2]))) for row in sorted(rows, key=lambda row: row.key) for e in row.own])


def find(text: str | None, model: Model) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and further spans that the model adds."""
    text = text or ""
    spans = pattern_spans(text)
    found = mentions(text, spans)
    if all(m.label for m in found):
        return spans, []
    chances = model.marginals(found)
    return spans, [
        (_LABELS[row.argmax()], m.start, m.end)
        for m, row in zip(found, chances)
        if not m.label and row.argmax() and row.max() >= LEAST_PROBABILITY
    ]


def masked(text: str | None, model: Model) -> str | None:
    """The text with each span replaced by its kind, as in ``[email]``; null stays null."""
    if text is None:
        return None
    spans, more = find(text, model)
    parts, done = [], 0
    for start, negative_end, kind in sorted((start, -end, kind) for kind, start, end in spans + more):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, -negative_end)
    return "".join(parts) + text[done:]


def personal_data(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, base, more): spans of the fixed patterns and those that the model adds.

    Spans are (kind, start, end) in code points of the whole text, end exclusive. Null and
    empty texts have none; repeated rows get equal spans; other columns are ignored.
    """
    span = "array<struct<kind: string, start: int, end: int>>"
    return flat_map(docs.select(doc_id, text), lambda: lambda key, value: [(key, *find(value, model))], f"doc_id long, base {span}, more {span}")
