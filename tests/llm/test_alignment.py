"""Token alignment against a plain walk over the bytes of both tokenizations."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from schoolpulse.llm import alignment
from schoolpulse.llm.pieces import MODEL_FILE

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", MODEL_FILE))

TEXTS = [
    (1, "The school opened in 1998, and don't forget: it's growing."),
    (2, "Größe und Maß — ça va? Привет, мир! 漢字かな 👩‍👩‍👧"),
    (3, None),
    (4, ""),
    (5, " "),
    (6, "a▁b"),  # the mark itself is not given back as it was
    (7, "x<|endoftext|> <s>y</s> <unk>"),
    (8, "  two  spaces\n\n\tand tabs  \r\n "),
    (9, "The school opened in 1998, and don't forget: it's growing."),
    (None, "The school"),
    (9, "The school " * 400),
    (10, "\x00\x01 control"),
]


def spelled(texts):
    """(A ids, B ids, A ends, B ends) of each text, with the public libraries alone."""
    letters = alignment._byte_letters()
    a_model, b_model = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    a_model.encode_special_tokens = True
    for text in texts:
        want = (" " + (text or "")).encode()
        a, b = a_model.encode(want.decode(), add_special_tokens=False), b_model.encode(text or "")
        a_bytes = [bytes(letters[c] for c in token) for token in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(b_model.id_to_piece, b))]
        if not text or b"".join(a_bytes) != want or b"".join(b_bytes) != want:
            yield [], [], [], []
            continue
        yield a.ids, b, *([sum(map(len, own[: i + 1])) for i in range(len(own))] for own in (a_bytes, b_bytes))


def brute_force(texts):
    rows = []
    for a, b, a_ends, b_ends in spelled(texts):
        shared = sorted(set(a_ends) & set(b_ends))
        groups, low = [], 0
        for high in shared:
            sides = (",".join(str(i) for i, end in zip(ids, ends) if low < end <= high) for ids, ends in ((a, a_ends), (b, b_ends)))
            groups.append("|".join(sides))
            low = high
        links = [
            (i, j)
            for i, i_end, i_start in zip(a, a_ends, [0, *a_ends])
            for j, j_end, j_start in zip(b, b_ends, [0, *b_ends])
            if max(i_start, j_start) < min(i_end, j_end)
        ]
        rows.append((len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in rows for pair in set(links))
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(n, most.get(i, 0))
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for n_a, n_b, groups, links in rows
    ]


def key(row):
    return str(row[0]), row[1:]


@pytest.mark.parametrize("chunk", [alignment.CHUNK_BYTES, 64])
def test_equals_a_walk_over_the_bytes(spark, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk)
    docs = spark.createDataFrame([(i, t, "made up") for i, t in TEXTS], "doc_id long, text string, chunk string").repartition(3)
    got = [tuple(row) for row in alignment.align(spark, docs, BYTE_FILE, PIECE_FILE).collect()]
    want = [(i, *row) for (i, _), row in zip(TEXTS, brute_force([t for _, t in TEXTS]))]
    assert sorted(got, key=key) == sorted(want, key=key)


def test_empty_table(spark):
    assert alignment.align(spark, spark.createDataFrame([], "doc_id long, text string"), BYTE_FILE, PIECE_FILE).count() == 0


def test_other_vocabularies_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file, pytest.raises(ValueError):
        alignment.byte_level(file.read())
