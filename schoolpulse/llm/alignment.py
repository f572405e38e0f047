"""Which tokens of one tokenizer stand where tokens of another do, over a whole corpus.

Both tokenizers cut the same bytes, so their tokens can be laid side by side by the byte
offsets at which they end. Documents are worked on in chunks of about a megabyte, as Arrow
columns: token lists are flattened, running sums of token lengths give the offsets, and a hash
join on (document, offset) finds where both sides end a token. Each chunk also counts its
pairs of linked ids; Spark adds the counts up and hands every chunk the totals of its own pairs.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from schoolpulse.llm.rows import written

#: Bytes of text aligned at a time; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20
#: How a byte-level vocabulary splits text into words before it merges bytes.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPACE_MARK = "▁"

#: Turns texts into token ids, one list for each text; and the bytes that every id stands for.
Tokens = tuple[Callable[[list[str]], pa.ListArray], pa.Array]

# A pair of ids is one number, A's in the upper half. What only Python reads of a chunk is stored
# as bytes, which Spark moves as they are.
_CHUNKS = "doc_id array<long>, n_links array<int>, links binary, ids binary, pair array<long>, docs array<int>"
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _lists(rows: list) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate([np.asarray(row, np.int32) for row in rows]) if rows else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _byte_letters() -> dict[str, int]:
    """The bytes behind the letters in which byte-level vocabularies are written.

    Printable bytes stand for themselves, the others for the letters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def byte_level(file: bytes) -> Tokens:
    """The encoder of a byte-level tokenizer's JSON file, and the bytes of each of its tokens.

    A space is put before each text. Special tokens are left out, so their names in a text are
    plain text. Raises ``ValueError`` for a file of another kind.
    """
    spec = json.loads(file)
    letters, special = _byte_letters(), {token["content"] for token in spec["added_tokens"]}
    ids = {token: i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [ids["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in spec["model"]["merges"]]
    split = spec["pre_tokenizer"]
    if split["type"] != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True) or spec["normalizer"] or merged != sorted(merged):
        raise ValueError("not a plain byte-level vocabulary with ids in merge order")
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in ids.items()}
    encoding = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    written_as = {i: token for token, i in ranks.items()}
    tokens = pa.array([written_as.get(i, b"") for i in range(max(written_as) + 1)], pa.binary())
    return lambda texts: _lists([encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]), tokens


def pieces(file: bytes) -> Tokens:
    """The encoder of a SentencePiece model that puts a space before each text, and its tokens' bytes."""
    model = sentencepiece.SentencePieceProcessor(model_proto=file)

    def written_as(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    return lambda texts: _lists(model.encode(texts, num_threads=1)), pa.array(map(written_as, range(model.get_piece_size())), pa.binary())


@lru_cache(1)
def _both(byte_file: bytes, piece_file: bytes) -> tuple[Tokens, Tokens]:
    """Both tokenizers, built once in each worker."""
    return byte_level(byte_file), pieces(piece_file)


def _joined(tokens: pa.ListArray, written_as: pa.Array) -> pa.Array:
    """The bytes that each list of tokens spells."""
    return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, written_as.take(tokens.flatten())), b"")


def _ends(tokens: pa.ListArray, written_as: pa.Array, side: str) -> pa.Table:
    """A row for each token: its document and the byte offset in it where the token ends."""
    doc = pc.list_parent_indices(tokens)
    running = pc.cumulative_sum(pc.binary_length(written_as).take(tokens.flatten()).cast(pa.int64()))
    ends = np.append(0, running.to_numpy())  # of each token in the whole chunk, from which its document's start is taken
    start = pa.array(ends[tokens.offsets.to_numpy()[:-1] - tokens.offsets[0].as_py()])
    end = pc.subtract(running, start.take(doc))
    # Narrow columns make the join cheaper; a text has under 2 GB.
    return pa.table({"doc": doc.cast(pa.int32()), "end": end.cast(pa.int32()), side: tokens.flatten(), f"at_{side}": running.cast(pa.int32())})


def links(a: pa.ListArray, b: pa.ListArray, bytes_a: pa.Array, bytes_b: pa.Array) -> pa.Table:
    """All overlapping tokens of two tokenizations that spell the same bytes, in text order.

    One row for each overlap: (doc, a, b, ends_a, ends_b), where the last two tell whether the
    token of that side ends with it. Every end of a token on either side ends one overlap.
    """
    both = _ends(a, bytes_a, "a").join(_ends(b, bytes_b, "b"), ["doc", "end"], join_type="full outer", use_threads=False)
    both = both.combine_chunks().take(pc.sort_indices(pc.coalesce(both["at_a"], both["at_b"])))
    return pa.table(
        {
            "doc": both["doc"],
            # A token that goes on is the next one to end.
            "a": pc.fill_null_backward(both["a"].combine_chunks()),
            "b": pc.fill_null_backward(both["b"].combine_chunks()),
            "ends_a": pc.is_valid(both["a"]),
            "ends_b": pc.is_valid(both["b"]),
        }
    )


def _chunk(ids: pa.Array, texts: pa.Array, a: Tokens, b: Tokens) -> list:
    """One chunk of documents as a row of ``_CHUNKS``.

    A link is the number of its pair in the chunk, times four, plus a bit for each side that ends there.
    """
    spelt = pc.binary_join_element_wise(pa.scalar(""), pc.fill_null(texts, ""), " ").cast(pa.binary())
    values = pc.fill_null(texts, "").to_pylist()
    (encode_a, bytes_a), (encode_b, bytes_b) = a, b
    own_a, own_b = encode_a(values), encode_b(values)
    same = pc.and_(pc.equal(_joined(own_a, bytes_a), spelt), pc.equal(_joined(own_b, bytes_b), spelt))
    same = pc.and_(same, pc.greater(pc.binary_length(spelt), 1))
    found = links(own_a.filter(same), own_b.filter(same), bytes_a, bytes_b)
    coded = pc.add(pc.shift_left(found["a"].cast(pa.int64()), 32), found["b"].cast(pa.int64())).combine_chunks().dictionary_encode()
    number = coded.indices
    pairs = pa.table({"doc": found["doc"], "pair": number}).group_by(["doc", "pair"], use_threads=False).aggregate([])
    docs = pairs.group_by("pair", use_threads=False).aggregate([("doc", "count")]).sort_by("pair")["doc_count"]
    bits = 4 * number.to_numpy() + 2 * found["ends_a"].to_numpy().astype(np.int32) + found["ends_b"].to_numpy()
    n_links = np.zeros(len(ids), np.int32)
    n_links[np.flatnonzero(same.to_numpy(zero_copy_only=False))] = np.bincount(found["doc"].to_numpy(), minlength=pc.sum(same).as_py() or 0)
    pair = coded.dictionary.to_numpy()
    packed = pa.compress(bits.astype(np.int32).tobytes(), codec="zstd", asbytes=True)
    return [ids.to_pylist(), n_links, packed, pair.tobytes(), pair, docs.to_numpy()]


def _numbers(values: np.ndarray) -> pa.Array:
    return pa.array(values).cast(pa.string())


def _lines(values: pa.Array, sizes: np.ndarray, between: str) -> pa.Array:
    """Consecutive texts joined, ``sizes`` of them at a time."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), values), between)


def _finished(doc_ids: list, n_links: list, packed: bytes, ids: bytes, counts: np.ndarray) -> list:
    """The rows of ``_ALIGNED`` of one chunk, as columns, from the corpus-wide counts of its pairs.

    Counts are negative for pairs that are not their A id's commonest.
    """
    pairs = np.frombuffer(ids, np.int64)
    a, b = pairs >> 32, pairs & 0xFFFFFFFF
    sizes = np.array(n_links, np.int64)
    bits = np.frombuffer(pa.decompress(packed, 4 * int(sizes.sum()), codec="zstd"), np.int32)
    pair, ends_a, ends_b = bits >> 2, (bits & 2) > 0, (bits & 1) > 0
    ends_both = ends_a & ends_b
    edges = np.append(0, np.cumsum(sizes))

    def by_doc(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values, dtype=np.int64))
        return sums[edges[1:]] - sums[edges[:-1]]

    n_groups, groups = by_doc(ends_both), np.cumsum(ends_both) - ends_both
    sides = [
        _lines(_numbers(own[pair[ends]]), np.bincount(groups[ends], minlength=int(n_groups.sum())), ",") for own, ends in ((a, ends_a), (b, ends_b))
    ]
    shown = _lines(pc.binary_join_element_wise(*sides, "|"), n_groups, ";")
    return [doc_ids, by_doc(ends_a), by_doc(ends_b), n_groups, sizes, by_doc(counts[pair] > 0), by_doc(np.abs(counts)[pair]), shown]


def _cuts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(start, rows) of the chunks of a batch."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, "right")))
        yield start, end - start
        start = end


def align(spark: SparkSession, docs: DataFrame, byte_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-level file (A) and of a piece model (B) stand side by side in each document.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups). ``groups`` writes
    the smallest stretches that end a token on both sides as ``a1,a2|b1;a3|b2,b3``. Links are all
    overlapping tokens; a pair of ids counts in how many documents of the corpus it is linked.
    ``count_sum`` adds those counts up over a document's links and ``n_best`` is the number of
    links to the id that its A id is most often linked to, ties included.

    Every row is a document, repeated rows too. Null and empty texts, and those that one of the
    tokenizers doesn't give back byte for byte, have no tokens: zeros and no groups. Other
    columns are ignored; null ids stay null. The files are read once on the driver and sent to the tasks.
    """
    files = [Path(path).read_bytes() for path in (byte_file, piece_file)]
    schema = to_arrow_schema(StructType.fromDDL(_CHUNKS))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _both(*files)
        for batch in batches:
            ids, texts = batch.columns
            for start, rows in _cuts(texts):
                row = _chunk(ids.slice(start, rows), texts.slice(start, rows), a, b)
                yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, schema)], schema=schema)

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    aligned = written(spark, texts.mapInArrow(chunks, _CHUNKS).withColumn("chunk", F.monotonically_increasing_id()), "aligned-chunks")

    pairs = aligned.select("chunk", F.posexplode(F.arrays_zip("pair", "docs")).alias("number", "own")).select("chunk", "number", "own.pair", "own.docs")
    totals = pairs.groupBy("pair").agg(F.sum("docs").alias("count"))
    # An A id has at most as many partners as B has ids, so these windows are bounded.
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    signed = F.when(F.col("count") == most, F.col("count")).otherwise(-F.col("count"))
    totals = written(spark, totals.select("pair", signed.alias("count")), "pair-counts")
    in_order = F.array_sort(F.collect_list(F.struct("number", "count")))
    known = pairs.join(totals, "pair").groupBy("chunk").agg(in_order.alias("known")).select("chunk", F.col("known.count").alias("counts"))
    out = to_arrow_schema(StructType.fromDDL(_ALIGNED))

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                *own, counts = (column[i] for column in batch.columns)
                # A chunk without any link has no counts.
                columns = _finished(*(value.as_py() for value in own), counts.values.to_numpy() if counts.is_valid else np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, out)], schema=out)

    return aligned.join(known, "chunk", "left").select("doc_id", "n_links", "links", "ids", "counts").mapInArrow(finished, _ALIGNED)
