"""Text quality from repetition counts and compression bands."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from schoolpulse.llm.rows import flat_map

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
#: Lowest and highest plausible ratio of plain to compressed bytes, by length: (bytes from,
#: lowest, highest). A compressor finds more to share in longer texts, so the band rises.
BANDS = ((0, 0.0, 2.0), (100, 0.85, 2.5), (300, 1.2, 3.0), (1_000, 1.3, 3.5), (3_000, 1.4, 4.0), (10_000, 1.5, 5.0))
CHUNK_BYTES = 4_096
#: A text fails if more than this share of its bytes stands in chunks outside their band. Texts
#: labelled as good have no such chunk at all; a little leaves room for a table or a quoted code.
MAX_BAD_SHARE = 0.2
ZSTD_LEVEL = 3

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_share double"
)


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside ``width``-word windows that stand in the text twice or more."""
    if len(words) <= width:
        return 0
    windows = list(zip(*(words[i:] for i in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    often = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i : i + len(often)] |= often
    return int(covered.sum())


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def in_band(n_bytes: int, ratio: float) -> bool:
    _, low, high = next(band for band in reversed(BANDS) if n_bytes >= band[0])
    return low <= ratio <= high


def compression(raw: bytes, compress: Callable[[bytes], bytes]) -> tuple[float, float]:
    """The ratio over the whole text, and the share of it in chunks outside the band for their length."""
    if not raw:
        return 1.0, 0.0
    chunks = [raw[at : at + CHUNK_BYTES] for at in range(0, len(raw), CHUNK_BYTES)]
    bad = sum(len(chunk) for chunk in chunks if not in_band(len(chunk), len(chunk) / len(compress(chunk))))
    return len(raw) / len(compress(raw)), bad / len(raw)


def judge(text: str | None, compress: Callable[[bytes], bytes]) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    data = np.frombuffer(raw, np.uint8)
    word_chars = int(((data & 0xC0) != 0x80).sum() - ((data == 32) | ((data >= 9) & (data <= 13))).sum())
    n_symbols = sum(raw.count(bytes([symbol])) for symbol in SYMBOLS)
    n_repeat = repeated_words(words)
    failed = len(words) < MIN_WORDS or n_repeat > MAX_REPEATED_SHARE * len(words)
    ratio, bad = compression(raw, compress)
    kept = not failed and in_band(len(raw), ratio) and bad <= MAX_BAD_SHARE
    return len(words), word_chars, n_symbols, repeated_lines(raw), n_repeat, failed, kept, ratio, bad


def quality_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` with the values of ``COLUMNS`` for each document.

    Words are split at ASCII white space. ``base_failed`` marks texts of under 50 words and
    texts of which over half the words stand in repeated 3-word windows. ``kept`` also asks
    that the zstandard ratio of the whole text, and of the 4 KiB chunks that make up all but a
    fifth of it, lies in the band for its length: repetitive text compresses too well, noise
    hardly at all. The last chunk may be shorter; it is checked too.
    Null and empty texts have no words and fail; repeated rows are judged alike; other
    columns are ignored.
    """

    def prepare():
        compress = zstandard.ZstdCompressor(level=ZSTD_LEVEL).compress
        return lambda key, value: [(key, *judge(value, compress))]

    return flat_map(docs.select(doc_id, text), prepare, f"doc_id long, {COLUMNS}")
