"""Language identification with an n-gram presence kernel."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.rows import map_batches

#: N-grams of one to this many characters are hashed into so many columns.
MAX_N, COLUMN_BITS = 3, 18
#: Bounds of the labelled rows a model is fitted on: per language, and of languages.
TRAIN_ROWS, LANDMARKS, MAX_LANGUAGES = 300, 48, 200
RIDGE = 1e-2
#: A text is unlike a language if it shares less than this part of what labelled texts share with it.
LEAST_LIKENESS = 0.8
UNKNOWN = "und"
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Alphabet:
    """Lower-case letters by code point; everything else is a gap between words."""

    def __init__(self) -> None:
        self.fold = np.full(sys.maxunicode + 1, 32, np.uint32)
        for code in range(sys.maxunicode + 1):
            if (char := chr(code)).isalpha():
                low = char.lower()
                self.fold[code] = ord(low) if len(low) == 1 else code

    def grams(self, text: str | None) -> np.ndarray:
        """Sorted columns of the n-grams that occur in a text; none if it has no letter."""
        codes = self.fold[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
        gap = codes == 32
        codes = codes[~(gap & np.concatenate([[True], gap[:-1]]))]
        if not len(codes):
            return np.zeros(0, np.int64)
        seen = np.zeros(1 << COLUMN_BITS, bool)
        rolling = codes = codes.astype(np.uint64)
        for n in range(1, MAX_N + 1):
            seen[((rolling + np.uint64(n)) * _SPREAD) >> np.uint64(64 - COLUMN_BITS)] = True
            rolling = rolling[:-1] * np.uint64(0x110001) + codes[n:]
        return np.flatnonzero(seen)


@dataclass(frozen=True)
class Model:
    """Landmark n-grams as a 0/1 matrix, and ridge weights for each language."""

    languages: tuple[str, ...]
    column: np.ndarray  # n-gram column to row of ``landmarks``, or -1
    landmarks: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    spoken: np.ndarray  # whether each landmark n-gram occurs in each language
    least_shared: float  # share of its n-grams that a text in one of the languages has in common with it

    def kernel(self, grams: list[np.ndarray]) -> np.ndarray:
        """Shared n-grams of each text and landmark over the geometric mean of their numbers."""
        present = np.zeros((len(grams), len(self.landmarks)), np.float32)
        for row, own in zip(present, grams):
            at = self.column[own]
            row[at[at >= 0]] = 1
        own_sizes = np.array([max(1, len(own)) for own in grams])
        return (present @ self.landmarks.astype(np.float32)) / np.sqrt(own_sizes[:, None] * self.sizes[None, :])

    def familiar(self, grams: list[np.ndarray]) -> list[bool]:
        """Whether each text may be in the language that :meth:`predict` finds for it.

        The kernel always finds some language. The text is taken for it only if the landmarks
        of that language have enough of its n-grams too, a part that doesn't fall for short
        texts. Without a letter, a text is in no language.
        """
        if not self.languages:
            return [len(own) > 0 for own in grams]
        known = []
        for own, (language, _) in zip(grams, self.predict(grams)):
            at = self.column[own]
            known.append(len(own) > 0 and bool(self.spoken[at[at >= 0], self.languages.index(language)].sum() >= self.least_shared * len(own)))
        return known

    def predict(self, grams: list[np.ndarray]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(grams)
        values = self.kernel(grams) @ self.weights
        best = values.argmax(axis=1)
        scores = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
        return [(self.languages[b], float(s)) if len(own) else (UNKNOWN, 0.0) for b, s, own in zip(best, scores, grams)]


def fit(rows: list[tuple[str, list[int]]]) -> Model:
    """Fit one-versus-rest kernel ridge regression on (language, n-gram columns) rows.

    The first ``LANDMARKS`` rows of each language are the landmarks of a Nyström
    approximation, so the system to solve has the size of the landmarks, not of the rows.
    """
    languages = tuple(sorted({language for language, _ in rows}))
    grams = [np.array(own, np.int64) for _, own in rows]
    chosen = [i for name in languages for i in [i for i, (own, _) in enumerate(rows) if own == name][:LANDMARKS]]
    used = np.unique(np.concatenate([grams[i] for i in chosen])) if chosen else np.zeros(0, np.int64)
    column = np.full(1 << COLUMN_BITS, -1, np.int32)
    column[used] = np.arange(len(used))
    landmarks = np.zeros((len(used), len(chosen)), np.uint8)
    for i, row in enumerate(chosen):
        landmarks[column[grams[row]], i] = 1
    sizes, spoken = np.array([len(grams[i]) for i in chosen]), np.zeros((len(used), len(languages)), bool)
    model = Model(languages, column, landmarks, sizes, np.zeros((len(chosen), len(languages))), spoken, 0.0)
    if not rows:
        return model
    # Each labelled text is compared with the landmarks of its language other than itself.
    shared, own_landmarks = [], set(chosen)
    for k, name in enumerate(languages):
        times = landmarks[:, [rows[i][0] == name for i in chosen]].sum(axis=1)
        spoken[:, k] = times > 0
        for i, (own, _) in enumerate(rows):
            if own == name:
                at = column[grams[i]]
                shared.append((times[at[at >= 0]] > (i in own_landmarks)).sum() / len(at))
    least_shared = LEAST_LIKENESS * float(np.quantile(shared, 0.01))
    kernel = model.kernel(grams)
    inner = kernel[chosen]
    target = np.array([[1.0 if own == name else -1.0 for name in languages] for own, _ in rows])
    # Weigh languages alike, however many rows each has.
    weigh = 1 / (target > 0).sum(axis=0)[[languages.index(own) for own, _ in rows]]
    system = kernel.T @ (kernel * weigh[:, None]) + RIDGE / len(chosen) * inner + 1e-8 * np.eye(len(chosen))
    weights = np.linalg.solve(system, kernel.T @ (target * weigh[:, None]))
    return Model(languages, column, landmarks, sizes, weights.astype(np.float32), spoken, least_shared)


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """A model from about ``TRAIN_ROWS`` whole texts of each of the commonest languages in ``lang``.

    The rows are chosen by a hash of their id. Only their n-gram columns reach Spark's driver.
    """
    known = docs.where(F.col(lang).isNotNull()).select(F.col(doc_id).cast("string").alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES)
    shares = counts.select("lang", (F.lit(TRAIN_ROWS * 1_000_000) / F.col("count")).alias("share"))
    sample = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < F.col("share"))

    def prepare():
        alphabet = Alphabet()
        return lambda keys, texts, langs: [
            (key, language, own.tolist()) for key, language, own in zip(keys, langs, map(alphabet.grams, texts)) if len(own)
        ]

    rows = map_batches(sample.select("key", "text", "lang"), prepare, "key string, lang string, grams array<int>").collect()
    return fit([(row.lang, row.grams) for row in sorted(rows, key=lambda row: (str(row.key), row.lang))])


def predict_language(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for each document.

    Whole texts are compared with the model's landmarks in batched matrix products.
    ``lang_pred`` is ``und`` with score 0 if a text is null or has no letter, or if the
    model was fitted on no rows. Repeated rows get equal results; other columns are ignored.
    """

    def prepare():
        alphabet = Alphabet()
        return lambda keys, texts: [
            (key, *found) for key, found in zip(keys, model.predict([alphabet.grams(text) for text in texts]))
        ]

    return map_batches(docs.select(doc_id, text), prepare, "doc_id long, lang_pred string, score double")
