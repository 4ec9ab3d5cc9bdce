"""Tells the language of texts by their subwords.

Each run of 2 to 4 characters within a word, its borders included, is hashed to a row of
an embedding table. The mean of a text's rows goes through a linear softmax. Table and
softmax are learned together by stochastic gradient descent in numpy, from a bounded
sample of labelled texts. A part of the sample is kept back to calibrate the
probabilities and to set the one below which a prediction is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.llm.text import read_table

UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_SPACE = 32
_BITS = 14


def subwords(texts: list[str], bits: int = _BITS) -> tuple[np.ndarray, np.ndarray]:
    """The hashed subwords of all texts, and the number of the text each is from, in order."""
    spaced = [f" {' '.join(_LETTERS.findall(text.lower()))} " for text in texts]
    codes = np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(text) for text in spaced])
    letter = codes != _SPACE
    kept = np.zeros((len(codes), 3), bool)
    hashed = np.zeros((len(codes), 3), np.uint32)
    rolled = codes.copy()
    inside = np.ones(len(codes), bool)
    for column, size in enumerate((2, 3, 4)):
        count = max(len(codes) - size + 1, 0)
        rolled = rolled[:count] * np.uint32(0x01000193) + codes[size - 1 :] + np.uint32(size)
        # Only the first and the last character may be a border.
        inside = inside[:count] & letter[size - 2 : size - 2 + count] if size > 2 else inside[:count]
        kept[:count, column] = inside & (letter[:count] | letter[size - 1 :] | (size > 2))
        hashed[:count, column] = (rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
    return hashed[kept], np.repeat(owner, kept.sum(1))


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Embeddings of the subwords, the softmax over them, and the lowest probability
    at which a prediction counts."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    min_score: float = 0.0

    def probabilities(self, texts: list[str], piece: int = 250_000) -> np.ndarray:
        """One row per text. Embeddings are looked up for ``piece`` subwords at a time."""
        ids, owner = subwords(texts, int(len(self.embeddings)).bit_length() - 1)
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        for start in range(0, len(ids), piece):
            some, own = ids[start : start + piece], owner[start : start + piece]
            firsts = np.flatnonzero(np.diff(own, prepend=-1))
            sums[own[firsts]] += np.add.reduceat(self.embeddings[some], firsts, axis=0)
        means = sums / np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None]
        return _softmax(means @ self.weights + self.bias)


def _shares(texts: list[str], bits: int) -> np.ndarray:
    """For each text, the share of each hashed subword."""
    ids, owner = subwords(texts, bits)
    counts = np.bincount(owner.astype(np.int64) * 2**bits + ids, minlength=len(texts) * 2**bits).reshape(len(texts), -1)
    return (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def _snippets(text: str, rng: np.random.Generator) -> list[str]:
    """The text and two short stretches of it, since short texts are harder to tell."""
    words = text.split()
    starts = rng.integers(0, max(len(words), 1), 2)
    return [text, *(" ".join(words[start : start + size]) for start, size in zip(starts, rng.integers(1, 13, 2)))]


def train(
    texts: list[str], languages: list[str], dims: int = 16, epochs: int = 6, rate: float = 30.0, bits: int = _BITS,
    max_error: float = 0.01, seed: int = 1,
) -> LanguageModel:
    """Learn from labelled texts. Every fifth of them is kept back for calibration.

    A prediction is accepted from the lowest probability on at which at most
    ``max_error`` of the accepted texts kept back are wrong.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    number = {name: k for k, name in enumerate(names)}
    examples, labels, held = [], [], []
    for k, (text, name) in enumerate(zip(texts, languages)):
        usable = [snippet for snippet in _snippets(text, rng) if _LETTERS.search(snippet)]
        examples += usable
        labels += [number[name]] * len(usable)
        held += [k % 5 == 4] * len(usable)
    labels, held = np.array(labels, int), np.array(held, bool)

    embeddings = rng.normal(0, 1 / dims, (2**bits, dims)).astype(np.float32)
    weights = rng.normal(0, 1, (dims, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    learned = np.flatnonzero(~held)
    steps = epochs * -(-len(learned) // 64)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(learned)
        for start in range(0, len(order), 64):
            batch = order[start : start + 64]
            shares = _shares([examples[i] for i in batch], bits)
            means = shares @ embeddings
            slope = _softmax(means @ weights + bias)
            slope[np.arange(len(batch)), labels[batch]] -= 1
            slope /= len(batch)
            pace = rate * (1 - step / steps)
            back = slope @ weights.T
            weights -= pace / 20 * means.T @ slope
            bias -= pace / 20 * slope.sum(0)
            embeddings -= pace * shares.T @ back
            step += 1
    model = LanguageModel(names, embeddings, weights, bias)
    return _calibrated(model, [examples[i] for i in np.flatnonzero(held)], labels[held], max_error) if held.any() else model


def _calibrated(model: LanguageModel, texts: list[str], labels: np.ndarray, max_error: float) -> LanguageModel:
    """Scales the softmax so that its probabilities fit ``texts`` best, and sets the lowest accepted one."""
    scores = np.log(np.maximum(model.probabilities(texts), 1e-30))
    scales = np.geomspace(0.1, 10, 81)
    losses = [-np.log(np.maximum(_softmax(scores * scale)[np.arange(len(labels)), labels], 1e-30)).mean() for scale in scales]
    scale = scales[int(np.argmin(losses))]
    found = _softmax(scores * scale)
    best = found.max(1)
    order = np.argsort(-best)
    wrong = np.cumsum(found.argmax(1)[order] != labels[order])
    fits = np.flatnonzero(wrong <= max_error * np.arange(1, len(order) + 1))
    min_score = float(best[order[fits[-1]]]) if len(fits) else 1.0
    return LanguageModel(model.languages, model.embeddings, model.weights * scale, model.bias * scale, min_score)


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 1000, max_chars: int = 20_000
) -> LanguageModel:
    """Learn from a sample of ``labelled``: ``texts_per_language`` different texts of at
    most ``max_chars`` characters for each language, chosen by hash.

    Rows without text, language or letters are left out; equal texts count once.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}") & (F.length(text_col) <= max_chars))
    usable = usable.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("draw"))
    drawn = Window.partitionBy("lang").orderBy("draw")
    chosen = usable.select("lang", "draw").distinct().withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= texts_per_language)
    # No more rows than the sample has.
    sample = usable.join(F.broadcast(chosen.select("lang", "draw")), ["lang", "draw"]).groupBy("lang", "draw").agg(F.min("text").alias("text"))
    rows = sample.orderBy("draw", "lang").collect()
    if not rows:
        return LanguageModel([], np.zeros((2, 1), np.float32), np.zeros((1, 0), np.float32), np.zeros(0, np.float32))
    return train([row["text"] for row in rows], [row["lang"] for row in rows])


_PREDICTION = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", output: str = "language", slice_bytes: int = 1_000_000) -> DataFrame:
    """``docs`` with a struct column ``output``: the language, its calibrated
    probability, and whether that is high enough to be accepted.

    The whole text counts. A null text, one without letters, and any text if the model
    knows no language, is ``und`` with score 0 and isn't accepted. Repeated rows get
    equal results and no rows give none. Other columns pass through; a column already
    named ``output`` is replaced. Memory grows with the longest text, by about 40 bytes
    for each character.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(model.languages, object)
        for texts in batches:
            total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(total // slice_bytes, prepend=0)).tolist()
            parts = []
            for start, stop in pairwise(sorted({0, *cuts, len(texts)})):
                found = model.probabilities([text or "" for text in texts.slice(start, stop - start).to_pylist()])
                scores = found.max(1)
                columns = [pa.array(names[found.argmax(1)], pa.string()), pa.array(scores), pa.array(scores >= model.min_score)]
                parts.append(pa.StructArray.from_arrays(columns, fields=list(_PREDICTION)))
            yield pa.concat_arrays(parts) if parts else pa.array([], _PREDICTION)

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not model.languages:
        return docs.withColumn(output, nothing)
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    # Marked so that later uses of the fields don't compute it twice.
    predicted = docs.withColumn("__predicted", predict.asNondeterministic()(F.col(text_col)))
    return predicted.withColumn(output, F.when(has_letter, F.col("__predicted")).otherwise(nothing)).drop("__predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"), F.col("language.accepted").alias("accepted")
    )
