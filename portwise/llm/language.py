"""Language identification with string kernels.

The similarity of two texts is the share of character n-grams (one to four characters, all lengths
blended, presence only) that both contain. A few labelled texts serve as the landmarks of a Nyström
approximation of that kernel: they only span the space that scores come from. Ridge regression over
all labelled texts, each language weighing the same, gives one scorer per language; tasks sum what it
needs, so no text leaves them. The kernel is linear in the presence of hashed n-grams, so the landmarks
fold into one weight matrix, and a text's score is a sum over its whole n-gram set.

Texts that are NULL or have no letter are ``und`` with score 0; so is every text when nothing is
labelled. Ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

UNKNOWN = "und"
MAX_LENGTH = 4
BITS = 16
LANDMARKS = 256
RIDGE = 1e-2
LEFT_OUT = 0.005

#: The score of a text that shares nothing with the texts learnt from.
UNFAMILIAR = 0.5

#: Long texts are read in slices of this many characters.
SLICE = 1 << 20
BLOCK = 64


def mark_ngrams(text: str) -> np.ndarray:
    """For every bucket, whether the text has an n-gram in it."""
    row = np.zeros(1 << BITS, bool)
    text = text.lower()
    for at in range(0, len(text), SLICE):
        piece = text[at : at + SLICE + MAX_LENGTH - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = np.zeros(len(codes), np.uint32)
        for n in range(MAX_LENGTH):
            if n >= len(codes):
                break
            grams = grams[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
            row[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
    return row


@F.arrow_udf(BinaryType())
def _packed_presence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        texts = (t.as_py() or "" for t in batch)
        yield pa.array([np.packbits(mark_ngrams(t)).tobytes() for t in texts], pa.binary())


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, per n-gram bucket, the weight towards each."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """One score from 0 to 1 per text and language."""
        found = [np.flatnonzero(mark_ngrams(t)) for t in texts]
        sums = [self.weights[own].sum(axis=0, dtype=np.float64) / np.sqrt(max(len(own), 1)) for own in found]
        return np.clip((np.stack(sums) + 1) / 2, 0, 1)


def labelled_texts(docs: DataFrame, id_col: str, text_col: str, label_col: str, wanted: Column) -> DataFrame:
    """``id``, ``label`` and ``text`` of all ``wanted`` documents that have a label and a text."""
    return docs.where(wanted & F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).alias("text")
    )


def _landmarks(labelled: DataFrame, most: int) -> np.ndarray:
    """Packed n-gram presence of ``most`` texts chosen by id hash, as many of each language as there are."""
    ids = labelled.select("id", "label", F.xxhash64("id").alias("turn"))
    first = Window.partitionBy("label").orderBy("turn", "id")
    chosen = (
        ids.withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= most)
        .orderBy("place", "turn", "label").limit(most)
        .select("id").distinct()
    )
    rows = labelled.join(F.broadcast(chosen), "id").select("id", "label", _packed_presence("text").alias("grams")).collect()
    rows.sort(key=lambda r: (r["id"], r["label"], r["grams"]))
    return np.array([np.frombuffer(r["grams"], np.uint8) for r in rows[:most]], np.uint8)


SUMS = "place int, label string, task int, sums array<double>"


def _kernel_sums(marks: np.ndarray):
    """Sums over a task's texts: similarities to the landmarks by language, and their products by landmark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = marks.view(np.uint64)
        sizes = np.bitwise_count(words).sum(axis=1, dtype=np.int64)
        products, by_language = np.zeros((len(marks), len(marks))), {}
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = batch.slice(start, BLOCK)
                kernel = np.zeros((len(rows), len(marks)))
                for text, row in zip(rows.column("text"), kernel):
                    own = np.packbits(mark_ngrams(text.as_py())).view(np.uint64)
                    shared = np.bitwise_count(words & own).sum(axis=1, dtype=np.int64)
                    row[:] = shared / np.sqrt(np.maximum(sizes * int(np.bitwise_count(own).sum(dtype=np.int64)), 1))
                weighted = kernel * rows.column("weight").to_numpy()[:, None]
                products += kernel.T @ weighted
                for label, row in zip(rows.column("label").to_pylist(), weighted):
                    by_language[label] = by_language.get(label, 0) + row
        if by_language:
            sums, names = [*products, *by_language.values()], [*[None] * len(marks), *by_language]
            places = [*range(len(marks)), *[-1] * len(by_language)]
            task = [TaskContext.get().partitionId()] * len(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array(places, pa.int32()), pa.array(names, pa.string()), pa.array(task, pa.int32()),
                 pa.array(sums, pa.list_(pa.float64()))], names=["place", "label", "task", "sums"])

    return add


def _add_tasks(rows: pa.Table) -> pa.Table:
    """One row with the sums of all tasks, added in the same order every time."""
    rows = rows.sort_by("task")
    total = np.sum(rows.column("sums").to_pylist(), axis=0)
    return rows.slice(0, 1).set_column(3, "sums", pa.array([total], pa.list_(pa.float64())))


def fit_languages(labelled: DataFrame, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Learn from all rows of ``labelled``, which has columns ``id``, ``label`` and ``text``."""
    packed = _landmarks(labelled, landmarks)
    if not len(packed):
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    weights = labelled.groupBy("label").agg((1 / F.count(F.lit(1))).cast("double").alias("weight"))
    sums = (
        labelled.join(F.broadcast(weights), "label").select("label", "text", "weight")  # one row per language
        .mapInArrow(_kernel_sums(packed), SUMS)
        .groupBy("place", "label").applyInArrow(_add_tasks, SUMS).collect()
    )
    products = np.array([r["sums"] for r in sorted((r for r in sums if r["label"] is None), key=lambda r: r["place"])])
    by_language = {r["label"]: np.array(r["sums"]) for r in sums if r["label"] is not None}
    languages = sorted(by_language)

    marks = np.unpackbits(packed, axis=1).astype(np.float32)
    marks /= np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    # Texts are wanted at 1 by their own language's scorer and at -1 by the others.
    own = np.stack([by_language[x] for x in languages], axis=1)
    wanted = root.T @ (2 * own - own.sum(axis=1, keepdims=True))
    penalty = ridge * len(languages) / len(packed) * np.eye(root.shape[1])
    solved = np.linalg.solve(root.T @ products @ root + penalty, wanted)
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text."""
    fields = [pa.field("lang_pred", pa.string()), pa.field("score", pa.float64())]

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            for start in range(0, len(batch), BLOCK):
                texts = batch.slice(start, BLOCK).to_pylist()
                known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
                if not known or not model.languages:
                    continue
                found = model.scores([texts[i] for i in known])
                best = found.argmax(axis=1)
                for i, k, s in zip(known, best, found[np.arange(len(known)), best]):
                    names[start + i], scores[start + i] = model.languages[k], s
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], fields=fields)

    return predict(text)


def least_familiar_score(held_out: DataFrame, model: LanguageModel, left_out: float = LEFT_OUT) -> float:
    """The score that all but a share ``left_out`` of held-out texts of known languages reach.

    Takes all of them, with columns ``label`` and ``text``. Texts in other languages are like no
    language's texts, so their best score stays near one half, below nearly all familiar texts.
    """
    right = held_out.select("label", predict_language(F.col("text"), model).alias("found")).where("label = found.lang_pred")
    return right.agg(F.percentile_approx("found.score", left_out)).first()[0] or 0.0


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, chosen by a checksum of their id, never teaches a model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def identify_languages(docs: DataFrame) -> DataFrame:
    """Each document's language, learnt from the labelled documents that aren't held out."""
    model = fit_languages(labelled_texts(docs, "doc_id", "text", "lang", ~is_held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
        predict_language(F.col("text"), model).alias("found"),
    ).select("doc_id", "held_out", "found.*")
