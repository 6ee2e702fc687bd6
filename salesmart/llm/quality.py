"""A text-quality classifier: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.llm.boosting import Trees, fit

#: A document with a lower score is rejected.
LEAST_SCORE = 0.3

#: Labelled documents that the classifier is fitted on, at most; they are gathered on the driver as numbers.
TRAINING_DOCUMENTS = 20_000

_SYMBOLS = "#$%&*+<=>@[]^_`{|}~\\"


def statistics(text: str) -> tuple[float, ...]:
    """What the classifier sees of a text: sizes, and shares of odd characters, capitals and repetition."""
    words, lines = text.split(), text.split("\n")
    size, n_words = max(1, len(text)), max(1, len(words))
    return (
        np.log1p(len(text)),
        np.log1p(len(words)),
        sum(map(len, words)) / n_words,
        sum(map(text.count, _SYMBOLS)) / size,
        text.count("!") / size,
        (text.count(",") + text.count(".")) / size,
        sum(map(text.count, "0123456789")) / size,
        sum(map(str.isupper, words)) / n_words,
        sum(map(str.isalpha, words)) / n_words,
        len(set(words)) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(set(lines)) / len(lines),
        len(lines) / n_words,
    )


_FEATURES = len(statistics(""))


def _features(texts: list[str]) -> np.ndarray:
    return np.array([statistics(text) for text in texts], float).reshape(-1, _FEATURES)


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Trees:
    """Fit the classifier on `labels.quality` (1 good, 0 bad) of documents not held out.

    A document is held out, for tests of the classifier, if crc32 of its id's decimal text
    is divisible by 5. Of the others the `most` with the smallest id hashes are taken.
    Null labels and labels without a document teach nothing; of documents that share an id
    one teaches.
    """
    learnt = labels.filter(F.col("quality").isin(0, 1) & ~held_out("doc_id")).select("doc_id", "quality").distinct()
    sample = learnt.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            features = pa.array(list(_features(texts)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), features], names)

    names = ["doc_id", "quality", "features"]
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")
    rows = labelled.mapInArrow(measured, "doc_id long, quality int, features array<double>")
    rows = rows.groupBy("doc_id", "quality").agg(F.min("features").alias("features")).toPandas()
    rows = rows.sort_values(["doc_id", "quality"])
    features = np.array(rows["features"].tolist(), float).reshape(-1, _FEATURES)
    return fit(features, rows["quality"].to_numpy(float))


def held_out(doc_id: str):
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _score(trees: Trees):
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield pd.Series(trees.scores(_features(some.fillna("").tolist())))

    return score


def score_documents(documents: DataFrame, trees: Trees) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher: better), predicted (1: keep), one row for each input row.

    Null and empty texts are scored as texts of no words. Only the text is looked at;
    further columns are ignored.
    """
    scored = documents.select("doc_id", _score(trees)("text").alias("score"))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    )


def keep_good(documents: DataFrame, trees: Trees) -> DataFrame:
    """The documents that the classifier doesn't reject, with all their columns; a null text is judged as an empty one."""
    return documents.filter(_score(trees)("text") >= LEAST_SCORE)
