"""Text quality by how well dictionaries of good and of bad text compress it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.session import ship_package

LEVEL = 3


def build_dictionary(texts: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of at most ``size`` bytes.

    Too little text to train on serves as the dictionary itself.
    """
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(texts)[:size]


def compression_measures(texts: Iterable[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Two numbers per text, taken from its sizes under both dictionaries.

    The first is how many bytes the bad dictionary needs beyond the good one, per
    byte of text. The second is the logarithm of the smaller compressed share, which tells
    endless repetition. An empty text has zeros.
    """
    compressors = []
    for content in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False))
    with_good, with_bad = compressors
    sizes = np.array([(len(text), len(with_good.compress(text)), len(with_bad.compress(text))) for text in texts], dtype=float).reshape(-1, 3)
    length = np.maximum(sizes[:, 0], 1)
    measures = np.column_stack([(sizes[:, 2] - sizes[:, 1]) / length, np.log(sizes[:, 1:].min(axis=1) / length)])
    return np.where(sizes[:, :1] > 0, measures, 0.0)


def probability(measures: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The logistic curve over an intercept and the measures."""
    return 1 / (1 + np.exp(-np.clip(weights[0] + measures @ weights[1:], -30, 30)))


def fit_logistic(measures: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Intercept and slopes of the probability of label 1, by Newton's method."""
    middle, scale = measures.mean(axis=0), measures.std(axis=0) + 1e-9
    design = np.column_stack([np.ones(len(measures)), (measures - middle) / scale])
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        chance = probability(design[:, 1:], weights)
        slope = design.T @ (labels - chance) - ridge * weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + ridge * np.eye(len(weights))
        step = np.clip(np.linalg.solve(curve, slope), -5, 5)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    slopes = weights[1:] / scale
    return np.concatenate([[weights[0] - slopes @ middle], slopes])


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the curve that turns compressed sizes into a probability.

    Without dictionaries every text gets the probability of the intercept.
    """

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, texts: Column) -> Column:
        """Probability from 0 to 1 that a text is good; null counts as empty."""
        good, bad, weights = self.good, self.bad, np.array(self.weights)

        @F.pandas_udf("double")
        def of_batch(batch: pd.Series) -> pd.Series:
            if good and bad:
                measures = compression_measures((text or b"" for text in batch), good, bad)
            else:
                measures = np.zeros((len(batch), len(weights) - 1))
            return pd.Series(probability(measures, weights))

        return of_batch(F.encode(texts, "utf-8"))


def train(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    labels: DataFrame,
    label_id_col: str,
    label_col: str,
    rows_per_class: int = 2000,
    largest_text: int = 32_768,
    dictionary_bytes: int = 40_960,
) -> CompressionModel:
    """Learn the model from a bounded sample of labelled documents (label 1: good, 0: bad).

    About ``rows_per_class`` labels of each class are drawn by a hash of the id; of their documents,
    those of up to ``largest_text`` bytes are used, so the driver holds at most
    2 x ``rows_per_class`` x ``largest_text`` bytes. One half builds the dictionaries. The other half
    calibrates the score, which is then corrected for how often each class has labels.

    Null ids, null labels and null texts are not learnt from. Without examples of both classes,
    every text scores the share of good labels (1 without any label).
    """
    spark = docs.sparkSession
    ship_package(spark)
    marked = labels.select(labels[label_id_col].alias("id"), labels[label_col].cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    counts = {row["label"]: row["count"] for row in marked.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, rows_per_class / max(1, counts.get(1, 0))).otherwise(rows_per_class / max(1, counts.get(0, 0)))
    sample = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["id"])
    texts = docs.select(docs[id_col].alias("id"), F.encode(docs[text_col], "utf-8").alias("text")).where(F.length("text").between(1, largest_text))
    rows = sorted(texts.join(F.broadcast(sample), "id").select("id", "label", "text").collect())

    by_class = [[row for row in rows if row["label"] == label] for label in (0, 1)]
    building = [[bytes(row["text"]) for row in part[::2]] for part in by_class]
    held = [row for part in by_class for row in part[1::2]]
    good_share = counts.get(1, 0) / sum(counts.values()) if counts else 1.0
    odds = min(max(good_share, 1e-9), 1 - 1e-9)
    if not all(building) or {row["label"] for row in held} != {0, 1}:
        return CompressionModel(b"", b"", (float(np.log(odds / (1 - odds))), 0.0, 0.0))
    # Equal sizes, so that neither dictionary wins by knowing more text.
    size = min(dictionary_bytes, *(sum(map(len, part)) // 4 for part in building))
    bad, good = (build_dictionary(part, size) for part in building)
    drawn = np.array([row["label"] for row in held], dtype=float)
    weights = fit_logistic(compression_measures((bytes(row["text"]) for row in held), good, bad), drawn)
    # The sample holds the classes in other shares than the labels do.
    weights[0] += np.log(odds / (1 - odds)) - np.log(drawn.mean() / (1 - drawn.mean()))
    return CompressionModel(good, bad, tuple(map(float, weights)))
