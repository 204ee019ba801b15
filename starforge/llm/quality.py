"""Document quality from learned subword embeddings.

Each word stands for itself and for the runs of 3 and 4 characters in it. All of these are hashed
to rows of one table of vectors. Of pairs of words, those of a word with itself have a row, which
all of them share. A document is the average of its vectors, and a softmax over the two labels
reads it. The table and the softmax are learned together.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.arrow import BoundedCache
from starforge.llm.samples import held_out, labelled_sample
from starforge.session import table_path

BUCKETS = 1 << 17
SIZE = 8
#: Labelled documents of each label that the model is fitted on at most.
SAMPLE = 1500
EPOCHS = 4
RATE = 0.5
#: Zero vectors that each average includes, so that a few words alone decide little.
PADDING = 30
#: Stands for a word that repeats the word before it. White space can't be part of a word.
AGAIN = b" "
#: Documents that score less are rejected.
THRESHOLD = 0.3


def subwords(word: bytes) -> list[int]:
    """Table rows of a word and of its runs of 3 and 4 bytes, its borders included."""
    marked = b"<" + word + b">"
    runs = [marked[at : at + size] for size in (3, 4) for at in range(len(marked) - size + 1)]
    return [zlib.crc32(run) % BUCKETS for run in [b"=" + word, *runs]]


def words_of(text: str | None) -> tuple[list[bytes], int]:
    """The words of a text and how many of them repeat the word before."""
    words = (text or "").encode().split()
    return words, sum(map(eq, words, islice(words, 1, None)))


def train(texts: list[str], labels: list[int], seed: int = 1) -> np.ndarray:
    """Fit the vectors and the softmax by stochastic gradient descent, a document at a time.

    Documents of the rarer label count for more, so that both labels weigh the same. Returns one
    number for each table row, the last for the intercept: a document's log-odds of label 1 are
    the average over its table rows plus the intercept.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE))
    softmax, bias = np.zeros((SIZE, 2)), np.zeros(2)
    of_word = BoundedCache(subwords)
    bags = []
    for text in texts:
        counts: Counter[int] = Counter()
        words, again = words_of(text)
        for word, times in [*Counter(words).items(), (AGAIN, again)]:
            for row in of_word[word]:
                counts[row] += times
        rows = np.fromiter(counts.keys(), dtype=np.int64, count=len(counts))
        shares = np.fromiter(counts.values(), dtype=np.float64, count=len(counts))
        bags.append((rows, shares / (shares.sum() + PADDING)))
    weight = {label: len(labels) / (2 * n) for label, n in Counter(labels).items()}
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for at in random.permutation(len(bags)):
            (rows, shares), label = bags[at], labels[at]
            average = shares @ vectors[rows]
            logits = average @ softmax + bias
            chances = np.exp(logits - logits.max())
            error = chances / chances.sum()
            error[label] -= 1
            error *= rate * weight[label]
            # A row's gradient is scaled by its share; the table learns faster to make up for that.
            vectors[rows] -= np.outer(np.minimum(1.0, 20 * shares), softmax @ error)
            softmax -= np.outer(average, error)
            bias -= 0.1 * error
    return np.append(vectors @ (softmax[:, 1] - softmax[:, 0]), bias[1] - bias[0])


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE) -> np.ndarray:
    """The model of :func:`train`, from at most ``per_label`` whole texts of each label.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (0 or 1). Rows
    with a NULL teach nothing. Without any labels, every document gets a score of 0.5.
    """
    picked = labelled_sample(labels.select("doc_id", "quality").where("quality IN (0, 1)").distinct(), "quality", per_label)
    if not picked:
        return np.zeros(BUCKETS + 1)
    label_of = {row["doc_id"]: int(row["quality"]) for row in picked}
    chosen = docs.sparkSession.createDataFrame([(key,) for key in label_of], docs.select("doc_id").schema)
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id", "left_semi").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"]))
    return train([row["text"] for row in rows], [label_of[row["doc_id"]] for row in rows])


def quality_of(text: Column, model: np.ndarray) -> Column:
    """The chance, from 0 to 1, that each whole text has label 1. NULL is read as an empty text."""
    weights = model.astype(np.float32)

    def weigh(word: bytes) -> complex:
        rows = subwords(word)
        return complex(float(weights[rows].sum()), len(rows))

    cache = BoundedCache(weigh)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chances = []
        for value in texts:
            words, again = words_of(value.as_py())
            total = sum(map(cache.__getitem__, words), again * cache[AGAIN])
            odds = total.real / (total.imag + PADDING) + float(weights[-1])
            chances.append(1 / (1 + math.exp(-max(-50.0, min(50.0, odds)))))
        return pa.array(chances, pa.float64())

    return score(text)


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = learn_quality(docs, labels.where(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
