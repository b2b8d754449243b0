"""Quality classifier: a vote of the nearest labelled texts in a latent-semantic space.

Texts are counted as hashed byte 4-grams, those of words that repeat the word before once more
on their own. Counts are weighted by how few labelled texts hold a term, and projected onto the main directions of the labelled texts. The labelled vectors are few (their
number is a parameter) and every task gets them. Cosine products with all of them are exact
and taken block by block, and the nearest vote with their similarity as weight.

Null texts count as empty. A text that has nothing in common with any labelled one gets the
share of good ones among them as its score, and 0.5 if there are none at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from rosterkit.llm.columns import as_bytes
from rosterkit.llm.quality_rules import gram_buckets

GRAMS = 2048  # terms for 4-grams of the text
AGAIN = 32  # terms for 4-grams of words that repeat the word before
TERMS = GRAMS + AGAIN
DIRECTIONS = 64
MOST_LABELLED = 2000
NEIGHBOURS = 15
BLOCK = 512


def term_counts(text: bytes) -> np.ndarray:
    """The logarithm of how often each term occurs, plus one."""
    words = text.split()
    again = b" ".join(word for word, before in zip(words[1:], words) if word == before)
    grams = np.bincount(gram_buckets(text) >> 5, minlength=GRAMS)
    return np.log1p(np.append(grams, np.bincount(gram_buckets(again) >> 11, minlength=AGAIN))).astype("f4")


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)


def labelled_counts(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Term counts and labels of up to ``most`` labelled documents, half of them of each label.

    ``labels`` has doc_id and label (0 or 1); a hash of the id picks the documents.
    """
    def some(label: int) -> DataFrame:
        return labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2)

    @arrow_udf("binary")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([term_counts(text).tobytes() for text in as_bytes(texts)], pa.binary())

    chosen = F.broadcast(some(0).unionByName(some(1)).select("doc_id", "label"))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("label", count("text").alias("counts"))
    table = rows.limit(2 * most).toArrow()  # more rows than labels only if ids repeat
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), "f4").reshape(-1, TERMS)
    return counts, np.asarray(table["label"], "f4")


def scores(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text), learned from ``labels``."""
    counts, label = labelled_counts(docs, labels, most)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype("f4") + 1
    _, _, directions = np.linalg.svd(unit_rows(counts * weights), full_matrices=False)
    project = (weights[:, None] * directions[:DIRECTIONS].T).astype("f4")
    known, base = unit_rows(counts @ project), float(label.mean()) if len(label) else 0.5
    shared = docs.sparkSession.sparkContext.broadcast((project, known, label))

    @arrow_udf("double")
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        project, known, label = shared.value
        for texts in batches:
            out = []
            for start in range(0, len(texts), BLOCK):
                block = np.stack([term_counts(text) for text in as_bytes(texts.slice(start, BLOCK))])
                near = np.maximum(unit_rows(block @ project) @ known.T, 0)
                if near.shape[1] > NEIGHBOURS:
                    best = np.argpartition(-near, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
                    near, votes = np.take_along_axis(near, best, 1), label[best]
                else:
                    votes = np.broadcast_to(label, near.shape)
                total = near.sum(1)
                out.append(np.where(total > 0, (near * votes).sum(1) / np.maximum(total, 1e-9), base))
            yield pa.array(np.concatenate([np.empty(0), *out]).clip(0, 1), pa.float64())

    return docs.select("doc_id", vote("text").alias("score"))
