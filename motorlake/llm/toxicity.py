"""Toxicity scoring: fit a subword classifier on a bounded sample of labelled texts, then score every text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.llm.batches import TextBatch, apply_text_kernel, iter_text_batches
from motorlake.llm.rows import alias_columns, pack_rows, text_or_empty, unpack_rows
from motorlake.llm.subword_model import SubwordBags, SubwordClassifier

THRESHOLD = 0.5
# N-grams are stored once per distinct word in a batch, so a few large batches use less memory than many small ones.
TRAINING_BATCH_BYTES = 3 * 2**20


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_texts: int = 5_000,
    max_bytes: int = 16 * 2**20,
    seed: int = 0,
) -> SubwordClassifier:
    """Fit a classifier on documents whose ``toxic`` value in ``labels`` is 0 or 1, using only text features.

    Texts are sampled by a seeded content hash and never truncated. The ``max_texts`` and ``max_bytes`` limits are
    split evenly between the classes. Identical texts are deduplicated and labelled toxic if at least half of their
    labels are toxic. Null IDs, other label values and empty texts are excluded from training.
    """
    digest = F.xxhash64(F.lit(seed), text_or_empty())
    metadata_df = documents.select(
        "doc_id", *alias_columns(digest=digest, bytes=F.octet_length(text_or_empty()))
    )
    valid_labels_df = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    ).filter("toxic IN (0, 1)")
    candidates_df = (
        metadata_df.filter(F.col("bytes").between(1, max_bytes // 2))
        .join(valid_labels_df.distinct(), "doc_id")
        .groupBy("digest", "bytes")
        .agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    )
    non_toxic_df, toxic_df = (
        candidates_df.filter(F.col("toxic") == label)
        .orderBy("digest")
        .limit(max_texts // 2)
        for label in (0, 1)
    )
    remaining_bytes = [max_bytes // 2] * 2
    label_by_digest = {}
    for key, size, label in sorted(non_toxic_df.union(toxic_df).collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            label_by_digest[key] = label

    is_sampled = F.expr(
        f"digest IN ({', '.join(f'{key}L' for key in label_by_digest) or 'NULL'})"
    )
    sample = (
        documents.select(
            *alias_columns(digest=digest, text=text_or_empty().cast("binary"))
        )
        .filter(is_sampled)
        .distinct()
    )
    sample = sample.toArrow().sort_by("digest")
    batches = list(
        map(
            SubwordBags.of,
            iter_text_batches(sample["text"].combine_chunks(), TRAINING_BATCH_BYTES),
        )
    )
    sample_labels = np.array(
        [label_by_digest[key] for key in sample["digest"].to_pylist()], np.int64
    )
    # Release unused memory, which Arrow's pool would otherwise retain for the lifetime of the application.
    del sample
    pa.default_memory_pool().release_unused()
    return SubwordClassifier.fit(batches, sample_labels, seed=seed)


def score_toxicity(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] for the full ``text``. Null text and text without words score 0."""
    packed_df = pack_rows(documents, score=_score(model))
    return unpack_rows(packed_df, score=F.col("score"))


def drop_toxic(
    documents: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, leaving the schema unchanged."""
    return documents.filter(_score(model) < threshold)


def _score(model: SubwordClassifier) -> Column:
    predict_proba = model.predictor()

    def score_batch(texts: TextBatch) -> pa.Array:
        bags = SubwordBags.of(texts)
        return pa.array(predict_proba(bags) * (texts.tally(bags.text_of_use) > 0))

    return apply_text_kernel(score_batch, "double", F.col("text"))
