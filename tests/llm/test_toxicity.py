"""Test the toxicity classifier on held-out rows and unseen spellings."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlake.llm import queries
from motorlake.llm.subword_model import NUM_BUCKETS, SubwordBags
from motorlake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from motorlake.sources.tables import create_literal_df
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_text_batch, documents, random_prose

# Made-up insults, plus misspellings that do not appear in the training data.
TOXIC_WORDS = ["blorgsnatch", "quizzlewump", "frumpdoodle"]
MISSPELLED_TOXIC_WORDS = ["blorgsnatchh", "QUIZZLEWUMPS", "frumpd0odle", "bl!orgsnatch"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text_with_words(seed: object, extra_words: list[str]) -> str:
    words = random_prose(seed, 60).split() + extra_words
    random.Random(str(seed)).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (
            n,
            make_text_with_words(
                n, [TOXIC_WORDS[n % 3]] * (1 + n % 2) if n % 5 == 0 else []
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (1, None),
        (2, 7),
        (None, 1),
        (3, 0),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, records), create_literal_df(spark, labels, LABEL_SCHEMA)
    )


def test_drops_unseen_misspellings_and_keeps_clean_texts(spark, model):
    toxic = [
        (n, make_text_with_words(f"t{n}", [word] * 3))
        for n, word in enumerate(MISSPELLED_TOXIC_WORDS)
    ]
    clean = [(100 + n, make_text_with_words(f"c{n}", [])) for n in range(50)]
    assert rows(drop_toxic(documents(spark, toxic + clean), model), "doc_id") == [
        row[:1] for row in clean
    ]


def test_score_is_softmax_of_mean_embedding(model):
    bags = SubwordBags.of(make_text_batch(["ab, AB quizzlewump"]))
    counts = np.repeat([2, 1], bags.ngrams_of_word)
    assert counts.sum() == 2 * 3 + (11 + 10 + 9 + 8)
    logits = (
        np.average(model.embeddings[bags.bucket_of_ngram], axis=0, weights=counts)
        @ model.output
        + model.bias
    )
    assert model.predictor()(bags) == pytest.approx(
        np.exp(logits[1] - np.logaddexp(*logits))
    )


def test_backward_pass_is_transpose_of_mean_pooling():
    rng = np.random.default_rng(0)
    bags = SubwordBags.of(
        make_text_batch([random_prose(1, 30), "", random_prose(1, 50)])
    )
    per_bucket = rng.normal(size=NUM_BUCKETS)
    per_text = rng.normal(size=3)
    assert bags.mean(per_bucket) @ per_text == pytest.approx(
        bags.spread(per_text) @ per_bucket
    )


def test_recall_and_false_positive_rate_on_held_out_sample(spark, data_dir, sample):
    scored = {row[0]: row for row in rows(queries.toxicity_scores(spark, data_dir))}
    assert len(scored) == len(sample("documents"))
    for doc_id, held_out, score, predicted in scored.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    holdout = [
        (label["toxic"], scored[label["doc_id"]][3])
        for label in sample("labels")
        if scored[label["doc_id"]][1]
    ]
    false_positive_rate, recall = (
        np.mean([predicted for toxic, predicted in holdout if toxic == label])
        for label in (0, 1)
    )
    assert false_positive_rate <= 0.03 and recall >= 0.8


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    flipped = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    corpus, labels = (
        queries.read_table(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    baseline_model = queries.train_toxicity_model(corpus, tiny_dir)
    flipped_model = queries.train_toxicity_model(corpus.repartition(3), str(tmp_path))
    assert np.array_equal(baseline_model.embeddings, flipped_model.embeddings)


def test_edge_case_rows_are_scored_without_truncation(
    spark, model, odd_documents, no_documents
):
    scores = rows(score_toxicity(odd_documents, model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert [score for doc_id, score in scores if doc_id in (1, 2, 3)] == [0, 0, 0]
    assert drop_toxic(odd_documents, model).dtypes == odd_documents.dtypes
    assert drop_toxic(
        documents(spark, [(1, random_prose(1, 200_000) + " blorgsnatch" * 8_000)]),
        model,
    ).isEmpty()
    assert score_toxicity(no_documents, model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(4, 0), (1, 1), (2, 1)]])
def test_drops_nothing_without_toxic_training_examples(spark, odd_documents, labels):
    model = fit_toxicity(odd_documents, create_literal_df(spark, labels, LABEL_SCHEMA))
    assert drop_toxic(odd_documents, model).count() == len(EDGE_CASE_ROWS)
