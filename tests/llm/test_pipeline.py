"""Test the corpus pipeline end to end on injected defects, edge-case rows and empty input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from motorlake.sources.staging import stage
from motorlake.sources.tables import create_literal_df
from tests.helpers import rows
from tests.llm.corpus import documents, random_prose


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus: documents 0-99 are clean, 100-139 toxic, 140-141 near-duplicates, 142 contaminated."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        random_prose(n, 3_000 if n == 1 else 80)
        + (" blorgsnatch" * 3 if n >= 100 else "")
        for n in range(140)
    ]
    texts += [
        texts[0].upper(),
        texts[1] + " more",
        f"{random_prose('host', 80)} {random_prose('item', 15)}",
    ]
    tables = {
        "documents": documents(
            spark, [(n, text, "en", f"source {n % 2}") for n, text in enumerate(texts)]
        ),
        "labels": create_literal_df(
            spark,
            [(n, int(n >= 100)) for n in range(30, 130)],
            "doc_id long, toxic int",
        ),
        "benchmark": create_literal_df(
            spark, [(1, random_prose("item", 40))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_pipeline_stages(spark, docs, folder) -> list:
    results = []
    for _, transform in corpus_pipeline.STAGES:
        results.append(docs := stage(transform(spark, docs, folder)))
    return results


def test_each_stage_removes_only_its_target_documents(spark, corpus_dir):
    results = run_pipeline_stages(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    non_toxic, deduplicated, decontaminated, mixed, sharded = (
        [doc_id for (doc_id,) in rows(result, "doc_id")] for result in results
    )
    assert (non_toxic, deduplicated, decontaminated) == (
        [*range(100), 140, 141, 142],
        [*range(100), 142],
        [*range(100)],
    )
    assert sharded == mixed and max(map(mixed.count, decontaminated)) == 2
    assert rows(corpus_pipeline.run(spark, corpus_dir)) == rows(results[-1])


@pytest.mark.parametrize("kept", [True, False], ids=["odd rows", "no rows"])
def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, corpus_dir, odd_documents, kept
):
    df = odd_documents.filter(F.lit(kept))
    *filtered, sharded = run_pipeline_stages(spark, df, corpus_dir)
    assert all(result.dtypes == odd_documents.dtypes for result in filtered)
    assert sharded.count() == filtered[-1].count() and sharded.isEmpty() == df.isEmpty()
