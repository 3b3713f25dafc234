"""Detect and remove training documents that contain benchmark text, using the positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.positional_index import (
    PositionalIndex,
    build_postings,
    extract_terms,
)
from motorlake.llm.rows import (
    document_key,
    alias_columns,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from motorlake.operators.joins import broadcast_join_stored_if_small
from motorlake.sources.staging import StagingArea, stage

WINDOW_WORDS = 10


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    staging: StagingArea,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Search the index for every benchmark n-gram and return the matches with the ``item_ids`` containing the n-gram.

    ``benchmark`` has columns ``item_id, text``. An n-gram is ``window_words`` consecutive terms of an item. A shorter
    item yields a single n-gram, and an item with no terms yields none.
    """
    items = benchmark.select(
        "item_id", extract_terms(text_or_empty()).alias("terms")
    ).filter("size(terms) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - window_words + 1, F.lit(1))
    )
    ngram_col = F.explode(
        F.transform(starts, lambda start: F.slice("terms", start, window_words))
    ).alias("terms")
    ngrams = (
        items.select("item_id", ngram_col)
        .groupBy("terms")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    # The generated ids are non-deterministic, so materialise them to keep them stable.
    ngrams = staging.stage(
        ngrams.withColumn("phrase_id", F.monotonically_increasing_id())
    )
    matches = staging.stage(index.search(ngrams, staging, slop))
    return broadcast_join_stored_if_small(
        matches, ngrams.drop("terms"), ["phrase_id"], "inner"
    ).drop("phrase_id")


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, contaminated`` for each input row of ``doc_id, text``.

    ``n_hit`` counts the words covered by any match, and ``item_ids`` lists the matched items in ascending order. An
    item with a null id counts towards ``n_hit`` but is not listed. Null texts have no words. Other columns are ignored.
    """
    with StagingArea(documents.sparkSession) as staging:
        index = PositionalIndex(staging.stage(build_postings(documents)))
        matches = find_benchmark_matches(index, benchmark, staging, window_words, slop)
        positions = matches.select(
            "document",
            F.explode(F.sequence("start", F.col("end") - 1)).alias("position"),
        )
        items = matches.select("document", F.explode("item_ids").alias("item_id"))
        agg_cols = alias_columns(
            n_hit=F.size(F.collect_set("position")),
            item_ids=F.sort_array(F.collect_set("item_id")),
        )
        hits = stage(
            positions.unionByName(items, allowMissingColumns=True)
            .groupBy("document")
            .agg(*agg_cols)
        )
        indexed_docs = stage(index.documents())
    output_cols = alias_columns(
        n_words=F.col("n_words").cast("long"),
        n_hit=F.zeroifnull("n_hit").cast("long"),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.isnotnull("n_hit"),
    )
    return broadcast_join_stored_if_small(indexed_docs, hits, ["document"]).select(
        "document.doc_id", *output_cols
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that contain any benchmark n-gram, preserving all columns. Rows with null or empty text are kept."""
    with StagingArea(documents.sparkSession) as staging:
        index = PositionalIndex(staging.stage(build_postings(documents)))
        contaminated_keys = stage(
            find_benchmark_matches(index, benchmark, staging, window_words, slop)
            .select("document")
            .distinct()
        )
    return unpack_rows(
        broadcast_join_stored_if_small(
            pack_rows(documents, document=document_key()),
            contaminated_keys,
            ["document"],
            "left_anti",
        )
    )
