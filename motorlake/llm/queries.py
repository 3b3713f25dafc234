"""Predefined queries. Each applies one operator with production settings to a full table in a corpus directory."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm.archive_reader import read_archives, resolve_revisits
from motorlake.llm.archive_writer import write_archives
from motorlake.llm.chat import audit_windows, format_conversations
from motorlake.llm.decontamination import measure_contamination
from motorlake.llm.mixing import MixtureConfig, plan_mixture
from motorlake.llm.pii import SpanTagger, detect_pii
from motorlake.llm.pii_examples import build_example_table
from motorlake.llm.pii_patterns import RULES
from motorlake.llm.quality import evaluate_quality
from motorlake.llm.rows import alias_columns, text_or_empty, word_count
from motorlake.llm.sharding import assign_shards
from motorlake.llm.simhash import near_duplicate_groups
from motorlake.llm.subword_model import SubwordClassifier
from motorlake.llm.token_counts import UnigramTokenizer, count_tokens
from motorlake.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from motorlake.sources.staging import stage, temporary_folder
from motorlake.sources.tables import table_path

MIXTURE = MixtureConfig(weights=(5, 2, 1), volume=1.5, most_repeats=2)
NUM_SHARDS = 16
TOKENIZER_FILE = "piece_bpe_32k.model"
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def load_default_tokenizer(folder: str | None = None) -> UnigramTokenizer:
    """Load the tokenizer from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return UnigramTokenizer(
        Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def is_held_out() -> Column:
    """Return whether a document's label is held out from training for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def train_toxicity_model(documents: DataFrame, data_dir: str) -> SubwordClassifier:
    """Train the classifier on ``documents`` using the labels in ``data_dir`` that are not held out."""
    return fit_toxicity(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def chat_window_audit(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations as token-limited training windows, then read each conversation back and hash it."""
    return audit_windows(
        format_conversations(turns, load_default_tokenizer(tokenizer_dir).count)
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using the fixed rules and its robust distance from its language and source group."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance", "scope"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the held-out set."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents.select("doc_id", "text"), train_toxicity_model(documents, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        *alias_columns(
            held_out=is_held_out(), score=F.col("score"), predicted=predicted
        ),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources to their target word counts and report how many words each document contributes."""
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = stage(
        read_table(spark, data_dir, "documents").select("doc_id", "source", size)
    )
    mixture_plan = plan_mixture(doc_sizes, F.col("size"), MIXTURE).withColumn(
        "taken", F.col("copies") * F.col("size")
    )
    return mixture_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes."""
    sharded = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    )
    metadata_cols = alias_columns(
        text_crc32=F.crc32(text_or_empty()), law=F.lit("bytes")
    )
    return sharded.select(
        "doc_id",
        "size",
        *metadata_cols,
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens and bytes of every document."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), load_default_tokenizer(tokenizer_dir)
    )
    return counts.select("doc_id", "n_tokens", "n_bytes")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overlapping words and matched benchmark items for each document."""
    contamination = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_cols = alias_columns(
        n_items=F.size("item_ids").cast("long"), items_sha256=F.sha2(item_ids_csv, 256)
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the pages (to a shared temporary directory by default) and read back each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_archives(
        pages, folder or temporary_folder(spark, "archives"), datetime.now(UTC)
    )
    records = resolve_revisits(stage(read_archives(archives, payloads=False)))
    page_id, refers_to = (F.col(name).cast("long") for name in ("page_id", "refers_to"))
    return records.select(
        page_id,
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
        "url",
        "record_id",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count the pattern-matched spans by kind."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = detect_pii(
        read_table(spark, data_dir, "documents"),
        SpanTagger.fit(build_example_table(spark)),
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    span_cols = alias_columns(
        base_sha256=F.sha2(serialize_spans(pattern_spans), 256),
        spans=serialize_spans(F.col("spans")),
    )
    return detections.select("doc_id", *map(count_matches, RULES), *span_cols)
