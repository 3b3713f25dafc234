"""A positional inverted index with phrase and proximity search, implemented with DataFrame operations only.

Postings are partitioned by document, so building the index needs no shuffle and frequent terms cause no skew. A
search starts from the posting list of each phrase's rarest term, shifted by that term's offset, intersects it with the
list of the second rarest, and reads the other lists only near the remaining candidates. Posting lists are joined on
document and position, which uniquely identify a posting.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm.rows import document_key, alias_columns, text_or_empty
from motorlake.operators.joins import broadcast_join_stored_if_small, bloom_prefilter
from motorlake.sources.staging import StagingArea

# Every ASCII character except digits and lowercase letters is a term separator.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Before a shuffle, postings are prefiltered to the blocks of 2 ** BLOCK_BITS positions that overlap a candidate.
BLOCK_BITS = 5
INITIAL_POSTING_LISTS = 2


def extract_terms(text: Column) -> Column:
    """Split a text into terms, lowercasing ASCII letters only."""
    is_ascii = F.length(text) == F.octet_length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    )
    return F.array_remove(F.split(lowercased, SEPARATOR_PATTERN), "")


def build_postings(documents: DataFrame) -> DataFrame:
    """Explode ``doc_id, text`` into one row per term. A text without terms yields one row with a null position."""
    tokenized = documents.select(
        *alias_columns(document=document_key(), terms=extract_terms(text_or_empty()))
    )
    with_counts = tokenized.select(
        "document.*", F.size("terms").alias("n_words"), "terms"
    )
    return with_counts.select(
        "doc_id",
        "text_hash",
        "n_words",
        F.posexplode_outer("terms").alias("position", "term"),
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index backed by stored postings. Results identify each ``document`` by its ``document_key``."""

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> Self:
        """Write the postings to a new directory so the index can be reused across test sets."""
        build_postings(documents).write.parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing index."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return ``document`` and ``n_words`` for every indexed row, including duplicates."""
        return self.postings.filter("position = 0 OR position IS NULL").select(
            _document(), "n_words"
        )

    def search(
        self, phrases: DataFrame, staging: StagingArea, slop: int = 0
    ) -> DataFrame:
        """Find all matches of ``phrases``, a materialized table with a unique ``phrase_id`` and non-empty ``terms``.

        A match contains the terms in order, with at most ``slop`` intervening words in total. Each result row has
        ``document``, ``phrase_id``, the word positions ``start`` and ``end`` (exclusive), and ``gap``, the number of
        intervening words (0 for an exact match). Each occurrence of the rarest term yields at most one match, the
        shortest.
        """
        postings = self.postings.select(_document(), "position", "term")
        plans = staging.stage(_order_terms_by_frequency(phrases, postings, staging))
        anchors = plans.select("phrase_id", F.col("steps")[0].alias("step")).select(
            "phrase_id", "step.*"
        )
        origin = (F.col("position") - F.col("offset")).alias("origin")
        candidates = broadcast_join_stored_if_small(
            postings, anchors, ["term"], "inner"
        ).select("document", "phrase_id", origin)
        candidates = staging.stage(candidates)

        second_term_plans = plans.withColumn(
            "steps",
            F.slice("steps", F.least(F.size("steps"), F.lit(INITIAL_POSTING_LISTS)), 1),
        )
        pruned_candidates = (
            _intersect_postings(
                candidates, second_term_plans, postings, slop, thinned=False
            )
            .select(*candidates.columns)
            .distinct()
        )
        pruned_candidates = staging.stage(pruned_candidates, instead_of=candidates)

        matched_postings = _intersect_postings(
            pruned_candidates, plans, postings, slop, thinned=True
        )
        occurrences = matched_postings.groupBy(
            *pruned_candidates.columns, "length", "anchor"
        ).agg(
            F.sort_array(F.collect_set(F.struct("offset", "position"))).alias("places")
        )
        spans = occurrences.select(
            "document",
            "phrase_id",
            "length",
            *alias_columns(start=_match_from_anchor(-1), end=_match_from_anchor(1) + 1)
        )
        return (
            spans.withColumn("gap", F.expr("end - start - length"))
            .filter(F.col("gap") <= slop)
            .drop("length")
        )


def _document() -> Column:
    return F.struct("doc_id", "text_hash").alias("document")


def _order_terms_by_frequency(
    phrases: DataFrame, postings: DataFrame, staging: StagingArea
) -> DataFrame:
    """Build each phrase's ``steps``: its terms and offsets, rarest first. Phrases with unindexed terms are dropped."""
    phrase_terms = phrases.select(
        "phrase_id",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    vocabulary = staging.stage(phrase_terms.select("term").distinct())
    frequencies = staging.stage(
        broadcast_join_stored_if_small(postings, vocabulary, ["term"], "left_semi")
        .groupBy("term")
        .count()
    )
    steps = F.sort_array(F.collect_list(F.struct("count", "offset", "term")))
    steps = F.transform(steps, lambda step: step.dropFields("count")).alias("steps")
    plans = (
        broadcast_join_stored_if_small(phrase_terms, frequencies, ["term"], "inner")
        .groupBy("phrase_id", "length")
        .agg(steps)
    )
    return plans.filter("size(steps) = length").withColumn(
        "anchor", F.col("steps")[0]["offset"]
    )


def _intersect_postings(
    candidates: DataFrame,
    plans: DataFrame,
    postings: DataFrame,
    slop: int,
    *,
    thinned: bool
) -> DataFrame:
    """Return the postings within ``slop`` of the positions expected by each candidate's plan."""
    expected = (
        broadcast_join_stored_if_small(candidates, plans, ["phrase_id"], "inner")
        .select("*", F.inline("steps"))
        .drop("steps")
    )
    exact_position = F.col("origin") + F.col("offset")
    expected = expected.withColumn(
        "position",
        (
            F.explode(F.sequence(exact_position - slop, exact_position + slop))
            if slop
            else exact_position
        ),
    )
    postings = broadcast_join_stored_if_small(
        postings,
        plans.select(F.explode("steps.term").alias("term")),
        ["term"],
        "left_semi",
    )
    if thinned:
        postings = bloom_prefilter(
            postings, expected, ["document", F.shiftright("position", BLOCK_BITS)]
        )
    return expected.join(postings, ["document", "position", "term"])


def _match_from_anchor(direction: int) -> Column:
    """Greedily match terms outward from the anchor. Return the last position, or null if a term is missing."""

    def advance(acc: Column, occurrence: Column) -> Column:
        is_next = occurrence["offset"] == acc["offset"] + direction
        return F.when(
            is_next & ((occurrence["position"] - acc["position"]) * direction > 0),
            occurrence,
        ).otherwise(acc)

    occurrences, final_offset = (
        (F.col("places"), F.col("length") - 1)
        if direction > 0
        else (F.reverse("places"), 0)
    )
    anchor = F.struct(
        *alias_columns(
            offset=F.col("anchor"), position=F.col("origin") + F.col("anchor")
        )
    )
    return F.aggregate(
        occurrences,
        anchor,
        advance,
        lambda acc: F.when(acc["offset"] == final_offset, acc["position"]),
    )
