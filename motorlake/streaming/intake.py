"""Ingestion checks: quarantine invalid messages and screen claims against the policies table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.functions.times import epoch_day
from motorlake.plans.claims import deduplicate_claims, with_screening_flags, with_policy
from motorlake.plans.messages import get_dead_letters
from motorlake.schemas import BIGINT, BINARY, BOOLEAN, INT, STRING, TIMESTAMP, schema_of
from motorlake.streaming.micro_batches import DAY, BatchLog, Publish, drain

DEAD_LETTERS_SCHEMA = schema_of(
    msg_partition=INT,
    msg_offset=BIGINT,
    msg_time=TIMESTAMP,
    reason=STRING,
    body_bytes=INT,
    body=BINARY,
    event_day=BIGINT,
)
SCREENED_CLAIMS_SCHEMA = schema_of(
    claim_id=BIGINT,
    policy_id=BIGINT,
    unknown_policy=BOOLEAN,
    other_person=BOOLEAN,
    bad_amount=BOOLEAN,
    above_value=BOOLEAN,
    needs_review=BOOLEAN,
    event_day=BIGINT,
)


def quarantine_messages(
    messages: DataFrame, folder: str, publish: Publish | None = None
) -> DataFrame:
    """Dead-letter each message that does not decode to a complete reading once, with its body and failure reason."""
    dead_letter_log = BatchLog(
        messages.sparkSession, f"{folder}/dead_letters", DEAD_LETTERS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = get_dead_letters(batch_df).withColumn(
            DAY, epoch_day(F.unix_millis("msg_time"))
        )
        dead_letter_log.add_unseen(
            invalid_df, ["msg_partition", "msg_offset"], batch_id
        )

    drain(messages, folder, process_batch)
    return (publish or messages.sparkSession.sql)(dead_letter_log.query())


def screen_claims(
    claims: DataFrame,
    bronze_policies: DataFrame,
    folder: str,
    publish: Publish | None = None,
) -> DataFrame:
    """Deduplicate the claims stream and store each claim with its screening flags."""
    screened_log = BatchLog(
        claims.sparkSession, f"{folder}/screened_claims", SCREENED_CLAIMS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Claims are low-volume and date back years, so partition them by the first day of the claim year.
        year_start = F.zeroifnull(F.unix_date(F.trunc("claim_date", "year")))
        deduped_df = deduplicate_claims(
            batch_df.withColumn(DAY, year_start),
            "policy_id",
            "person_id",
            "claim_amount",
            DAY,
        )
        screened_log.add_unseen(
            with_screening_flags(
                with_policy(deduped_df, bronze_policies, sized_by=batch_df)
            ),
            ["claim_id"],
            batch_id,
        )

    drain(claims, folder, process_batch)
    return (publish or claims.sparkSession.sql)(screened_log.query())
