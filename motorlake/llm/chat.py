"""Split conversations into training windows that fit a token budget.

Spans of whole turns are chosen using prefix sums of their token counts. Each window starts with the system turn and
some of the turns before its span. These are context only: each assistant text is a loss target in exactly one window.

The prefix sums also divide a conversation into sections, which no span crosses. A conversation of typical size is
shuffled once, as a unit. A larger one is distributed across tasks by section, each with the system turn and the history
it needs. Both paths produce the same windows.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motorlake.llm.chat_template import (
    TURN_END,
    parse_turns,
    render_turn,
    format_turn_prefix,
    unescape,
)
from motorlake.llm.rows import alias_columns, text_or_empty
from motorlake.operators.joins import broadcast_join_stored_if_small
from motorlake.operators.ordered import SkewAwareWindow, agg_preceding
from motorlake.sources.staging import stage

SYSTEM, ASSISTANT = "system", "assistant"
MAX_TURN = 2**63 - 1
ROWS_PER_BATCH = 256
# Per-turn overhead on top of role and text, so that a conversation with very many empty turns also counts as large.
TURN_BYTES = 64

WINDOW_COLUMNS = """first_turn long, n_turns int, n_context_turns int, conversation_turns long, n_tokens long,
    over_budget boolean, text string, loss_spans array<struct<start: long, end: long>>"""
AUDIT_COLUMNS = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_windows long, longest_window_tokens long"""


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's ``tokens`` and repeated history, and the section size as a multiple of ``tokens``."""

    tokens: int = 2_048
    history_tokens: int = 512
    history_turns: int = 4
    windows_per_section: int = 64

    @property
    def section_tokens(self) -> int:
        """The section size in tokens. A turn belongs to the section containing its first token."""
        return self.tokens * self.windows_per_section


def format_conversations(
    turns: DataFrame,
    count_tokens: Callable[[Column], Column],
    budget: WindowBudget = WindowBudget(),
    whole_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Build training windows from rows of ``conv_id, turn, role, text``.

    A window's ``text`` holds ``n_context_turns`` repeated turns, then ``n_turns`` new ones. ``first_turn`` is the
    zero-based index of the first new turn, out of ``conversation_turns``. ``loss_spans`` are the end-exclusive code
    point ranges of the new assistant texts. ``n_tokens`` is the total over the rendered turns. A turn too long to fit
    with the system turn is never truncated: it gets its own window, flagged ``over_budget``. A conversation larger
    than ``whole_bytes`` is distributed across tasks.

    Turns are ordered by ``turn``, nulls last, then by role and text; duplicate rows count as separate turns. A null role
    or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Only a conversation's first turn
    can be its system turn. Other columns are ignored.
    """

    @F.arrow_udf("string")
    def render_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(render_turn, roles.to_pylist(), texts.to_pylist()), pa.string()
        )

    def add_token_counts(df: DataFrame) -> DataFrame:
        rendered = df.withColumn("rendered", render_turns("role", "text")).drop(
            "text", "key"
        )
        return rendered.withColumn(
            "tokens", count_tokens(F.col("rendered")).cast("long")
        )

    def build_windows_by_conversation(df: DataFrame) -> DataFrame:
        sorted_turns = _repartition_and_sort(
            add_token_counts(df), ["conv_id"], *_turn_order()
        ).drop("turn")
        return _flat_map_groups(
            sorted_turns,
            ["conv_id"],
            partial(_build_conversation_windows, budget=budget),
            WINDOW_COLUMNS,
        )

    turn_columns = alias_columns(
        turn=F.coalesce("turn", F.lit(MAX_TURN)),
        role=text_or_empty("role"),
        text=text_or_empty(),
    )
    turns = turns.select("conv_id", F.struct("conv_id").alias("key"), *turn_columns)
    total_bytes = F.sum(F.octet_length("role") + F.octet_length("text") + TURN_BYTES)
    conversation_sizes = turns.groupBy("key").agg(
        *alias_columns(conversation_turns=F.count("*"), bytes=total_bytes)
    )
    large_conversations = stage(
        conversation_sizes.where(F.col("bytes") > whole_bytes).drop("bytes")
    )
    if large_conversations.isEmpty():
        return build_windows_by_conversation(turns)
    sections = _assign_sections(
        stage(
            add_token_counts(
                broadcast_join_stored_if_small(
                    turns, large_conversations, ["key"], "inner"
                )
            )
        ),
        budget,
    )
    keys = ["conv_id", "section"]
    section_windows = _flat_map_groups(
        _repartition_and_sort(sections, keys, "number"),
        keys,
        partial(_build_section_windows, budget=budget),
        WINDOW_COLUMNS,
    )
    return build_windows_by_conversation(
        broadcast_join_stored_if_small(turns, large_conversations, ["key"], "left_anti")
    ).unionByName(section_windows)


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation checksums to verify that every turn is present and every target appears exactly once.

    ``turns_sha256`` hashes the role and text of each new turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. A conversation whose windows are colocated and in order
    is hashed map-side. Otherwise its windows are shuffled and hashed incrementally.
    """
    partial_schema = f"audit struct<{AUDIT_COLUMNS}>, window struct<{WINDOW_COLUMNS}>"
    partial_audits = _flat_map_groups(
        windows, ["conv_id"], _audit_if_colocated, partial_schema
    )
    return _flat_map_groups(
        _repartition_and_sort(partial_audits, ["conv_id"], "window.first_turn"),
        ["conv_id"],
        _finish_audit,
        AUDIT_COLUMNS,
    )


def _turn_order() -> list[Column]:
    return [
        F.col("turn"),
        F.col("role"),
        F.expr(f"left(rendered, length(rendered) - {len(TURN_END)})"),
    ]


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn to its own ``section`` as new, and replicate it to later sections that may need it as context."""

    def section_at(offset: str) -> Column:
        return F.expr(f"({offset}) div {budget.section_tokens}")

    turn_window = SkewAwareWindow(turns, ["conv_id"], _turn_order())
    with_offsets = turn_window.scan(
        turns,
        number=agg_preceding(F.sum, F.lit(1)),
        offset=agg_preceding(F.sum, F.col("tokens")),
    )
    own_section = section_at("offset")
    last_section = section_at(f"offset + {budget.history_tokens}")
    is_system = (F.col("number") == 0) & (F.col("role") == SYSTEM)
    target_sections = F.explode(
        F.sequence(own_section, F.when(is_system, own_section).otherwise(last_section))
    )
    assigned_turns = with_offsets.fillna(0, ["number", "offset"]).withColumn(
        "section", target_sections
    )

    first_turn = F.min_by(F.struct(*turns.columns), F.struct(*_turn_order()))
    first_turns = turns.groupBy("conv_id").agg(
        *alias_columns(opening=first_turn, total=F.sum("tokens"))
    )
    replica_columns = alias_columns(
        number=F.lit(0),
        offset=F.lit(0),
        section=F.explode(F.sequence(F.lit(1), section_at("total"))),
    )
    system_turns = first_turns.where(
        (F.col("opening.role") == SYSTEM) & (section_at("total") > 0)
    ).select("opening.*", *replica_columns)
    return (
        assigned_turns.unionByName(system_turns)
        .withColumn("is_new", F.col("section") == own_section)
        .drop("turn", "offset")
    )


def _build_conversation_windows(
    conversation: Iterable[dict], budget: WindowBudget
) -> Iterator[dict]:
    """Yield the windows of a whole conversation, section by section."""
    turns = list(conversation)
    offsets = [0, *accumulate(turn["tokens"] for turn in turns)]
    num_system_turns = int(turns[0]["role"] == SYSTEM)
    for _, indices in groupby(
        range(len(turns)), lambda i: offsets[i] // budget.section_tokens
    ):
        new_indices = list(indices)
        history_indices = range(
            max(num_system_turns, new_indices[0] - budget.history_turns), new_indices[0]
        )
        section_indices = [
            *range(min(num_system_turns, new_indices[0])),
            *history_indices,
            *new_indices,
        ]
        turn_metadata = (
            {
                "number": i,
                "is_new": i >= new_indices[0],
                "conversation_turns": len(turns),
            }
            for i in section_indices
        )
        yield from _build_section_windows(
            (turns[metadata["number"]] | metadata for metadata in turn_metadata), budget
        )


def _build_section_windows(
    section: Iterable[dict], budget: WindowBudget
) -> Iterator[dict]:
    turns = list(section)
    system_turns = (
        turns[:1] if (turns[0]["number"], turns[0]["role"]) == (0, SYSTEM) else []
    )
    turns = turns[len(system_turns) :]
    available_tokens = budget.tokens - sum(turn["tokens"] for turn in system_turns)
    offsets = [0, *accumulate(turn["tokens"] for turn in turns)]
    start = sum(not turn["is_new"] for turn in turns)
    new_system_turns = [turn for turn in system_turns if turn["is_new"]]
    while start < len(turns):
        # Shrink the history budget to make room for the first new turn.
        history_tokens = max(
            0, min(budget.history_tokens, available_tokens - turns[start]["tokens"])
        )
        context_start = max(
            bisect_left(offsets, offsets[start] - history_tokens),
            start - budget.history_turns,
        )
        end = max(
            start + 1,
            bisect_right(offsets, offsets[context_start] + available_tokens) - 1,
        )
        yield _build_window(
            [] if new_system_turns else system_turns + turns[context_start:start],
            new_system_turns + turns[start:end],
            budget,
        )
        start, new_system_turns = end, []
    if new_system_turns:
        yield _build_window([], new_system_turns, budget)


def _build_window(
    context_turns: Sequence[dict], new_turns: Sequence[dict], budget: WindowBudget
) -> dict:
    turns = [*context_turns, *new_turns]
    char_offsets = [0, *accumulate(len(turn["rendered"]) for turn in turns)]
    target_indices = [
        i
        for i in range(len(context_turns), len(turns))
        if turns[i]["role"] == ASSISTANT
    ]
    num_tokens = sum(turn["tokens"] for turn in turns)
    prefix_length = len(format_turn_prefix(ASSISTANT))
    return {
        "first_turn": new_turns[0]["number"],
        "n_turns": len(new_turns),
        "n_context_turns": len(context_turns),
        "conversation_turns": new_turns[0]["conversation_turns"],
        "n_tokens": num_tokens,
        "over_budget": num_tokens > budget.tokens,
        "text": "".join(turn["rendered"] for turn in turns),
        "loss_spans": [
            {
                "start": char_offsets[i] + prefix_length,
                "end": char_offsets[i + 1] - len(TURN_END),
            }
            for i in target_indices
        ],
    }


def _audit_if_colocated(windows: Iterator[dict]) -> Iterator[dict]:
    head = list(islice(windows, ROWS_PER_BATCH))
    boundaries = [
        *(window["first_turn"] for window in head),
        head[0]["conversation_turns"],
    ]
    if boundaries == [0, *accumulate(window["n_turns"] for window in head)]:
        yield {"audit": _audit_conversation(head)}
        head = []
    for window in chain(head, windows):
        yield {"window": window}


def _finish_audit(rows: Iterable[dict]) -> Iterator[dict]:
    for is_audited, group in groupby(rows, lambda row: row["window"] is None):
        if is_audited:
            yield from (row["audit"] for row in group)
        else:
            yield _audit_conversation(row["window"] for row in group)


def _audit_conversation(windows: Iterable[dict]) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    totals = dict.fromkeys(
        [
            "n_turns",
            "loss_chars",
            "formatted_chars",
            "n_windows",
            "longest_window_tokens",
        ],
        0,
    )
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_context_turns"] :]:
            turns_digest.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_digest.update(target.encode())
            totals["loss_chars"] += len(target)
        totals["formatted_chars"] += len(window["text"])
        totals["n_windows"] += 1
        totals["longest_window_tokens"] = max(
            totals["longest_window_tokens"], window["n_tokens"]
        )
    return totals | {
        "turns_sha256": turns_digest.hexdigest(),
        "loss_sha256": loss_digest.hexdigest(),
    }


def _repartition_and_sort(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *order_by)


def _flat_map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[dict]], Iterator[dict]],
    output_ddl: str,
) -> DataFrame:
    """Stream each group of consecutive rows with equal keys through ``func``, prepending ``conv_id`` to its output."""
    schema = StructType.fromDDL(
        f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {output_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        groups = groupby(records, itemgetter("conv_id", *keys))
        results = (
            {"conv_id": key[0], **result}
            for key, group in groups
            for result in func(group)
        )
        for batch in batched(results, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return df.mapInArrow(map_partition, schema)
