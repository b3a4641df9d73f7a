"""Repair conversation roles at minimum cost and render the conversations for training."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.llm.batches import map_batches
from dipscope.llm.documents import whole_text
from dipscope.llm.role_repair import (
    ASSISTANT,
    START,
    SYSTEM,
    USER,
    RepairCosts,
    Transitions,
    find_min_cost_steps,
    get_closing_roles,
    compute_transition_costs,
    costs_to_transitions,
    repair_roles,
    turn_moves,
)
from dipscope.scale.joins import lookup_join
from dipscope.scale.ordering import with_running_total
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics

# Per-turn overhead added to the text size, which bounds the number of turns in a part.
_TURN_BYTES = 64

_PARTS_PER_GROUP = 64
_BATCH_ROWS = 256

_PART_SCHEMA = "chat struct<conv_id: bigint>, part bigint"
_TRANSITION_COSTS_SCHEMA = f"{_PART_SCHEMA}, crossing array<array<double>>"
_RENDERED_SCHEMA = """conv_id bigint, part bigint, text string,
    assistant_spans array<struct<start: int, stop: int>>, n_turns bigint, n_merges bigint,
    n_relabels bigint, n_insertions bigint, cost bigint, n_marked_turns bigint"""


@dataclass(frozen=True)
class ChatTemplate:
    """The prefix and suffix of each turn, and the separator between merged turns."""

    opening: str = "<|im_start|>{role}\n"
    ending: str = "<|im_end|>\n"
    joiner: str = "\n\n"

    @cached_property
    def marks(self) -> set[str]:
        """The non-blank markers that delimit the start and end of a turn."""
        return {self.opening.partition("{role")[0].strip(), self.ending.strip()} - {""}


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as valid conversations.

    Returns ``conv_id``, ``part``, the rendered ``text``, ``assistant_spans`` covering the actual
    assistant text (zero-based code point offsets, for a loss mask), the input turn count
    ``n_turns``, the count of each repair type, and the total ``cost``. A conversation yields one
    row with part 0 unless it exceeds ``part_bytes``. In that case, concatenating its parts in order
    gives the full text, and their total repair cost equals that of the unsplit conversation.

    ``n_marked_turns`` counts turns whose text contains a template marker. Such text would be parsed
    as extra turns that bypassed role repair, so filter on this column before training.

    Turns are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are separate
    turns. Role matching ignores case and surrounding spaces; unknown or null roles are assigned by
    the repair. Null text is treated as empty, and other text is rendered as is. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    role = F.lower(F.trim("role"))
    df = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("chat"),
        F.struct(
            F.isnull("turn").alias("unnumbered"),
            "turn",
            F.when(role.isin(SYSTEM, USER, ASSISTANT), role).alias("role"),
            whole_text().alias("text"),
        ).alias("turn"),
        (F.octet_length(whole_text()) + _TURN_BYTES).alias("weight"),
    )
    sizes = df.groupBy("chat").agg(F.sum("weight").alias("weight"))
    long_chats = checkpoint_with_metrics(
        sizes.where(F.col("weight") > part_bytes).select("chat")
    )

    unsplit = _group_turns_by_part(
        lookup_join(df, long_chats, ["chat"], "left_anti").withColumn("part", F.lit(0))
    )
    parts = _with_default_boundary_states(unsplit)
    if long_chats.rows:
        long_chat_turns = lookup_join(df, long_chats, ["chat"], "left_semi")
        parts = parts.unionByName(_plan_parts(long_chat_turns, costs, part_bytes))
    return _map_rows(
        parts, lambda **part: [_render_part(costs, template, **part)], _RENDERED_SCHEMA
    )


def _group_turns_by_part(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("chat", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .selectExpr("chat", "part", "turns.role as roles", "turns.text as texts")
    )


def _plan_parts(df: DataFrame, costs: RepairCosts, part_bytes: int) -> DataFrame:
    """Split long conversations into parts and assign each part its start and end state.

    Each part is reduced to a small matrix of state-to-state transition costs.
    """
    part = F.floor((F.col("running_total") - F.col("weight")) / part_bytes)
    turns_with_part = with_running_total(df, "weight", ["turn"], ["chat"]).withColumn(
        "part", part
    )
    parts = checkpoint(_group_turns_by_part(turns_with_part))

    def compute_costs(chat: dict, part: int, roles: list) -> list[tuple]:
        return [
            (
                chat,
                part,
                compute_transition_costs([turn_moves(role, costs) for role in roles]),
            )
        ]

    part_costs = _map_rows(parts.drop("texts"), compute_costs, _TRANSITION_COSTS_SCHEMA)
    return parts.join(_resolve_boundary_states(part_costs, costs), ["chat", "part"])


def _resolve_boundary_states(part_costs: DataFrame, costs: RepairCosts) -> DataFrame:
    """Find each part's ``entry`` and ``last`` state on a minimum-cost path through its conversation.

    A group of consecutive parts acts as one longer part, so groups are resolved first, recursively.
    """
    members = F.sort_array(F.collect_list(F.struct("part", "crossing"))).alias(
        "members"
    )
    group = F.floor(F.col("part") / _PARTS_PER_GROUP).alias("part")
    groups = checkpoint_with_metrics(
        part_costs.groupBy("chat", group).agg(members), last=F.max("part")
    )

    def get_transitions(members: list[dict]) -> list[Transitions]:
        return [costs_to_transitions(member["crossing"]) for member in members]

    def compute_costs(chat: dict, part: int, members: list[dict]) -> list[tuple]:
        return [(chat, part, compute_transition_costs(get_transitions(members)))]

    def assign_states(
        chat: dict, members: list[dict], entry: str, last: str | None
    ) -> list[tuple]:
        path = [
            step.role
            for step in find_min_cost_steps(
                get_transitions(members), costs, entry, last
            )[:-1]
        ]
        state_pairs = pairwise([entry, *path, last])
        return [
            (chat, member["part"], *states)
            for member, states in zip(members, state_pairs)
        ]

    if groups.metrics["last"]:
        states = _resolve_boundary_states(
            _map_rows(groups.frame, compute_costs, _TRANSITION_COSTS_SCHEMA), costs
        )
        resolved = groups.frame.join(states, ["chat", "part"])
    else:
        resolved = _with_default_boundary_states(groups.frame)
    return _map_rows(
        resolved.drop("part"),
        assign_states,
        f"{_PART_SCHEMA}, entry string, last string",
    )


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns(
        {"entry": F.lit(START), "last": F.lit(None).cast("string")}
    )


def _map_rows(
    df: DataFrame, func: Callable[..., list[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each row's columns as keyword arguments."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[zip]:
        for batch in batches:
            for offset in range(0, len(batch), _BATCH_ROWS):
                rows = batch.slice(offset, _BATCH_ROWS).to_pylist()
                yield zip(*(output_row for row in rows for output_row in func(**row)))

    return map_batches(df, process_batches, schema)


def _render_part(
    costs: RepairCosts,
    template: ChatTemplate,
    chat: dict,
    part: int,
    roles: Sequence[str | None],
    texts: Sequence[str],
    entry: str,
    last: str | None,
) -> tuple:
    """Repair and render one part as an output row.

    A turn is closed only when the next one opens, because the next part may merge into it.
    """

    def open_turns(new_roles: Sequence[str], state: str) -> str:
        markup = "".join(
            template.ending + template.opening.format(role=role) for role in new_roles
        )
        return markup.removeprefix(template.ending) if state == START else markup

    steps = repair_roles(roles, costs, entry, last)
    fragments, spans, length, state = [], [], 0, entry
    for step, text in zip(steps, texts):
        prefix = (
            template.joiner
            if step.merged
            else open_turns([*step.inserted, step.role], state)
        )
        fragments += [prefix, text]
        length, state = length + len(prefix) + len(text), step.role
        if state == ASSISTANT and text:
            spans.append((length - len(text), length))
    closing_roles = () if last else get_closing_roles(state)
    if not last:
        fragments += [open_turns(closing_roles, state), template.ending]

    return (
        chat["conv_id"],
        part,
        "".join(fragments),
        spans,
        len(steps),
        sum(step.merged for step in steps),
        sum(step.role != original_role for step, original_role in zip(steps, roles)),
        sum(len(step.inserted) for step in steps) + len(closing_roles),
        sum(step.cost for step in steps) + costs.insert * len(closing_roles),
        sum(any(marker in text for marker in template.marks) for text in texts),
    )
