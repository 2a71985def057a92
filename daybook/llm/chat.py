"""Format chat logs as training text using only built-in Spark functions.

A service that logs the full history with every request stores each conversation many times, one turn longer each
time. A rolling hash over each prefix of turns identifies conversations that are a prefix of a longer one. These are
removed with an anti join before the remaining conversations are rendered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.support.columns import digest
from daybook.operators.joins import lookup_join
from daybook.runtime import materialize, temporary_tables

_TURN_COLUMNS = ["conversation", "turn", "content"]
_SLICE_KEY = ["conversation", "slice"]
_PREFIX_KEY = ["position", "high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters and role settings used to render each turn. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_part: int = 10_000,
) -> DataFrame:
    """Render each conversation that is not a prefix of another, keeping the lowest id among duplicates.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (the number of identical conversations), ``text`` and
    ``trained_spans``: the character ranges (``begin`` inclusive, ``end`` exclusive) of the trained role's text and
    end-of-turn markers. Conversations longer than ``turns_per_part`` turns are split into consecutive parts.

    Conversations are compared by their sequence of roles and texts, not by turn numbers. Turns are ordered by
    number, nulls last, with ties broken by a hash of role and text. Duplicate rows count once. Null text is treated
    as empty, and null roles default to the template's ``missing_role``. Rows with a null id form one conversation,
    which ranks last among duplicates. Other columns are ignored.
    """
    normalized = turns.select(
        F.struct(F.isnull(id_col).alias("unnamed"), F.col(id_col).alias("id")).alias(
            "conversation"
        ),
        F.coalesce(F.col(turn_col).cast("long"), F.lit(2**63 - 1)).alias("turn"),
        F.coalesce(role_col, F.lit(template.missing_role)).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    ).withColumn("content", digest(F.concat_ws(":", F.length("role"), "role", "text")))
    with temporary_tables(turns.sparkSession) as checkpoint:
        # Run windows over evenly sized range partitions so a very long conversation does not skew one task.
        partitioned = checkpoint(
            normalized.select(*_TURN_COLUMNS).distinct()
        ).repartitionByRange(*_TURN_COLUMNS)
        partitioned = checkpoint(
            partitioned.withColumns(
                {"slice": F.spark_partition_id(), "position": F.lit(1)}
            )
        )
        numbered = checkpoint(_with_running_sums(partitioned, ["position"]))
        # The prefix hash is a pair of running sums over 64-bit turn hashes, each keyed by the turn's position.
        turn_hashes = {
            name: F.xxhash64(F.lit(name), "position", "content").cast("decimal(20)")
            for name in _PREFIX_KEY[1:]
        }
        deduplicated = checkpoint(
            _deduplicate_prefixes(
                checkpoint(
                    _with_running_sums(
                        numbered.withColumns(turn_hashes), _PREFIX_KEY[1:]
                    )
                )
            )
        )
        retained = lookup_join(
            numbered,
            deduplicated,
            ["conversation"],
            "inner",
            ["position"],
            key_size="length",
        )
        part = F.expr(f"(position - 1) div {turns_per_part}").cast("int").alias("part")
        retained = materialize(
            retained.select(*_TURN_COLUMNS, "position", part, "n_copies")
        )
    return _render_chats(
        normalized.dropDuplicates(_TURN_COLUMNS).join(retained, _TURN_COLUMNS), template
    )


def _with_running_sums(turns: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each of ``columns`` with its running sum per conversation. Only totals are combined across slices."""
    preceding_slices = (
        Window.partitionBy("conversation")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = turns.groupBy(*_SLICE_KEY).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = slice_totals.withColumns(
        {name: F.sum(name).over(preceding_slices) for name in columns}
    ).dropna(subset=columns)
    # Each slice's starting offset is added as a row with a null turn, which sorts first.
    running_window = (
        Window.partitionBy(*_SLICE_KEY)
        .orderBy("turn", "content")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = turns.unionByName(offsets, allowMissingColumns=True)
    return with_offsets.withColumns(
        {name: F.sum(name).over(running_window) for name in columns}
    ).filter("turn IS NOT NULL")


def _deduplicate_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return the conversations to render, with ``length`` and ``n_copies``. Both anti join sides are unique by hash."""
    full_hashes = (
        prefixes.groupBy("conversation")
        .agg(F.max(F.struct(*_PREFIX_KEY)).alias("end"))
        .select("conversation", "end.*")
    )
    distinct_chats = full_hashes.groupBy(*_PREFIX_KEY).agg(
        F.min("conversation").alias("conversation"), F.count("*").alias("n_copies")
    )
    # A prefix belongs to a longer conversation if more conversations contain it than end with it.
    prefix_counts = (
        prefixes.groupBy(*(F.col(name).alias(f"passed_{name}") for name in _PREFIX_KEY))
        .count()
        .filter("count > 1")
    )
    is_proper_prefix = [
        F.col(name) == F.col(f"passed_{name}") for name in _PREFIX_KEY
    ] + [F.col("count") > F.col("n_copies")]
    return distinct_chats.join(prefix_counts, is_proper_prefix, "anti").selectExpr(
        "conversation", "position AS length", "n_copies"
    )


def _render_chats(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    part_key = ["conversation", "part"]
    header = F.concat(F.lit(template.before_role), "role", F.lit(template.after_role))
    rendered = F.concat(
        header, "text", F.lit(template.end_of_turn + template.between_turns)
    )
    running_window = (
        Window.partitionBy(*part_key)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_spans = (
        turns.select(
            *part_key,
            "n_copies",
            "position",
            "role",
            F.length("text").alias("said"),
            rendered.alias("rendered"),
        )
        .withColumn(
            "end",
            F.sum(F.length("rendered")).over(running_window)
            - len(template.between_turns),
        )
        .withColumn("begin", F.col("end") - F.col("said") - len(template.end_of_turn))
    )

    def collect_sorted(value: Column) -> Column:
        return F.sort_array(F.collect_list(value))

    chats = with_spans.groupBy(*part_key, "n_copies").agg(
        F.count("*").alias("n_turns"),
        F.array_join(
            collect_sorted(F.struct("position", "rendered"))["rendered"], ""
        ).alias("text"),
        collect_sorted(
            F.when(F.col("role") == template.trained_role, F.struct("begin", "end"))
        ).alias("trained_spans"),
    )
    return chats.selectExpr(
        "conversation.id AS conv_id",
        "part",
        "n_turns",
        "n_copies",
        "text",
        "trained_spans",
    )
