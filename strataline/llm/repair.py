"""Repair conversations so that user and assistant alternate after an optional system turn, with the assistant last.

Defects are detected and edits applied with Spark expressions. The edit search between these two steps receives only
a one-character code per turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from strataline.llm.conversations import (
    split_conversations,
    concat_parts,
    summarize_parts,
)
from strataline.llm.edit_search import (
    ASKED,
    OTHER_ROLE,
    ROLE_CODES,
    START,
    STATES,
    UNUSABLE,
    EditCosts,
    Transition,
    find_best_paths,
    get_closing_transitions,
    turn_moves,
)
from strataline.llm.text import WORD_PATTERN, let
from strataline.operators.joins import join_summary
from strataline.sources.storage import materialize

# Maximum number of turns, or parts of a longer conversation, covered by a single search.
MAX_SEARCH_STEPS = 128
SHAPE_CACHE_SIZE = 20_000

COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
VALID_ROLE_PAIRS = ["su", "ua", "au"]
_COMPLETE_TURN_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
# Start-of-conversation and end-of-conversation markers in a part's `shape` string.
_OPENS, _CLOSES = "^", "$"
_CHOICE_CODE_BASE = ord("A")
_PATHS_TYPE = pa.list_(
    pa.struct(
        {
            "audit": pa.string(),
            "cost": pa.int64(),
            "source": pa.int8(),
            "target": pa.int8(),
        }
    )
)


def _role_code(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _turn_digest(turn: Column) -> Column:
    return F.unhex(
        F.sha2(F.concat_ws(":", F.length(turn.role), turn.role, turn.text), 256)
    )


def _with_cross_part_duplicates(parts: DataFrame) -> DataFrame:
    """Add `echoes`, the positions of turns whose role and text appear in an earlier part of the same conversation."""
    digests = parts.select(
        "conversation",
        "part",
        F.posexplode(F.transform("turns", _turn_digest)).alias("place", "said"),
    )
    part_ranges = digests.groupBy("conversation", "said").agg(
        F.min("part").alias("first"), F.max("part").alias("last")
    )
    duplicates = join_summary(
        digests,
        materialize(part_ranges.where("first < last")),
        ["conversation", "said"],
    ).where("part > first")
    duplicate_positions = duplicates.groupBy("conversation", "part").agg(
        F.collect_list("place").alias("echoes")
    )
    return parts.join(duplicate_positions, ["conversation", "part"], "left")


def _diagnose_parts(parts: DataFrame) -> DataFrame:
    """Count the defects in each part and encode its turns as a `shape` string for the edit search."""
    turns = F.col("turns")

    def detect_defects(utterances: Column) -> Column:
        def classify_turn(turn: Column, pos: Column) -> Column:
            is_duplicate = (
                F.array_position(utterances, turn) <= pos
            ) | F.array_contains("echoes", pos)
            defect = F.when(~turn.text.rlike(WORD_PATTERN), "blank").when(
                is_duplicate, "duplicate"
            )
            return defect.when(~turn.text.rlike(_COMPLETE_TURN_PATTERN), "truncated")

        return F.transform(utterances, classify_turn)

    def encode_turn(turn: Column, defect: Column) -> Column:
        role = F.when(
            _role_code(turn.role).isin(*ROLE_CODES), _role_code(turn.role)
        ).otherwise(OTHER_ROLE)
        return (
            F.when(defect.isNull(), role)
            .when(defect == "truncated", F.upper(role))
            .otherwise(UNUSABLE)
        )

    def is_illegal_transition(turn: Column, pos: Column) -> Column:
        previous_role = F.coalesce(F.get(turns, pos - 1).role, "before.role")
        return ~F.concat(_role_code(previous_role), _role_code(turn.role)).isin(
            VALID_ROLE_PAIRS
        )

    def is_new_turn_number(turn: Column, pos: Column) -> Column:
        return ~turn.turn.eqNullSafe(
            F.when(pos == 0, F.col("before.turn")).otherwise(turns[pos - 1].turn)
        )

    def count_defects(defect_type: str) -> Column:
        return F.size(F.filter("faults", lambda defect: defect == defect_type)).alias(
            defect_type
        )

    # Each part counts the gaps between the previous part's last turn number and its own last turn number.
    previous_turn_number = F.coalesce(
        "before.turn", F.array_min("turns.turn").cast("decimal(20, 0)") - 1
    )
    gaps = (
        F.array_max("turns.turn")
        - previous_turn_number
        - F.size(F.filter(turns, is_new_turn_number))
    )
    start_marker = F.when(F.isnull("before"), _OPENS)
    end_marker = F.when(F.isnull("after"), _CLOSES)
    return parts.withColumn(
        "faults", let(F.arrays_zip("turns.role", "turns.text"), detect_defects)
    ).select(
        "conversation",
        "part",
        turns,
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *map(count_defects, ["blank", "duplicate", "truncated"]),
        F.size(F.filter(turns, is_illegal_transition)).alias("illegal"),
        F.concat_ws(
            "", start_marker, F.zip_with(turns, "faults", encode_turn), end_marker
        ).alias("shape"),
    )


def _find_paths_through_turns(costs: EditCosts) -> Column:
    """Find the lowest-cost edit paths through a part. An unsplit conversation has exactly one, from start to end."""

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_transitions = lru_cache(partial(turn_moves, costs=costs))

        @lru_cache(SHAPE_CACHE_SIZE)
        def find_paths(shape: str) -> list[Transition]:
            steps = [
                (
                    get_closing_transitions(costs)
                    if code == _CLOSES
                    else get_transitions(code)
                )
                for code in shape.removeprefix(_OPENS)
            ]
            return find_best_paths(
                steps, [START] if shape.startswith(_OPENS) else STATES
            )

        for shapes in batches:
            yield pa.array(list(map(find_paths, shapes.to_pylist())), _PATHS_TYPE)

    return F.arrow_udf(search_batches, from_arrow_type(_PATHS_TYPE))("shape")


def _find_paths_through_parts(groups: pa.Array) -> pa.Array:
    """Find the lowest-cost edit paths through each group of parts.

    Each result's audit has one character per part, encoding the index of the path chosen for that part. These
    characters sort in the same order as the paths they represent.
    """

    def to_transitions(paths: list[dict]) -> list[Transition]:
        return [
            Transition(**path)._replace(audit=chr(_CHOICE_CODE_BASE + index))
            for index, path in enumerate(paths)
        ]

    return pa.array(
        [find_best_paths(list(map(to_transitions, group.as_py()))) for group in groups],
        _PATHS_TYPE,
    )


def _with_best_path(parts: DataFrame, max_part_index: int, fan_in: int) -> DataFrame:
    """Add `route`, the entry in each part's `routes` that belongs to the conversation's lowest-cost repair.

    Adjacent parts are merged recursively in a tree reduction, then the chosen paths are propagated back to each part.
    """
    if not max_part_index:
        return parts.withColumn("route", F.col("routes")[0])
    groups = parts.groupBy(
        "conversation", F.floor(F.col("part") / fan_in).alias("group")
    )
    groups = groups.agg(
        F.sort_array(F.collect_list(F.struct("part", "routes"))).alias("members")
    )
    group_paths = F.arrow_udf(_find_paths_through_parts, from_arrow_type(_PATHS_TYPE))(
        "members.routes"
    )
    groups = materialize(
        groups.withColumnRenamed("group", "part").withColumn("routes", group_paths)
    )
    members = _with_best_path(groups, max_part_index // fan_in, fan_in)
    members = members.select(
        "conversation",
        "route.audit",
        F.posexplode("members.part").alias("place", "part"),
    )
    path_index = (
        F.ascii(F.substring("audit", F.col("place") + 1, 1)) - _CHOICE_CODE_BASE
    )
    with_choice = parts.join(
        members.select("conversation", "part", path_index.alias("choice")),
        ["conversation", "part"],
    )
    return with_choice.withColumn("route", F.col("routes")[F.col("choice")])


def _apply_edits(parts: DataFrame) -> DataFrame:
    """Apply the edits in each part's `route`.

    Because roles alternate, the role of an inserted or relabelled turn is derived from the number of turns after it.
    """
    audit = F.col("route.audit")

    def apply_edit(edit: Column, pos: Column) -> Column:
        source_turn = F.get(
            "turns", F.length(F.replace(F.left(audit, pos), F.lit("I")))
        )
        n_following = F.length(F.replace(F.substr(audit, pos + 2), F.lit("D")))
        is_user_turn = (n_following % 2 == 0) == (F.col("route.target") == ASKED)
        role = (
            F.when(edit == "K", source_turn.role)
            .when(is_user_turn, "user")
            .otherwise("assistant")
        )
        text = F.when(edit == "I", "").otherwise(source_turn.text)
        return F.when(edit != "D", F.struct(role.alias("role"), text.alias("text")))

    repaired_turns = F.array_compact(F.transform(F.split(audit, ""), apply_edit)).alias(
        "turns"
    )
    counts = [F.col(name).try_cast("long").alias(name) for name in COUNT_COLUMNS]
    parts = parts.withColumns(
        {"cost": F.col("route.cost"), "continues": F.col("route.source") != START}
    )
    return parts.select(
        "conversation.conv_id", "part", *counts, audit, "continues", repaired_turns
    )


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations: `whole` holds single-part ones, and `cut` holds the parts of longer ones, if any."""

    whole: DataFrame
    cut: DataFrame | None

    def parts(self) -> DataFrame:
        """Return one row per `conv_id` and `part`, with that part's `COUNT_COLUMNS`, `audit` and repaired `turns`.

        Part numbers increase through a conversation. `continues` is true if repaired turns precede the part.
        """
        return self.whole if self.cut is None else self.whole.unionByName(self.cut)

    def report(self) -> DataFrame:
        """Return one row per `conv_id` with the `COUNT_COLUMNS`, `audit` and `repaired_sha256`.

        The hash is computed over one `role:text` line per repaired turn.
        """
        transcript = F.concat_ws(
            "\n",
            F.transform("turns", lambda turn: F.concat_ws(":", turn.role, turn.text)),
        )
        report = self.whole.select(
            "conv_id",
            *COUNT_COLUMNS,
            "audit",
            F.sha2(transcript, 256).alias("repaired_sha256"),
        )
        if self.cut is None:
            return report
        line_break = F.when((F.size("turns") > 0) & F.col("continues"), "\n")
        aggregations = [
            *(F.try_sum(name).alias(name) for name in COUNT_COLUMNS),
            concat_parts("audit").alias("audit"),
        ]
        parts = self.cut.withColumn(
            "repaired_sha256", F.concat_ws("", line_break, transcript)
        ).drop("turns")
        return report.unionByName(
            summarize_parts(parts, aggregations, ["repaired_sha256"])
        )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    search_steps: int = MAX_SEARCH_STEPS,
) -> RepairResult:
    """Repair rows of `conv_id`, `turn`, `role` and `text` at minimum edit cost, breaking ties by the smallest audit.

    Only a turn's first matching defect is counted: `blank` if it has no words, `duplicate` if its role and text
    appeared earlier, or `truncated` if it lacks sentence-ending punctuation. Blank and duplicate turns are always
    deleted. Other turns may be kept, deleted or relabelled with the expected role, and empty turns may be inserted.
    Roles are identified by their first letter. `illegal` counts invalid role transitions between adjacent turns, and
    `gaps` counts missing turn numbers (null on 64-bit overflow).

    The result is independent of `search_steps`, and long conversations are never collected into a single task. Null
    turn numbers sort first, ties are ordered by role and text, and a repeated row counts as a duplicate. A null role or
    text is treated as empty, text is never shortened, and rows with a null `conv_id` form one conversation. Other
    columns are ignored, and empty input returns no rows.
    """
    if min(costs) < 0 or costs.insert <= 0 or search_steps < 2:
        raise ValueError(
            "Costs must not be negative, an insertion must cost something, and a search needs two steps"
        )
    key_casts = {name: F.col(name).cast("long") for name in ("conv_id", "turn")}
    single_part, multi_part = split_conversations(
        turns.withColumns(key_casts), search_steps, nulls_first=True
    )
    single_part = _diagnose_parts(
        single_part.withColumn("echoes", F.lit(None).cast("array<int>"))
    )
    single_part = _apply_edits(
        single_part.withColumn(
            "route", F.explode_outer(_find_paths_through_turns(costs))
        )
    )
    if multi_part is None:
        return RepairResult(single_part, None)
    multi_part = materialize(
        _diagnose_parts(_with_cross_part_duplicates(multi_part)).withColumn(
            "routes", _find_paths_through_turns(costs)
        )
    )
    return RepairResult(
        single_part,
        _apply_edits(
            _with_best_path(
                multi_part, multi_part.agg(F.max("part")).first()[0], search_steps
            )
        ),
    )
