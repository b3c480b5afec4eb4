"""Apply a chat template to conversations for training and parse the output back, using only native Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.llm.conversations import split_conversations, summarize_parts
from strataline.llm.text import let

# Maximum number of turns per output row. Longer conversations are split across multiple rows.
MAX_TURNS_PER_PART = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders a message as `start`, the role, `body`, the turn texts separated by `joiner`, and `end`.

    `reserved` lists additional strings that tokenizers treat as control tokens. To prevent turn injection, any delimiter
    or reserved string in a role or text is escaped with a backslash after its first character, and backslashes are doubled.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    joiner: str = "<|im_next|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        leading_chars = {"\\", *(token[:1] for token in self.controls)}
        for token in self.controls:
            is_ambiguous = sum(
                other.startswith(token) for other in self.controls
            ) > 1 or leading_chars & set(token[1:])
            if len(token) < 2 or "\\" in token or is_ambiguous:
                raise ValueError(
                    f"The control string {token!r} cannot be told from text or from the others"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.body, self.joiner, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        token_start_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        return F.regexp_replace(text, "|".join([r"\\", *token_start_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.start), self.escape(role), F.lit(self.body))

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns, as structs of `role` and `text`."""

        def parse_message(message: Column) -> Column:
            role = self.unescape(
                F.substring_index(
                    F.substring_index(message, self.body, 1), self.start, -1
                )
            )
            texts = F.split(
                F.substring_index(message, self.body, -1), re.escape(self.joiner)
            )
            return F.transform(
                texts,
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        messages = F.array_remove(F.split(formatted, re.escape(self.end)), "")
        return F.flatten(F.transform(messages, parse_message))

    def read_learned(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text covered by each loss mask span."""

        def extract_spans(text: Column) -> Column:
            return F.transform(
                spans,
                lambda span: self.unescape(
                    text.substr(span.start + 1, span.end - span.start)
                ),
            )

        return let(formatted, extract_spans)


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into messages, as structs of `role` and `texts`."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return F.array(F.struct(turn.role.alias("role"), texts.alias("texts")))

        last_message = F.try_element_at(messages, F.lit(-1))
        merged = F.concat(
            F.slice(messages, 1, F.size(messages) - 1),
            build_message(F.array_append(last_message.texts, turn.text)),
        )
        return F.when(last_message.role == turn.role, merged).otherwise(
            F.concat(messages, build_message(F.array(turn.text)))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _continues_in_adjacent_part(adjacent_column: str, turn_position: int) -> Column:
    """Check whether the message at a part boundary continues in the adjacent part (`before` or `after`)."""
    return F.col(adjacent_column).role.eqNullSafe(
        F.element_at("turns", turn_position).role
    )


def _build_turn_segments(messages: Column, template: ChatTemplate) -> Column:
    """Build one struct per turn with its escaped `text`, the delimiters `before` and `after` it, and an `is_learned` flag."""

    def build_message_segments(message: Column, message_idx: Column) -> Column:
        starts_in_part = (message_idx > 0) | ~_continues_in_adjacent_part("before", 1)
        ends_in_part = (
            message_idx < F.size(messages) - 1
        ) | ~_continues_in_adjacent_part("after", -1)

        def build_segment(text: Column, turn_idx: Column) -> Column:
            is_first = starts_in_part & (turn_idx == 0)
            is_last = ends_in_part & (turn_idx == F.size(message.texts) - 1)
            return F.struct(
                F.when(is_first, template.header(message.role))
                .otherwise(template.joiner)
                .alias("before"),
                template.escape(text).alias("text"),
                F.when(is_last, template.end).otherwise("").alias("after"),
                (message.role == template.learned_role).alias("is_learned"),
            )

        return F.transform(message.texts, build_segment)

    return F.flatten(F.transform(messages, build_message_segments))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.position + F.length(segment.before)
        end = start + F.length(segment.text)
        appended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(segment.is_learned, appended_spans).otherwise(acc.spans)
        return F.struct(
            (end + F.length(segment.after)).alias("position"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        segments,
        F.struct(F.lit(0).alias("position"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans


def _format_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    parts_df = parts_df.withColumn(
        "layout",
        let(
            _merge_turns(F.col("turns")),
            lambda messages: _build_turn_segments(messages, template),
        ),
    )
    formatted = F.concat_ws(
        "",
        F.transform(
            "layout",
            lambda segment: F.concat(segment.before, segment.text, segment.after),
        ),
    )
    return parts_df.select(
        "conversation.conv_id",
        "part",
        F.when(_continues_in_adjacent_part("before", 1), F.col("before.role")).alias(
            "open_role"
        ),
        formatted.alias("formatted"),
        _compute_loss_spans(F.col("layout")).alias("loss_spans"),
    )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns_per_part: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into rows of `conv_id`, `part`, `formatted` and `loss_spans`.

    Consecutive turns with the same role are merged into one message. `loss_spans` holds the 0-based, end-exclusive code
    point offsets of the text of each `learned_role` turn. A `part` is limited to `max_turns_per_part` turns and a few
    megabytes, so very long conversations are split across rows and tasks, while a typical one has only part 0.
    Concatenating the parts gives the same text regardless of the split points. If a part starts mid-message,
    `open_role` holds that message's role.

    Every row counts as a turn, including duplicates. Ties on turn number are broken by role and text, and null turn
    numbers sort last. A null role or text is treated as empty, texts are never truncated, and rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    unsplit_df, split_df = split_conversations(
        turns_df, max_turns_per_part, nulls_first=False
    )
    return _format_parts(
        unsplit_df if split_df is None else unsplit_df.unionByName(split_df), template
    )


def audit_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns_per_part: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Format conversations, parse the turns and loss mask back from the output, and return their counts and digests."""
    formatted = F.col("formatted")
    with_restored_header = F.concat(
        template.header(F.col("open_role")),
        F.substr(formatted, F.lit(len(template.joiner) + 1)),
    )
    parsed_columns = {
        "turns": template.read_turns(F.coalesce(with_restored_header, formatted)),
        "learned": F.concat_ws(
            "", template.read_learned(formatted, F.col("loss_spans"))
        ),
    }
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    size_metrics = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("learned"),
        "formatted_chars": F.length(formatted),
    }
    digest_inputs = {
        "turns_sha256": F.concat_ws("", serialized_turns),
        "loss_sha256": F.col("learned"),
    }

    def compute_part_metrics(parts_df: DataFrame) -> DataFrame:
        metrics = {
            **{name: size.cast("long") for name, size in size_metrics.items()},
            **digest_inputs,
        }
        parts_df = _format_parts(parts_df, template).withColumns(parsed_columns)
        return parts_df.withColumns(metrics).select("conv_id", "part", *metrics)

    turns_df = turns_df.withColumn("conv_id", F.col("conv_id").cast("long"))
    unsplit_df, split_df = split_conversations(
        turns_df, max_turns_per_part, nulls_first=False
    )
    audit_df = (
        compute_part_metrics(unsplit_df)
        .drop("part")
        .withColumns({name: F.sha2(name, 256) for name in digest_inputs})
    )
    if split_df is not None:
        audit_df = audit_df.unionByName(
            summarize_parts(
                compute_part_metrics(split_df),
                [F.sum(name).alias(name) for name in size_metrics],
                [*digest_inputs],
            )
        )
    return audit_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
