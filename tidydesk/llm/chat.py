"""Format conversations as training text with a loss mask, using only native Spark expressions.

A message has the layout ``begin role body text end``. Consecutive turns with the same role are merged into
one message, with ``more`` separating their texts, so the original turns can always be recovered.

Special tokens inside roles and texts are escaped with a backslash after their first character: ``</s>``
becomes ``<\\/s>``. A token that already has backslashes there gets one more, which keeps the escaping
reversible. All other text is unchanged.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.operators.dedup import ascending
from tidydesk.operators.ordering import number_rows

MAX_TURNS = 1_000


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters of a chat format. ``reserved`` lists other strings a tokenizer may treat as special tokens."""

    begin: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    more: str = "<|im_more|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        reserved_chars = {token[:1] for token in self._controls} | {"\\"}
        if any(
            len(token) < 2 or token[0] == "\\" or reserved_chars & set(token[1:])
            for token in self._controls
        ):
            raise ValueError(
                "Control strings need two characters or more, no backslash, and no overlap."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.body, self.more, self.end, *self.reserved

    def _opener(self, backslash_pattern: str) -> str:
        alternatives = (
            f"{re.escape(token[0])}(?={backslash_pattern}{re.escape(token[1:])})"
            for token in self._controls
        )
        first_chars = re.escape("".join(token[0] for token in self._controls))
        return f"(?=[{first_chars}])({'|'.join(alternatives)})"

    def escape(self, text: Column) -> Column:
        """Escape every special token in the text."""
        return F.regexp_replace(text, self._opener(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, self._opener(r"\\++") + r"\\", "$1")


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages of ``role, texts``. ``turns`` must be sorted."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        extended_message = last_message.withField(
            "texts", F.array_append(last_message["texts"], turn["text"])
        )
        new_message = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        merged_messages = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), extended_message
        )
        return F.when(last_message["role"] == turn["role"], merged_messages).otherwise(
            F.array_append(messages, new_message)
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _pieces(messages: Column, template: ChatTemplate) -> Column:
    """Flatten messages into delimiter and text segments, flagging those that contribute to the loss."""

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_trained).alias("trained"))

    def message_to_segments(message: Column) -> Column:
        header = F.concat(F.lit(template.begin), message["role"], F.lit(template.body))
        is_trained = message["role"] == template.trained_role

        def text_to_segments(text: Column, index: Column) -> Column:
            return F.array(
                make_segment(F.when(index == 0, header).otherwise(template.more)),
                make_segment(text, is_trained),
            )

        return F.array_append(
            F.flatten(F.transform(message["texts"], text_to_segments)),
            make_segment(F.lit(template.end)),
        )

    return F.flatten(F.transform(messages, message_to_segments))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = F.struct(acc["start"].alias("start"), length.alias("length"))
        spans = F.when(
            segment["trained"], F.array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return F.struct((acc["start"] + length).alias("start"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        segments,
        F.struct(F.lit(0).alias("start"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, part, n_messages, text, loss_spans``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each trained-role text.
    Conversations longer than ``max_turns`` rows continue in ``part`` 1, 2, ..., which bounds the group size
    without dropping turns.

    Rows are ordered by turn, nulls last, with ties broken by role and text; duplicates are kept. A null role or text
    is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    numbered_df = number_rows(
        turns_df.select("conv_id", "turn", role, text),
        ["conv_id"],
        ascending(["turn", "role", "text"]),
        "place",
    )
    escaped_turn = F.struct(
        "place",
        *[template.escape(F.col(name)).alias(name) for name in ("role", "text")],
    )
    return (
        numbered_df.groupBy(
            "conv_id", F.floor((F.col("place") - 1) / max_turns).alias("part")
        )
        .agg(_merge_turns(F.sort_array(F.collect_list(escaped_turn))).alias("messages"))
        .withColumn("pieces", _pieces(F.col("messages"), template))
        .select(
            "conv_id",
            "part",
            F.size("messages").alias("n_messages"),
            F.array_join("pieces.text", "").alias("text"),
            _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its original turns, as an array of ``role, text``."""

    def parse_message(message: Column) -> Column:
        role = template.unescape(F.substring_index(message, template.body, 1))
        content = F.substring_index(
            F.substring_index(message, template.body, -1), template.end, 1
        )
        return F.transform(
            F.split(content, re.escape(template.more)),
            lambda turn_text: F.struct(
                role.alias("role"), template.unescape(turn_text).alias("text")
            ),
        )

    messages = F.filter(
        F.split(text, re.escape(template.begin)), lambda _, index: index > 0
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the unescaped text of all loss spans, without separators."""
    texts = F.transform(
        loss_spans,
        lambda span: template.unescape(text.substr(span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted texts and return each conversation's counts and SHA-256 digests for auditing.

    Digests of parts cannot be combined, so unlike formatting, this step collects each conversation into one row.
    """
    serialised_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = extract_loss_text(F.col("text"), F.col("loss_spans"), template)
    parsed_part = F.struct(
        "part",
        F.array_join(serialised_turns, "").alias("turns"),
        loss_text.alias("loss"),
    )
    conversations_df = (
        formatted_df.withColumn("turns", parse_turns(F.col("text"), template))
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(parsed_part)).alias("read"),
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.sum("n_messages").alias("n_messages"),
        )
    )
    return conversations_df.withColumn("loss", F.array_join("read.loss", "")).select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("read.turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )
