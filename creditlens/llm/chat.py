"""Chat formatting with one training example for each assistant turn.

A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Inside
texts and roles, ``<|`` gets a backslash between the two characters, and ``<\\|`` one more,
so no text can imitate a marker and the original always comes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_ROLE_BREAK = "<|br|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) into one row for each conversation.

    Returns conv_id, text (the whole formatted conversation) and replies, an array with the
    number of preceding turns, the formatted characters before the reply, and the reply of
    each assistant turn. Turns are ordered by turn, nulls first, then role and text; repeated
    rows are kept as turns of their own. A null role or text is empty. Rows with a null
    conv_id form one conversation. An empty table gives no rows.
    """
    role, said = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(_ROLE_BREAK)), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.select("conv_id", "turn", "role", "text", head.alias("head"), escape(said).alias("body"))
    piece = F.concat("head", "body", F.lit(f"{END}\n"))
    rows = rows.select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("place"),
        (F.coalesce(F.sum(F.char_length(piece)).over(before), F.lit(0)) + F.char_length("head")).alias("context_chars"),
        piece.alias("piece"),
        F.when(role == "assistant", F.col("body")).alias("reply"),
    )
    made = F.sort_array(F.collect_list(F.struct("place", "piece")))
    replies = F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("place", "context_chars", "reply"))))
    return rows.groupBy("conv_id").agg(F.array_join(F.transform(made, lambda x: x["piece"]), "").alias("text"), replies.alias("replies"))


def training_examples(formatted: DataFrame) -> DataFrame:
    """One row for each assistant turn: conv_id, place, context (all before the reply) and reply.

    Only the reply is trainable. Conversations without an assistant turn give no example.
    The context is cut from the conversation's text, so it costs nothing where it is not used.
    """
    rows = formatted.select("conv_id", "text", F.inline("replies"))
    return rows.select("conv_id", "place", F.substr("text", F.lit(1), F.col("context_chars").cast("int")).alias("context"), "reply")


def parse_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.filter(F.split(text, r"<\|im_start\|>"), lambda _, k: k > 0)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        length = F.char_length(piece) - F.char_length(head) - len(END) - 2
        return F.struct(
            unescape(F.replace(head, F.lit(_ROLE_BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substr(piece, F.char_length(head) + 2, length)).alias("text"),
        )

    return F.transform(pieces, turn)
