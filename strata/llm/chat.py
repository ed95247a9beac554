r"""Turn conversations into training text with a mask of what is to be learned.

A conversation reads ``<|turn|>role<|text|>...<|end|>`` per speaker. Adjacent
turns of one role share a header and are set apart by ``<|next|>``. So that no
text can pose as a mark, ``<|`` inside roles and texts gets a backslash before
the bar (and one more where there are some), which can be undone. Everything is
done by DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def joined(texts: Column) -> Column:
    return F.array_join(texts, "")


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, the ``formatted`` text, and the same text in
    ``segments`` of ``text`` and ``learned``: true for what ``learned_role`` says,
    false for marks and for the others.

    Turns are sorted by number, null first; turns with the same number by role and
    text. Null roles and texts are empty. Repeated rows are repeated turns. Rows
    without a conv_id form one conversation. Very long texts are formatted whole. An empty
    table gives an empty result.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    collected = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))

    def segments(all_turns: Column) -> Column:
        def segment(turn: Column, at: Column) -> Column:
            """The turn with the marks that open and close a run of turns of its role."""
            role = turn["role"]
            goes_on = F.coalesce(F.get(all_turns, at - 1)["role"] == role, F.lit(False))
            ends = ~F.coalesce(F.get(all_turns, at + 1)["role"] == role, F.lit(False))
            head = F.when(goes_on, NEXT).otherwise(F.concat(F.lit(TURN), escape(role), F.lit(TEXT)))
            pieces = ((head, F.lit(False)), (escape(turn["text"]), role == learned_role), (F.when(ends, END).otherwise(""), F.lit(False)))
            return F.array(*[F.struct(text.alias("text"), learned.alias("learned")) for text, learned in pieces])

        return F.flatten(F.transform(all_turns, segment))

    # Bound to a lambda's variable, the sorted turns are computed once and not for each turn.
    formatted = collected.select("conv_id", F.transform(F.array("turns"), segments)[0].alias("segments"))
    return formatted.select("conv_id", joined(F.transform("segments", lambda s: s["text"])).alias("formatted"), "segments")


def parse_chat(formatted: Column) -> Column:
    """The turns (role and text) that a formatted conversation was made of."""

    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|(?:text|next|end)\|>")
        return F.transform(F.array(parts), lambda p: F.transform(
            F.slice(p, F.lit(2), F.size(p) - 2), lambda text: F.struct(unescape(p[0]).alias("role"), unescape(text).alias("text"))))[0]

    blocks = F.split(formatted, r"<\|turn\|>")
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Check sums of each formatted conversation, read back from the output: all turns, and what is learned."""
    chats = format_chats(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"), parse_chat(F.col("formatted")).alias("turns"),
        joined(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"]))).alias("learned"),
    )
    said = joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
