"""Chat formatting with Spark expressions only: turns to one training string and back.

A conversation becomes::

    <|turn|>user<|text|>first text<|next|>second text<|end|><|turn|>assistant<|text|>answer<|end|>

Adjacent turns of one role form one block; ``<|next|>`` keeps their texts
apart. Every ``<|`` inside a role or a text gets a backslash in the middle
(``<\\|``), and one that has backslashes there already gets one more. So no text
can imitate a marker, and taking one backslash away restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``segments`` and their concatenation ``formatted``.

    A segment has a ``piece`` of the output and ``loss``, true for the texts that
    a model is trained to produce (those of the assistant) and nothing else.
    Turns are ordered by ``turn``, then role and text; a null turn comes first,
    repeated rows are repeated turns. A null role or text is empty. Rows without a
    ``conv_id`` form one conversation. Other columns are not carried over.
    """
    turn = F.struct("turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
                    escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    first_of_block = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", F.greatest(i - 1, F.lit(0)))["role"]))
    starts = turns.withColumn("starts", first_of_block)
    blocks = F.transform("starts", lambda start, k: F.slice(
        "turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start))
    merged = starts.select("conv_id", F.transform(blocks, lambda block: F.struct(
        block[0]["role"].alias("role"), F.transform(block, lambda t: t["text"]).alias("texts"))).alias("blocks"))

    def segment(piece: Column, loss: Column) -> Column:
        return F.struct(piece.alias("piece"), loss.alias("loss"))

    def block_segments(block: Column) -> Column:
        head = F.concat(F.lit("<|turn|>"), block["role"], F.lit("<|text|>"))
        texts = F.flatten(F.transform(block["texts"], lambda text, i: F.array(
            segment(F.when(i == 0, head).otherwise(F.lit("<|next|>")), F.lit(False)),
            segment(text, block["role"] == TRAINED_ROLE))))
        return F.concat(texts, F.array(segment(F.lit("<|end|>"), F.lit(False))))

    formatted = merged.select("conv_id", F.flatten(F.transform("blocks", block_segments)).alias("segments"))
    return formatted.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["piece"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of structs of role and text."""
    pieces = F.split(formatted, r"<\|turn\|>")
    blocks = F.slice(pieces, 2, F.size(pieces))

    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|(?:text|next|end)\|>")
        return F.transform(F.slice(parts, 2, F.size(parts) - 2), lambda text: F.struct(
            unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting, without anything in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["piece"])), "")


def chat_report(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and digests."""
    chats = format_chats(conversations).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                        F.char_length("trained").cast("long").alias("loss_chars"),
                        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
