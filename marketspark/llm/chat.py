"""Multi-party dialogues rendered once from the perspective of every participant.

In the view of one participant, that speaker's messages are the assistant's and are the ones
to train on; everyone else is a user with a name, and system messages stay system messages.
A view is one row per message, with the message's place among the characters of the whole view,
so a dialogue of any length is never gathered into one row, task or group: places are
running sums within chunks of turns, on top of running sums over the chunks.

Defined results: a null text is empty; a null role is the speaker ``unknown``; identical
rows are one message; messages with the same turn are ordered by role and text; messages
without a turn come first; markers inside a text or a name are broken up, and a name stands on one
line, so that neither can end its message or forge another. A dialogue with system messages only has no view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_TURNS = 1024


def _unmarked(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(?=im_(start|end)\|>)", "< |")


def perspectives(messages: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", system_role: str = "system") -> DataFrame:
    """One row per conversation, participant (``assistant``) and message.

    ``content`` is the rendered message, at the characters ``start_char`` to ``end_char`` of the view;
    ``train_start`` to ``train_end`` are those to train on, null in other speakers' messages.
    """
    said = messages.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
                           F.coalesce(F.col(role).cast("string"), F.lit("unknown")).alias("speaker"),
                           _unmarked(F.coalesce(F.col(text), F.lit(""))).alias("text")).distinct()
    speakers = said.where(F.col("speaker") != system_role).select(F.col("conv_id").alias("of"), F.col("speaker").alias("assistant")).distinct()
    views = said.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")

    own = F.col("speaker") == F.col("assistant")
    head = (F.when(own, "<|im_start|>assistant\n").when(F.col("speaker") == system_role, "<|im_start|>system\n")
            .otherwise(F.concat(F.lit("<|im_start|>user name="), _unmarked(F.regexp_replace("speaker", r"[\p{Cntrl}\u2028\u2029]+", " ")), F.lit("\n"))))
    views = views.select("conv_id", "assistant", "turn", "speaker", own.alias("own"), F.length(head).alias("head"),
                         F.concat(head, "text", F.lit("<|im_end|>\n")).alias("content"), F.floor(F.col("turn") / CHUNK_TURNS).alias("chunk"))

    chunks = views.groupBy("conv_id", "assistant", "chunk").agg(F.sum(F.length("content")).alias("chars"))
    before = Window.partitionBy("conv_id", "assistant").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(F.struct("conv_id", "assistant", "chunk").alias("at"), F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("chunk_start"))
    within = Window.partitionBy("conv_id", "assistant", "chunk").orderBy("turn", "speaker", "content")
    end = F.sum(F.length("content")).over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = views.withColumn("end", end).join(chunks, F.struct("conv_id", "assistant", "chunk").eqNullSafe(F.col("at")))
    start, end = F.col("chunk_start") + F.col("end") - F.length("content"), F.col("chunk_start") + F.col("end")
    return placed.select("conv_id", "assistant", "turn", "speaker", "content", start.alias("start_char"), end.alias("end_char"),
                         F.when(F.col("own"), start + F.col("head")).alias("train_start"),
                         F.when(F.col("own"), end - 1).alias("train_end"))
