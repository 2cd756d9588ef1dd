"""Multi-party chat formatting: one training dialogue per participant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unnamed"


def rotate_perspectives(turns: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Render every conversation once for each of its participants.

    The chosen speaker becomes the ``assistant``; everyone else is a ``user``
    with a name. A system message stays a system message and is nobody's
    perspective. The text is a sequence of blocks
    ``<|role name|>\\ncontent<|end|>\\n`` and ``loss_spans`` holds the character
    ranges, [start, end), that the chosen speaker wrote, end mark included: the
    only part of the text that a model is trained on.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Order:
    turn number (null first), then speaker, then text; repeated rows stay. In that
    order a conversation is cut into parts of ``turns_per_part`` messages, so that
    an endless one is never gathered whole. Everyone who speaks anywhere in it gets
    every part, also those in which they are silent: the parts of a speaker in order
    are the whole dialogue. A null or blank role is the speaker ``unnamed``, a
    null text is empty, and ``<|`` inside a text is written ``< |`` so that no
    message can forge a block. A conversation of system messages alone gives no row.
    """
    role = F.trim(F.coalesce(F.col("role").cast("string"), F.lit("")))
    body = F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))
    name = F.regexp_replace(F.when(role == "", UNNAMED).otherwise(role), r"[|<>\s]+", "_")
    messages = turns.select("conv_id", F.struct(F.col("turn"), name.alias("speaker"), body.alias("content")).alias("message"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("message"))
    parts = (
        messages.withColumn("part", F.floor((place - 1) / turns_per_part))
        # Parts of one long conversation are rendered by different tasks.
        .repartition("conv_id", "part").groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("message")).alias("messages")))
    speakers = messages.select(F.col("conv_id").alias("spoken_in"), "message.speaker").filter(
        F.col("speaker") != SYSTEM).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("spoken_in")))

    def block(message):
        own, system = message["speaker"] == F.col("speaker"), message["speaker"] == SYSTEM
        head = (F.when(own, F.lit("<|assistant|>\n")).when(system, F.lit("<|system|>\n"))
                .otherwise(F.concat(F.lit("<|user "), message["speaker"], F.lit("|>\n"))))
        return F.struct(own.alias("own"), F.length(head).alias("head"),
                        F.concat(head, message["content"], F.lit("<|end|>\n")).alias("text"))

    views = views.withColumn("blocks", F.transform("messages", block)).drop("messages", "spoken_in")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def advance(state, b):
        end = state["at"] + F.length(b["text"])
        # The new line after the end mark belongs to the template.
        span = F.struct((state["at"] + b["head"]).alias("start"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(b["own"], F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return views.select(
        "conv_id", "part", "speaker", F.size("blocks").alias("n_messages"),
        F.array_join("blocks.text", "").alias("text"),
        F.aggregate("blocks", start, advance, lambda s: s["spans"]).alias("loss_spans"))
