"""Multi-party dialogues as training texts, once from each speaker's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.session import read_table

_SPANS = "struct<at:bigint,spans:array<struct<start:bigint,end:bigint>>>"


def _plain(text: Column) -> Column:
    """Text in which no template marker can be forged."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def speaker_views(turns: DataFrame, turns_in_part: int = 64) -> DataFrame:
    """The dialogue as each speaker would give it, one row per view and part.

    For every speaker but ``system``, that speaker becomes the assistant and the
    others become users under their own names. ``loss_spans`` are the character
    ranges of the assistant's words with their end marks, the only ones to train
    on. A part covers ``turns_in_part`` turn numbers, so that a dialogue of any
    length stays in small rows; a speaker who is silent in a part has a view of
    it too, without ``loss_spans``. Turns without a conversation or speaker have
    no view; equal turn numbers are ordered by speaker and text; missing text
    counts as empty.
    """
    part = F.floor(F.coalesce("turn", F.lit(0)) / turns_in_part).alias("part")
    known = turns.where("conv_id is not null and role is not null")
    grouped = (known.groupBy("conv_id", part)
               .agg(F.sort_array(F.collect_list(F.struct("turn", "role", _plain(F.col("text")).alias("text"))))
                    .alias("said")))
    speakers = known.where("role <> 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()
    views = grouped.join(speakers, "conv_id")

    def render(turn: Column) -> Column:
        own = turn["role"] == F.col("speaker")
        head = (F.when(own, F.lit("<|assistant|>\n")).when(turn["role"] == "system", F.lit("<|system|>\n"))
                .otherwise(F.concat(F.lit("<|user:"), _plain(turn["role"]), F.lit("|>\n"))))
        return F.struct(head.alias("head"), F.concat(turn["text"], F.lit("<|end|>\n")).alias("body"), own.alias("own"))

    def place(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["own"], F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans")).cast(_SPANS)

    nothing = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(_SPANS)
    return (views.withColumn("lines", F.transform("said", render))
            .select("conv_id", "speaker", "part",
                    F.array_join(F.transform("lines", lambda x: F.concat(x["head"], x["body"])), "").alias("text"),
                    F.aggregate("lines", nothing, place)["spans"].alias("loss_spans")))


def conversation_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the side of each of its speakers."""
    return speaker_views(read_table(spark, folder, "conversations"))
