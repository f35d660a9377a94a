"""Chat transcripts for training, from logs that repeat earlier states.

Chat logs often store a conversation again after each turn. A running hash
over a conversation's turns identifies every prefix of it; a conversation that
equals a prefix of another one is dropped, and the rest is rendered. All steps
are SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.common import read_table, settled

BLOCK_TURNS = 256


def _escaped(text: Column) -> Column:
    """The text with turn marks inside it made harmless."""
    return F.replace(F.replace(text, F.lit("<|im_start|>"), F.lit("<| im_start |>")),
                     F.lit("<|im_end|>"), F.lit("<| im_end |>"))


def _numbered(turns: DataFrame) -> DataFrame:
    """Distinct turns with their position in the conversation, from 1.

    Positions are counted in blocks of turn numbers, so a very long
    conversation is spread over tasks.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1)).cast("long")
    turns = turns.distinct().withColumn("block", block)
    sizes = turns.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("conv_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "role_hash", "text_hash")
    return (turns.join(bases, ["conv_id", "block"])
            .withColumn("place", F.col("base") + F.row_number().over(order)))


def _prefixes(numbered: DataFrame) -> DataFrame:
    """The hash of every prefix: conv_id, place and the pair (a, b).

    A prefix hash is the exclusive or of hashes of its turns with their
    places; whole blocks are summed first and then carried forward.
    """
    hashed = numbered.select("conv_id", "place", F.floor((F.col("place") - 1) / BLOCK_TURNS).alias("part"),
                             F.xxhash64(F.lit(1), "place", "role_hash", "text_hash").alias("a"),
                             F.xxhash64(F.lit(2), "text_hash", "role_hash", "place").alias("b"))
    whole = hashed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a0"), F.bit_xor("b").alias("b0"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = whole.select("conv_id", "part", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("a0", "b0")])
    running = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (hashed.join(carried, ["conv_id", "part"])
            .select("conv_id", "place", F.bit_xor("a").over(running).bitwiseXOR(F.col("a0")).alias("a"),
                    F.bit_xor("b").over(running).bitwiseXOR(F.col("b0")).alias("b")))


def maximal_conversations(numbered: DataFrame) -> DataFrame:
    """conv_id and n_turns of the conversations that no other one continues;
    of equal ones the smallest conv_id stays."""
    prefixes = settled(_prefixes(numbered))
    lengths = prefixes.groupBy("conv_id").agg(F.max("place").alias("n_turns"))
    ends = prefixes.join(lengths, "conv_id")
    full = (ends.where("place = n_turns").groupBy("place", "a", "b").agg(F.min("conv_id").alias("conv_id")))
    inner = ends.where("place < n_turns").select("place", "a", "b").distinct()
    return full.join(inner, ["place", "a", "b"], "left_anti").select("conv_id", F.col("place").alias("n_turns"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Rendered maximal conversations: conv_id, part, n_turns, text.

    Takes the columns conv_id, turn, role and text and reads no others. Turns
    stand in order of ``turn``, null first, ties by role and text; fully repeated
    turns count once. A null role is written ``unknown``, a null text as empty,
    and rows with a null conv_id form one conversation of their own. A
    conversation has one row per ``BLOCK_TURNS`` turns; its parts add up to the
    whole transcript.
    """
    key = F.struct(F.col("conv_id"))
    turns = conversations.select(key.alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                 F.coalesce("role", F.lit("unknown")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    hashes = [F.xxhash64("role").alias("role_hash"), F.xxhash64("text").alias("text_hash")]
    numbered = settled(_numbered(turns.select("conv_id", "turn", *hashes)))
    chosen = numbered.join(maximal_conversations(numbered), "conv_id")
    line = F.concat(F.lit("<|im_start|>"), _escaped(F.col("role")), F.lit("\n"), _escaped(F.col("text")), F.lit("<|im_end|>\n"))
    same = ["conv_id", "turn_key", "role_hash", "text_hash"]
    turn_key = F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("turn_key")
    lines = turns.select("conv_id", turn_key, *hashes, line.alias("line"))
    placed = (lines.join(chosen.select("conv_id", turn_key, "role_hash", "text_hash", "place", "n_turns"), same)
              .withColumn("part", F.floor((F.col("place") - 1) / BLOCK_TURNS).cast("int")))
    once = placed.groupBy("conv_id", "part", "place", "n_turns").agg(F.first("line").alias("line"))
    return (once.groupBy("conv_id", "part", "n_turns").agg(F.sort_array(F.collect_list(F.struct("place", "line"))).alias("lines"))
            .select("conv_id.conv_id", "part", "n_turns", F.array_join("lines.line", "").alias("text")))


def chat_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All conversations that aren't an earlier state of another, rendered."""
    return format_chats(read_table(spark, source_dir, "conversations"))
