"""Chat formatting: collapse logged snapshots of one conversation, then render the rest.

Chat services often log a conversation again after every turn, so a log holds many
conversations that are only the beginning of a longer one. A rolling hash over the turns
identifies every beginning; an anti-join keeps conversations that no other one continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.tables import read_table


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Render each conversation that is not the beginning of, or equal to, another one.

    Takes `conv_id, turn, role, text`; other columns are ignored. Returns `conv_id`,
    `n_turns`, `n_copies` (conversations with exactly these turns, this one included) and
    the rendered `text`.

    Turns are ordered by `turn` (NULL first), then role and text. A row repeated within
    its conversation counts once. A NULL role is rendered as `unknown`, a NULL text as
    empty; two NULLs are equal. Of equal conversations the one with the smallest id stays.
    Rows without a `conv_id` belong to no conversation and are left out.
    """
    order = ["turn", "role", "text"]
    logged = Window.partitionBy("conv_id").orderBy(*order)
    content = F.struct(*order)
    turns = (
        turns.select("conv_id", *order)
        .where(F.col("conv_id").isNotNull())
        .withColumn("repeated", F.row_number().over(logged) > 1)
        .withColumn("repeated", F.col("repeated") & content.eqNullSafe(F.lag(content).over(logged)))
        .where(~F.col("repeated"))
    )
    so_far = logged.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id")
    position = F.row_number().over(logged)
    # The hash of a turn covers its position, and whether a field is NULL, so the running XOR
    # identifies the sequence of turns. Two seeds make 128 bits.
    turn_fields = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    hashed = turns.withColumn("position", position).select(
        "*",
        F.bit_xor(F.xxhash64(F.lit(1), "position", *turn_fields)).over(so_far).alias("prefix_a"),
        F.bit_xor(F.xxhash64(F.lit(2), "position", *turn_fields)).over(so_far).alias("prefix_b"),
        F.count(F.lit(1)).over(whole).alias("n_turns"),
    )
    prefix = ["position", "prefix_a", "prefix_b"]
    continued = hashed.where("position < n_turns").select(*prefix).distinct()
    kept = (
        hashed.where("position = n_turns")
        .groupBy(*prefix)
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
        .join(continued, prefix, "left_anti")
        .select("conv_id", "n_copies")
    )
    rendered = F.concat(
        F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n<|end|>\n")
    )
    return (
        turns.withColumn("position", position)
        .join(kept, "conv_id")
        .groupBy("conv_id", "n_copies")
        .agg(F.sort_array(F.collect_list(F.struct("position", rendered.alias("block")))).alias("blocks"))
        .select("conv_id", F.size("blocks").cast("bigint").alias("n_turns"), "n_copies", F.array_join("blocks.block", "").alias("text"))
    )


def maximal_conversations_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return maximal_conversations(read_table(spark, root, "conversations"))
