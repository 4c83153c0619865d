"""Chat examples that show one dialogue from the side of each of its speakers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrack.llm.steps import save_step

# Dialogues are gathered in pieces of so many turn numbers and messages, which are then put together.
TURNS, MESSAGES = 64, 1024


def rotate_perspectives(messages: DataFrame, most_chars: int = 16_000_000) -> DataFrame:
    """For every speaker of every conversation, the dialogue with that speaker as the assistant.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read. Returns ``conv_id``, ``speaker``, ``part``, ``start``, ``text``,
    ``n_messages``, and ``learn``: the character ranges (start, end) of the
    speaker's own words, the only ones a model should learn from.

    A message of the speaker is written ``<|assistant|>``, any other
    ``<|user:name|>``, followed by the text and ``<|end|>`` on lines of their
    own. Angle-bar marks inside texts and names are broken up with a blank, so
    that text cannot pose as a mark. A dialogue is one row, ``part`` 0, unless
    it has over ``most_chars`` characters, more than a row should hold. Then it
    is cut between messages into parts of about that size. ``start`` is the
    character at which a row's text begins in the whole dialogue. A part in
    which the speaker is silent has no ranges.

    Messages are in order of turn, then speaker, then text, and repeated ones
    stay. Those without a turn come last, in an order that depends on their
    texts alone. A null role is a speaker named ``unknown``, a null text is
    empty, and a null conversation is a conversation.
    """
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), plain(F.coalesce("role", F.lit("unknown"))).alias("role"), plain(F.col("text")).alias("text"))
    loose = F.pmod(F.xxhash64("text"), F.lit(1024))
    group = F.coalesce(F.floor(F.greatest("turn", F.lit(0)) / TURNS), loose)
    rows = rows.withColumn("group", F.struct(F.col("turn").isNull().alias("loose"), group.alias("number")))
    place = F.row_number().over(Window.partitionBy("conv_id", "group").orderBy("turn", "role", "text"))
    rows = rows.withColumn("piece", F.floor((place - 1) / MESSAGES))
    tail = "\n<|end|>\n"
    size = F.sum((F.length("role") + F.length("text") + len("<|user:|>\n" + tail)).cast("long"))
    said = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    pieces = save_step(rows.groupBy("conv_id", "group", "piece").agg(said.alias("said"), size.alias("size")), "dialogue-pieces")

    # Which part a piece belongs to follows from the lengths before it.
    before = F.sum("size").over(Window.partitionBy("conv_id").orderBy("group", "piece")) - F.col("size")
    parts = pieces.select("conv_id", "group", "piece", "size").withColumn("part", F.floor(before / most_chars))
    parts = parts.select(F.col("conv_id").alias("_conv"), F.col("group").alias("_group"), F.col("piece").alias("_piece"), "part")
    same = pieces.conv_id.eqNullSafe(parts._conv) & (pieces.group == parts._group) & (pieces.piece == parts._piece)
    inside = F.sort_array(F.collect_list(F.struct("group", "piece", "said")))
    whole = pieces.join(parts, same).groupBy("conv_id", "part").agg(inside.alias("inside"), F.sum("size").alias("size"))
    whole = whole.select("conv_id", "part", "size", F.flatten(F.transform("inside", lambda p: p.said)).alias("said"))
    parts = save_step(whole.withColumn("roles", F.transform("said", lambda m: m.role)), "dialogue-parts")

    # Where each row begins follows from the lengths alone, without the texts.
    sizes = parts.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), "roles", "size")
    speakers = sizes.select(F.col("_conv").alias("_of"), F.explode(F.array_distinct("roles")).alias("speaker")).distinct()
    sizes = sizes.join(speakers, F.col("_conv").eqNullSafe(F.col("_of")))
    spoken = F.size(F.filter("roles", lambda name: name == F.col("speaker")))
    length = F.col("size") + spoken * (len("<|assistant|>") - len("<|user:|>") - F.length("speaker"))
    earlier = Window.partitionBy("_conv", "speaker").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_conv", "_part", "speaker", F.coalesce(F.sum(length).over(earlier), F.lit(0)).alias("start"))
    parts = parts.join(starts, parts.conv_id.eqNullSafe(starts._conv) & (parts.part == starts._part))

    own = lambda m: m.role == F.col("speaker")
    head = lambda m: F.when(own(m), F.lit("<|assistant|>\n")).otherwise(F.concat(F.lit("<|user:"), m.role, F.lit("|>\n")))
    written = F.transform("said", lambda m: F.struct(own(m).alias("own"), F.length(head(m)).alias("head"), F.length(m.text).alias("body"), F.concat(head(m), m.text, F.lit(tail)).alias("text")))
    parts = parts.withColumn("written", written)

    none = F.array().cast("array<struct<start:int,end:int>>")
    begin = F.struct(F.lit(0).alias("at"), none.alias("learn"))

    def add(state, m):
        start = state.at + m.head
        span = F.array(F.struct(start.alias("start"), (start + m.body).alias("end")))
        learn = F.when(m.own, F.concat(state.learn, span)).otherwise(state.learn)
        return F.struct((start + m.body + len(tail)).alias("at"), learn.alias("learn"))

    learn = F.aggregate("written", begin, add, lambda state: state.learn)
    text = F.array_join(F.transform("written", lambda m: m.text), "")
    return parts.select("conv_id", "speaker", "part", "start", text.alias("text"), F.size("written").alias("n_messages"), learn.alias("learn"))
