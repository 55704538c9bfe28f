"""Rebuild conversations from messages that quote what they answer.

Replies carry earlier messages as lines that begin with ``>``, one more for each
level. The quoted passages of every level are normalised and hashed, and the
message they came from is the nearest earlier one that wrote such a passage
itself. A message answers what it quotes at the shallowest level with a known
origin, so a lost or empty message between two others doesn't part them. Following these links upwards gives the conversation, its reply order,
and every message without its quotes. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.ranges import number_rows
from paysift.session import materialize

MARKS = r"^[ \t]*((?:>[ \t]?)*)"


def _passages(text: Column) -> Column:
    """The passages of a text, cut at empty lines and where the level changes.

    Each line begins with its quote marks and one space, so a passage tells its own level.
    """
    marked = F.transform(
        F.split(text, "\r?\n"),
        lambda line: F.when(line.rlike(MARKS + r"[ \t]*$"), "").otherwise(
            F.concat(
                F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", ""), F.lit(" "), F.regexp_replace(line, MARKS, "")
            )
        ),
    )
    # An empty line after each line whose successor has other marks.
    cut = F.regexp_replace(F.array_join(marked, "\n"), r"(?<![^\n])(>*+) [^\n]*+(?=\n(?!\1 ))", "$0\n")
    return F.filter(F.transform(F.split(cut, r"\n\n+"), lambda p: F.btrim(p, F.lit("\n"))), lambda p: p != "")


def _level(passage: Column) -> Column:
    return F.length(F.regexp_extract(passage, "^>*", 0))


def _plain(passage: Column) -> Column:
    return F.regexp_replace(passage, r"(?<![^\n])>*+ ", "")


def _fingerprint(passage: Column) -> Column:
    normal = F.trim(F.regexp_replace(F.lower(_plain(passage)), r"\s+", " "))
    return F.struct(_level(passage).alias("level"), F.xxhash64(normal).alias("hash"), F.length(normal).alias("chars"))


def _answered(own: DataFrame, quoted: DataFrame, span: int) -> DataFrame:
    """For each quoted passage, the nearest earlier message that wrote it.

    Ids are cut into ranges of ``span``, and each range keeps only its last writer of a
    passage for the ranges after it, so even a passage that everybody writes is never
    sorted in one piece.
    """
    events = own.select("hash", "message_id", F.lit(False).alias("asks"), F.lit(0).alias("level"), F.lit(0).alias("chars")).union(
        quoted.select("hash", "message_id", F.lit(True), "level", "chars")
    ).withColumn("range", F.floor(F.col("message_id") / span))
    writer = F.when(~F.col("asks"), F.col("message_id"))
    earlier = Window.partitionBy("hash", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = events.withColumn("parent", F.max(writer).over(earlier))
    before = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        events.groupBy("hash", "range").agg(F.max(writer).alias("last"), F.max("asks").alias("asked"))
        .withColumn("last", F.max("last").over(before))
        .where("asked and last is not null")
        .select("hash", "range", "last")
    )
    return near.where("asks").join(ranges, ["hash", "range"], "left").select(
        "message_id", "level", "chars", F.coalesce("parent", "last").alias("parent")
    )


def thread_messages(messages: DataFrame, span: int = 1 << 20) -> DataFrame:
    """Conversations from ``message_id`` (long, in order of time) and ``text``.

    Returns one row per distinct id: ``message_id, parent_id`` (the message it answers, null for
    the first), ``conversation_id`` (its first message), ``depth`` (answers above it), ``position``
    (place in the conversation, from 0, answers after what they answer) and ``text`` without
    quotes. If several earlier messages are quoted, the one at the shallowest level is answered, and
    of several there the one with the most quoted characters. A message that quotes nothing known begins a conversation. Of
    rows that share an id, the smallest text counts; a null text is empty; rows
    without an id are left out, as nothing can be ordered around them.
    """
    cut = messages.where("message_id is not null").groupBy("message_id").agg(
        F.coalesce(F.min("text"), F.lit("")).alias("text")
    ).select("message_id", _passages(F.col("text")).alias("passages"))
    sent = materialize(
        cut.select(
            "message_id",
            F.array_join(F.transform(F.filter("passages", lambda p: p.startswith(" ")), _plain), "\n\n").alias("text"),
            F.transform("passages", _fingerprint).alias("passages"),
        )
    )
    passages = sent.select("message_id", F.inline("passages"))
    parents = (
        _answered(passages.where("level = 0"), passages.where("level > 0"), span)
        .where("parent is not null")
        .groupBy("message_id", "level", "parent")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("message_id")
        .agg(F.max(F.struct(-F.col("level"), "chars", "parent"))["parent"].alias("parent_id"))
    )
    replies = sent.select("message_id").join(parents, "message_id", "left")
    up = materialize(
        replies.select(
            "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"),
            F.col("parent_id").isNotNull().cast("int").alias("depth"), F.col("parent_id").isNull().alias("ended"),
        )
    )
    done, climbing = up.where("ended"), up.where("not ended")
    while not climbing.isEmpty():  # each round doubles how far up the messages below see
        above = done.union(climbing).select(
            F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), "ended"
        )
        seen = materialize(
            climbing.drop("ended").join(above, "top").select(
                "message_id", "parent_id", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "ended"
            )
        )
        done, climbing = done.union(seen.where("ended")), seen.where("not ended")
    up = done.drop("ended")
    placed = number_rows(up.withColumnRenamed("top", "conversation_id"), "conversation_id", ["depth", "message_id"], "position")
    return placed.join(sent.select("message_id", "text"), "message_id")
