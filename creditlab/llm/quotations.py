"""Conversations out of messages that quote each other, each message without its quotations.

Quoted lines begin with one ``>`` for every message between them and their
author.  The lines of one level are put together again, whitespace and case are
evened out, and the hash of the passage is looked up among what other messages
wrote themselves.  So is each paragraph of it, for quotations of a part or of
several messages.  The nearest level that is found tells what a message replies
to: by the whole passage, or else by the paragraph that the fewest messages
hold.  Following the replies back gives its conversation, and how many steps that
takes gives its place there.

Every step is a DataFrame operation, and conversations stay a table of rows, so
that one of any length has room.  A message whose quotations are found nowhere
begins a conversation.  Of several messages with the same text, an earlier one in
the same conversation of the input goes first, then one of any other conversation.
Should replies lead around in a circle, its first message begins the conversation.
What people wrote themselves stays as it is, indentation included; where quotations
were, blank lines at both ends go with them.  A null text counts as empty and is
never a quotation's source.  An empty table gives no rows, and other columns are not read.  Rows that are equal in all columns are
one message; different messages may share their conversation and turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab.llm.storage import written

#: Quotation marks at the start of a line, with one blank after them; nothing where a line has no marks.
QUOTE_MARKS = r"^(?:((?:[ \t]*>)+)[ \t]?)?"
#: Blank lines that removed quotations leave at both ends.
LOOSE_ENDS = r"\A(?:[ \t]*\n)+|\s+\z"


def quote_level(line: Column) -> Column:
    """How many quotation marks begin a line."""
    marks = F.regexp_extract(line, QUOTE_MARKS, 1)
    return F.length(marks) - F.length(F.translate(marks, ">", ""))


def passage_hash(text: Column) -> Column:
    """A hash of the text's words in lower case; NULL if it has none."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.sha2(plain, 256))


def passages(lines: Column, level: Column) -> Column:
    """Hashes of all words of a level, and then of each of its paragraphs if there are more; lines of other levels part them."""
    words = F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["words"]).otherwise("")), "\n")
    return F.array_distinct(F.filter(F.concat(F.array(passage_hash(words)), F.transform(F.split(words, r"\n\s*\n"), passage_hash)), F.isnotnull))


def parsed_messages(messages: DataFrame) -> DataFrame:
    """``messages`` (conv_id, turn, role, text) with a key as ``message``, their own words as ``text`` with
    their ``passages``, the number of quoted levels, and ``quotes`` (level, part, passage)."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.struct(
        quote_level(line).alias("level"), F.regexp_replace(line, QUOTE_MARKS, "").alias("words")))
    at_level = lambda level: F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["words"]), "\n")
    levels = F.array_distinct(F.transform(F.filter("lines", lambda x: x["level"] > 0), lambda x: x["level"]))
    key = F.struct("conv_id", "turn", F.xxhash64("role", "text", F.isnull("role"), F.isnull("text")).alias("id"))
    once = messages.select("conv_id", "turn", "role", "text").distinct().withColumn("message", key).withColumn("lines", lines)
    own = F.when(F.size(levels) == 0, F.coalesce("text", F.lit(""))).otherwise(F.regexp_replace(at_level(F.lit(0)), LOOSE_ENDS, ""))
    return once.select("message", "conv_id", "turn", "role", own.alias("text"), passages(F.col("lines"), F.lit(0)).alias("passages"),
                       F.size(levels).alias("n_quotes"), F.flatten(F.transform(levels, lambda level: F.transform(
                           passages(F.col("lines"), level), lambda passage, place: F.struct(
                               level.alias("level"), (place > 0).alias("part"), passage.alias("passage"))))).alias("quotes"))


def replies(parsed: DataFrame) -> DataFrame:
    """``message`` and ``reply_to``, both (conv_id, turn, id), for every message with a quotation that is found."""
    written_by = parsed.select(F.explode("passages").alias("passage"), F.col("message").alias("source"))
    anywhere = written_by.groupBy("passage").agg(F.min("source").alias("first"), F.max("source").alias("last"), F.count("*").alias("holders"))
    nearby = written_by.groupBy("passage", F.col("source.conv_id").alias("conv_id")).agg(F.min("source").alias("near"))
    quoted = parsed.select("conv_id", "message", F.explode("quotes").alias("quote")).select(
        "conv_id", "message", "quote.*")
    found = quoted.join(nearby, ["passage", "conv_id"], "left").join(anywhere, "passage")
    # If more than one conversation holds a passage, its first or its last holder lies in another one than the message.
    earlier = lambda held: F.when((held < F.col("message")) | (held["turn"] == F.col("message.turn")) & (held != F.col("message")), held)
    elsewhere = lambda held: F.when(~F.coalesce(held["conv_id"] == F.col("conv_id"), F.lit(False)) & (held != F.col("message")), held)
    source = F.coalesce(earlier(F.col("near")), elsewhere(F.col("first")), elsewhere(F.col("last")))
    return found.withColumn("source", source).filter("source IS NOT NULL").groupBy("message").agg(
        F.min_by("source", F.struct("level", "part", "holders", "source")).alias("reply_to"))


def followed(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``answers`` without those that close a circle, and for each message the ``ancestor`` that its replies lead back to."""
    first = lambda: answers.select("message", F.col("reply_to").alias("ancestor"), F.col("reply_to").alias("least"), F.lit(1).alias("position"))
    steps = first()
    while True:
        # Every round looks twice as far back as the one before.
        further = steps.select(F.col("message").alias("ancestor"), F.col("ancestor").alias("above"), F.col("least").alias("lower"), F.col("position").alias("more"))
        looked = steps.join(further, "ancestor", "left")
        steps = written(looked.select("message", F.coalesce("above", "ancestor").alias("ancestor"), F.least("least", "lower").alias("least"), (
            F.col("position") + F.coalesce("more", F.lit(0))).alias("position"), F.col("above").isNotNull().alias("moved")), "reply-steps")
        # The least message of a circle comes upon itself once the circle is closed.
        closing = steps.filter(F.col("least") == F.col("message")).select("message")
        if not closing.isEmpty():
            answers = written(answers.join(closing, "message", "left_anti"), "replies")
            steps = first()
        elif steps.filter("moved").isEmpty():
            return answers, steps.select("message", "ancestor", "position")


def linked_conversations(messages: DataFrame) -> DataFrame:
    """Every message without its quotations: ``thread_conv_id``, ``thread_turn`` and ``thread_id`` name the first message of
    its conversation, ``position`` (from 0) its place, ``reply_to_turn`` what it answers, ``n_quotes`` its levels of quotation."""
    parsed = written(parsed_messages(messages), "parsed-messages")
    answers, steps = followed(written(replies(parsed), "replies"))
    whole = parsed.join(answers, "message", "left").join(steps, "message", "left")
    thread = F.coalesce("ancestor", "message")
    return whole.select(thread["conv_id"].alias("thread_conv_id"), thread["turn"].alias("thread_turn"), thread["id"].alias("thread_id"), F.coalesce("position", F.lit(0)).alias("position"),
                        "conv_id", "turn", F.col("reply_to.turn").alias("reply_to_turn"), "n_quotes", "role", "text")
