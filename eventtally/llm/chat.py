"""Turn conversations into training examples, one for each reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply is to be learned. Turns are marked with control
strings; where a text holds such a string itself, it is escaped so that reading
the example back gives the text unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.expressions import let

START, END = "<|im_start|>", "<|im_end|>"
REPLIES = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into everything that could be a control string; one more
    where there are backslashes already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def prefix_examples(
    conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each assistant turn: the conversation's id, ``example`` (from
    0), ``formatted`` (all turns up to the reply), and ``loss_start`` and
    ``loss_end``, the reply's place in it in characters.

    Turns after the last reply make a final row whose loss is empty, so the
    examples hold every turn. Turns go by number, those without one last, then
    by role and text. Null roles and texts are empty. Rows without a
    conversation id form one conversation. An example is one value and holds
    its whole conversation so far, so a conversation must fit into a row.
    """
    order = F.struct(F.col(turn).isNull(), F.col(turn), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    grouped = conversations.groupBy(F.col(conversation).alias(conversation)).agg(F.sort_array(F.collect_list(order)).alias("turns"))
    head = lambda t: F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"))
    shown = F.transform("turns", lambda t: F.concat(head(t), escape(t["text"]), F.lit(END + "\n")))
    grouped = grouped.withColumn("shown", shown)
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.get("turns", i - 1)["role"] == REPLIES)
    stops = let(replies, lambda r: F.when(F.coalesce(F.get(r, F.size(r) - 1), F.lit(0)) < F.size("turns"), F.concat(r, F.array(F.size("turns")))).otherwise(r))
    rows = grouped.select(conversation, "turns", "shown", F.posexplode(stops).alias("example", "stop"))
    last = F.get("turns", F.col("stop") - 1)
    rows = rows.select(
        conversation,
        F.col("example").cast("long"),
        F.array_join(F.slice("shown", F.lit(1), F.col("stop")), "").alias("formatted"),
        F.when(last["role"] == REPLIES, F.char_length(F.get("shown", F.col("stop") - 1)) - F.char_length(head(last))).alias("tail"),
    )
    end = F.char_length("formatted") - len(END) - 1
    start = F.char_length("formatted") - F.coalesce("tail", F.lit(len(END) + 1))
    return rows.select(conversation, "example", "formatted", start.alias("loss_start"), end.alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.substring(t, F.lit(len(START) + 1), F.char_length(t)))
    return F.transform(
        turns,
        lambda t: F.struct(
            F.url_decode(F.substring(t, F.lit(1), F.locate("\n", t) - 1)).alias("role"),
            unescape(F.substring(t, F.locate("\n", t) + 1, F.char_length(t))).alias("text"),
        ),
    )


def read_loss() -> Column:
    """The text that an example teaches."""
    return unescape(F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
