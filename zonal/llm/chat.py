"""Chat formatting: rebuild conversations from their event logs and render them for training.

A log records what happened to a conversation's messages: a ``message`` sets one,
a ``delta`` appends streamed text, an ``edit`` replaces the text, and ``regenerate``
empties it for a new answer. Final messages are rendered between control strings;
control strings inside texts are escaped so that the texts can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of control strings of common chat templates.
_CONTROL = r"/?s>|\|[a-z_]+\|>|</?SYS>>|/?INST\]"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{_CONTROL}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{_CONTROL}))", r"$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events (conv_id, seq, kind, slot, role, text) into the final role and text of each message slot.

    Only events from a slot's last ``message``, ``edit`` or ``regenerate`` on count;
    their texts are joined in order of ``seq``, equal numbers in order of kind, role and text. The
    role is the last one given. Null text adds nothing. Delivered-again copies of an event must be removed before.
    """
    log = F.sort_array(F.collect_list(F.struct("seq", "kind", "role", "text")))
    slots = events.repartition("conv_id").groupBy("conv_id", "slot").agg(log.alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("message", "edit", "regenerate"), i + 1).otherwise(1))
    slots = slots.withColumn("live", F.slice("log", F.array_max(resets), F.size("log")))
    return slots.select(
        "conv_id", "slot",
        F.try_element_at(F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull()), F.lit(-1)).alias("role"),
        F.array_join(F.transform("live", lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """Render messages (conv_id, slot, role, text) as one ``formatted`` text per conversation, in order of slot.

    ``loss_spans`` gives the place of each assistant text in it, as ``start`` and
    ``length`` in code points. Null text is empty, a null role an empty name, and a line feed in a role becomes a space.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    head = F.concat(F.lit(START), escape(role), F.lit("\n"))
    parts = messages.select(
        "conv_id", "slot", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("loss"))
    size = (F.length("head") + F.length("body") + len(END)).cast("long")
    before = Window.partitionBy("conv_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    turns = F.sort_array(F.collect_list(F.struct(
        "slot", "start", F.length("body").alias("length"), "loss", F.concat("head", "body", F.lit(END)).alias("text"))))
    return placed.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: F.struct(
            t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def parse(formatted: DataFrame) -> DataFrame:
    """Add ``messages`` (role, text) and ``loss_text``, read back from ``formatted`` and ``loss_spans``."""
    pieces = F.slice(F.split("formatted", END.replace("|", r"\|")), F.lit(1), F.greatest(
        F.size(F.split("formatted", END.replace("|", r"\|"))) - 1, F.lit(0)))
    body = lambda p: F.substr(p, F.lit(len(START) + 1))
    messages = F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(body(p), "\n", 1)).alias("role"),
        unescape(F.substr(body(p), F.instr(body(p), "\n") + 1)).alias("text")))
    loss = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"])))
    return formatted.withColumn("messages", messages).withColumn("loss_text", F.array_join(loss, ""))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Render finished conversations, given as rows (conv_id, turn, role, text).

    Every row is one message. Rows are ordered by turn, null turns first, and equal
    turns by role and text; repeated rows are repeated messages. Other columns play no part.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = rows.select(
        "conv_id", F.row_number().over(order).alias("slot"), F.lit("message").alias("kind"), "role", "text")
    return render(final_messages(events.withColumn("seq", F.col("slot"))))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and return counts and digests of the messages and loss text read back from the output."""
    told = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    return parse(format_conversations(rows)).select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
