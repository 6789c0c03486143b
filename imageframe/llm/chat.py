r"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds, for each conversation, numbered events: whole messages, streamed
deltas, edits and regenerations.  They are folded into final messages with
aggregations over (conversation, turn), and each conversation is rendered as

    ### role
    text</turn>

The control strings ``###`` and ``</turn>`` cannot appear inside a rendered
text: their first character is replaced by ``\h`` or ``\l``, and a backslash by
``\b``, which can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    r"""Replace control strings; afterwards every backslash is followed by b, h, l or n."""
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    text = F.regexp_replace(text, "#(?=##)", r"\\h")
    return F.regexp_replace(text, "<(?=/turn>)", r"\\l")


def unescape(text: Column) -> Column:
    """The text as it was before ``escape``."""
    for code, plain in (("\\h", "#"), ("\\l", "<"), ("\\n", "\n"), ("\\b", "\\")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation.

    ``events`` has conv_id, seq (order of events), turn, role, kind and text.
    A ``message``, ``edit`` or ``regenerate`` event sets the text of its turn anew,
    and each ``delta`` after it adds to that text.  A regeneration also drops the
    later turns written before it.  Any other kind, null included, counts as
    a message.  Null texts and roles count as empty; the role is that of the
    turn's last event with a role.

    Returns conv_id, turn, role and text.  The events of one message are folded
    together; events with the same seq are taken in the order of their text.
    """
    kind = F.coalesce(F.lower("kind"), F.lit("message"))
    seq = F.coalesce("seq", F.lit(-1).cast("bigint"))
    events = events.select("conv_id", "turn", "role", seq.alias("seq"), (kind != "delta").alias("sets"), (kind == "regenerate").alias("again"),
                           F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = F.sort_array(F.collect_list(F.struct("seq", (~F.col("sets")).alias("adds"), "text")))
    turns = events.groupBy("conv_id", "turn").agg(
        parts.alias("parts"), F.max(F.when(F.col("sets"), F.struct("seq", "text"))).alias("set"), F.max("seq").alias("last"),
        F.max(F.when(F.col("again"), F.col("seq"))).alias("again"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"))
    added = F.filter("parts", lambda p: p["adds"] & (F.col("set").isNull() | (p["seq"] >= F.col("set.seq"))))
    text = F.concat(F.coalesce("set.text", F.lit("")), F.array_join(F.transform(added, lambda p: p["text"]), ""))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    return (turns.withColumn("redone", F.max("again").over(before)).where("redone IS NULL OR last > redone")
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text")))


def render_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation.

    ``messages`` has conv_id, turn, role and text.  Returns conv_id and
    ``pieces``: the rendered text in consecutive pieces, each with ``in_loss``,
    which is true for the texts of ``trained_role`` and false for markers and
    other roles.  ``formatted`` joins the pieces.  A training text is one value,
    so all messages of a conversation meet in one row.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n"))
    text = escape(F.coalesce("text", F.lit("")))
    turns = messages.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), (F.coalesce("role", F.lit("")) == trained_role).alias("trained")).alias("m"))

    def piece(text, in_loss):
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    no = F.lit(False)
    pieces = F.flatten(F.transform(F.sort_array(F.collect_list("m")), lambda m: F.array(
        piece(F.concat(F.lit("### "), m["role"], F.lit("\n")), no), piece(m["text"], m["trained"]), piece(F.lit(TURN_END), no))))
    return turns.groupBy("conv_id").agg(pieces.alias("pieces"))


def formatted(pieces: Column) -> Column:
    """The rendered text of a conversation."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def loss_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["in_loss"]), lambda p: unescape(p["text"])), "")


def parse_turns(text: Column) -> Column:
    """Roles and texts read back from a rendered conversation."""
    turns = F.split(text, TURN_END)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(5)), "\n", 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, "\n") + 1)).alias("text")))
