"""Rebuild chat messages from an event log and format them as training text.

A log row is one event of a message: ``conv_id, seq, message, role, kind, text``.
Events apply in order of ``seq``: a ``delta`` adds text to its message, an ``edit``
replaces the text so far, and ``regenerate`` throws the text away and begins anew
with its own text.  The final messages of a conversation, in order, are rendered as

    [INST]role[/INST]text</s>

Control strings inside a role or text get a backslash after their first character,
and one more for each backslash already there, so reading back is exact.

A null text or role is empty.  Events with the same ``seq`` apply by kind, then text.
A conversation without rows does not appear; extra columns are ignored.  One output
row holds a whole conversation, as its reader needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])(\\*)\\(/?(?:s>|INST\]))"
_TURN = r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold each message's events into ``conv_id, message, role, text``."""
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    starts_anew = F.when(F.col("kind").isin("edit", "regenerate"), F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text")))
    live = F.filter("events", lambda e: F.col("last_start").isNull() | (e >= F.col("last_start")))
    return (events.groupBy("conv_id", "message")
            .agg(F.sort_array(F.collect_list(event)).alias("events"), F.max(starts_anew).alias("last_start"),
                 F.coalesce(F.max("role"), F.lit("")).alias("role"))
            .select("conv_id", "message", "role", F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text")))


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_mask``.

    The mask lists what a model is trained on, the texts of the role ``assistant``, as
    ``start`` (from 0) and ``length`` in characters of ``formatted``.
    """
    head, text = F.concat(F.lit("[INST]"), escape(F.col("role")), F.lit("[/INST]")), escape(F.col("text"))
    turn = F.struct("message", F.concat(head, text, F.lit("</s>")).alias("turn"), F.char_length(head).alias("start"),
                    F.char_length(text).alias("length"), (F.col("role") == "assistant").alias("trained"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))

    def extend(done: Column, t: Column) -> Column:
        span = F.array(F.struct((done["at"] + t["start"]).alias("start"), t["length"].alias("length")))
        return F.struct((done["at"] + F.char_length(t["turn"])).alias("at"), F.when(t["trained"], F.concat(done["mask"], span)).otherwise(done["mask"]).alias("mask"))

    return (final_messages(events).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
                    F.aggregate("turns", nothing, extend)["mask"].alias("loss_mask")))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted text back: adds ``turns``, an array of ``role`` and ``text``."""
    def part(group: int) -> Column:
        return F.transform(F.regexp_extract_all("formatted", F.lit(_TURN), F.lit(group)), unescape)

    return formatted.withColumn("turns", F.arrays_zip(part(1).alias("role"), part(2).alias("text")))


def summarize(conversations: DataFrame) -> DataFrame:
    """Digests of conversations that were read back, to compare with their source."""
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform("loss_mask", lambda m: unescape(F.substring(F.col("formatted"), m["start"] + 1, m["length"]))), "")
    return conversations.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"), F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
