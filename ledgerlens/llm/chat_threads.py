"""Chat conversations from quoted replies.

A reply repeats what it answers behind ``>`` marks, one more for each level.
Its once-quoted passages are hashed in a normal form and joined to the messages
that wrote them, together with all deeper levels that both sides hold. The longest
match decides, and of equally long ones the one fewest messages share.
Following the links back gives each message its conversation and its turn, and
the quotes are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.workspace import cut_lineage

#: Line that announces a quote, as mail programs write it.
ANNOUNCEMENT = r"(?i)^\s*(on|am|le|el)\b.*\b(wrote|schrieb|écrit|escribió)\s*:\s*$"


def quoted_lines(text: Column) -> Column:
    """``(level, line)`` for every line: how many marks precede it, and the rest."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n", -1),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, r"^(?: ?>)*", 0), " ", "")).alias("level"),
            F.regexp_replace(line, r"^(?: ?>)+ ?", "").alias("line"),
        ),
    )


def _at_level(lines: Column, keep) -> Column:
    kept = F.filter(lines, lambda x: keep(x["level"]) & ~x["line"].rlike(ANNOUNCEMENT))
    return F.array_join(F.transform(kept, lambda x: x["line"]), "\n")


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _levels(lines: Column, first: int) -> Column:
    """Text of each level from ``first`` to the deepest, in normal form."""
    deepest = F.greatest(F.array_max(F.transform(lines, lambda x: x["level"])), F.lit(first))
    return F.transform(F.sequence(F.lit(first), deepest), lambda n: _normal(_at_level(lines, lambda level: level == n)))


def _passages(levels: Column, own: Column) -> Column:
    """Hashes by which a message is known, the most telling with the lowest rank.

    They are those of its text with each number of levels behind it, and of each
    of its lines. One more tells that nothing is quoted behind the last level.
    """
    lines = F.filter(F.transform(F.split(own, "\n", -1), _normal), lambda x: x != "")
    known = F.concat(
        F.array(F.struct((-2 * F.size(levels) - 1).alias("rank"), F.xxhash64(F.lit(0), levels).alias("passage"))),
        F.transform(
            F.sequence(F.lit(1), F.size(levels)),
            lambda n: F.struct((-2 * n).alias("rank"), F.xxhash64(F.lit(1), F.slice(levels, F.lit(1), n)).alias("passage")),
        ),
        F.transform(lines, lambda x: F.struct(F.lit(0).alias("rank"), F.xxhash64(F.lit(2), x).alias("passage"))),
    )
    return F.when(levels[0] != "", F.array_distinct(known)).otherwise(F.array().cast("array<struct<rank:int,passage:bigint>>"))


def link_quotations(messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent", text_col: str = "text") -> DataFrame:
    """Order messages into conversations by the passages they quote.

    Returns all input columns with quotes and their announcements removed from
    ``text_col``, and ``parent_id`` (the message answered, null if none was
    found), ``conversation_id`` (the first message) and ``turn`` (0 for the first
    message, one more than its parent for a reply), which replace columns of
    these names. Sorting by conversation, turn and id gives the reply order.

    A parent was sent before its reply, or has a smaller id if the times are
    equal. Of messages with the same wording the one that quotes the same as the
    reply does behind it, over the most levels, is taken as the one quoted, and
    the first sent if all levels are equal. Null times come first. A null or empty text starts a conversation
    of its own, as does a message whose quotes match nothing. Ids must differ;
    repeated rows with one id are one message and all come back.
    """
    packed = messages.select(
        F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("id"),
        F.struct(F.col(sent_col).alias("sent"), F.col(id_col).cast("long").alias("id")).alias("place"),
        quoted_lines(F.col(text_col).cast("string")).alias("lines"),
    )
    own = _at_level(F.col("lines"), lambda n: n == 0)

    def known_by(first: int) -> DataFrame:
        """Passages of each message (``first`` 0) or of the one it answers (1)."""
        texts = packed.select("id", "place", _levels(F.col("lines"), first).alias("levels"), _at_level(F.col("lines"), lambda n: n == first).alias("own"))
        return texts.select("id", "place", F.explode(_passages(F.col("levels"), F.col("own"))).alias("key")).select("id", "place", "key.*")

    written = (
        known_by(0)
        .groupBy("rank", "passage").agg(F.count("*").alias("holders"), F.min("place").alias("first"))
    )
    answers = (
        known_by(1)
        .join(cut_lineage(written), ["rank", "passage"])
        .where("first < place")
        .groupBy("id").agg(F.min(F.struct("rank", "holders", "first")).alias("best"))
        .select("id", F.col("best.first.id").alias("parent_id"))
    )
    # each round doubles the distance that a message looks back; those at their first message are done
    links = cut_lineage(
        packed.select("id").where("id is not null").distinct().join(answers, "id", "left")
        .select("id", "parent_id", F.coalesce("parent_id", "id").alias("root"), F.col("parent_id").isNotNull().cast("long").alias("turn"))
    )
    done, searching = links.where("turn = 0"), links.where("turn > 0").select("id", "parent_id", "root", "turn")
    while not searching.isEmpty():
        above = done.where("turn > 0").unionAll(searching).select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("turn").alias("more"))
        looked = cut_lineage(searching.join(above, "root", "left"))
        done = done.unionAll(looked.where("next is null").select("id", "parent_id", "root", "turn"))
        searching = looked.where("next is not null").select(
            "id", "parent_id", F.col("next").alias("root"), (F.col("turn") + F.col("more")).alias("turn")
        )
    found = F.struct("parent_id", F.coalesce("root", "id").alias("conversation_id"), F.coalesce("turn", F.lit(0)).alias("turn"))
    return (
        packed.select("doc", "id", F.trim(own).alias("own")).join(done, "id", "left")
        .select("doc.*", F.struct("own", found.alias("found")).alias("__chat"))
        .withColumns(
            {text_col: F.btrim("__chat.own", F.lit(" \n")), **{c: F.col(f"__chat.found.{c}") for c in ("parent_id", "conversation_id", "turn")}}
        )
        .drop("__chat")
    )
