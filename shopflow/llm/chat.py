"""Chat formatting: one training text for each conversation, with the loss on assistant turns only.

A turn reads ``<|turn|>role<|text|>text<|end|>``. Adjacent turns of one role become one turn whose texts are
parted by ``<|next|>``. Control strings inside roles and texts get a backslash after their first character, and
such strings that already have backslashes get one more, so reading back is exact.
Everything is a Spark expression; a conversation's turns come together in one row, as its formatted text must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
#: What may follow the first character of a control string: of this template and of common tokenizers.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` without control strings; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for ``turns(conv_id, turn, role, text)``.

    ``loss_spans`` holds start and length, in code points, of each assistant text as it stands in ``formatted``.
    Null texts and roles read as empty. Turns of one number are ordered by role, then text; null numbers come
    first. Repeated rows are repeated turns, and rows without conv_id form one conversation. Other columns are ignored.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    # where a run of one role starts, and where it ends
    starts = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    )
    merged = F.transform(
        "starts",
        lambda s, k: F.struct(
            F.get("turns", s)["role"].alias("role"),
            F.transform(
                F.slice("turns", s + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - s), lambda t: escape(t["text"])
            ).alias("texts"),
        ),
    )
    # all pieces of the output in order, with what is under the loss
    pieces = F.flatten(F.transform("merged", lambda m: F.concat(
        F.array(_piece(F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT)))),
        F.flatten(F.transform(m["texts"], lambda t, i: F.array(
            _piece(F.when(i > 0, NEXT).otherwise("")), _piece(t, m["role"] == "assistant")
        ))),
        F.array(_piece(F.lit(END))),
    )))
    out = sorted_turns.withColumn("starts", starts).withColumn("merged", merged).withColumn("pieces", pieces)
    return out.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), _spans().alias("loss_spans"))


def _piece(text: Column, loss: Column | None = None) -> Column:
    return F.struct(text.alias("text"), (F.lit(False) if loss is None else loss).alias("loss"))


def _spans() -> Column:
    """Start and length of the pieces under the loss, from a running length."""
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        span = F.array(F.struct(done["at"].alias("start"), length.alias("length")))
        return F.struct(
            (done["at"] + length).alias("at"), F.when(piece["loss"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans")
        )

    return F.aggregate("pieces", first, add)["spans"]


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (role, text: as many as went in) and ``loss_texts``, read back from text and spans."""
    blocks = F.filter(F.split("formatted", r"<\|end\|>"), lambda b: b != "")
    turns = F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.substring_index(b, TEXT, -1), r"<\|next\|>"),
        lambda t: F.struct(
            unescape(F.substring(F.substring_index(b, TEXT, 1), F.lit(len(TURN) + 1), F.length(b))).alias("role"), unescape(t).alias("text")
        ),
    )))
    loss = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.withColumn("turns", turns).withColumn("loss_texts", loss)
