r"""Chat formatting: typed content parts into one training text per conversation.

A turn reads ``<|start|>role<|message|>body<|end|>``.  Texts and roles are escaped, so no marker can come from
them: wherever ``<``, any number of backslashes and ``|`` stand together, one more backslash goes in before the
``|``, and reading takes it out again.  Everything runs as built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
TRAINED_ROLE = "assistant"

# A content part: its kind (text, image, audio or document; others count as text), and what that kind has.
PART_TYPE = (
    "array<struct<kind:string, text:string, reference:string, width:int, height:int, seconds:double, pages:int>>"
)


ATTACHED = ("image", "audio", "document")


@dataclass(frozen=True)
class Expansion:
    """How many model tokens an attachment's placeholder stands for."""

    image_patch: int = 28  # one token for each square of so many pixels a side
    audio_per_second: float = 25.0
    document_page: int = 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _expanded(part: Column, sizes: Expansion) -> Column:
    patches = F.ceil(part["width"] / sizes.image_patch) * F.ceil(part["height"] / sizes.image_patch)
    return F.coalesce(
        F.when(part["kind"] == "image", patches)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * sizes.audio_per_second))
        .when(part["kind"] == "document", part["pages"].cast("long") * sizes.document_page),
        F.lit(1),
    ).cast("long")


def _is_attached(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(*ATTACHED), F.lit(False))


def _visit(body: Column, part: Column) -> Column:
    """The body with what a part adds to it: its escaped text, or a placeholder that names its kind."""
    text = escape(F.coalesce(part["text"], F.lit("")))
    # a marker that begins in one text and ends in the next is escaped as well
    joined = F.when(body.rlike(r"<\\*$") & text.rlike(r"^\\*\|"), F.regexp_replace(text, r"^(\\*)\|", r"$1\\|")).otherwise(text)
    return F.concat(body, F.when(_is_attached(part), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(joined))


def format_conversations(turns: DataFrame, sizes: Expansion = Expansion()) -> DataFrame:
    """One row per conv_id: its turns in order as one text, with loss spans and attachments.

    ``turns`` has conv_id, turn, role and ``content`` of ``PART_TYPE``.  Returns

    * conv_id, n_turns,
    * formatted: the text,
    * loss_spans: array of (start, length) in code points from 0, one per assistant turn: what a model is trained on,
    * attachments: array of (turn, position, reference, kind, n_tokens), in the order of their placeholders.

    NULL content, text or role counts as empty.  Turns with the same number are ordered
    by role, then content; a NULL turn comes first, and rows with a NULL conv_id form one
    conversation.  Other columns are not read.  A conversation is one value, so it must
    fit in memory; conversations are spread over the tasks by conv_id.
    """
    content = F.coalesce(F.col("content"), F.array().cast(PART_TYPE))
    body = F.aggregate(content, F.lit(""), _visit)
    attachments = F.filter(
        F.transform(content, lambda part, i: F.struct(
            i.alias("position"), part["reference"].alias("reference"), part["kind"].alias("kind"), _expanded(part, sizes).alias("n_tokens")
        )),
        _is_attached,
    )
    role = F.coalesce(F.col("role"), F.lit(""))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), body.alias("body"), attachments.alias("attached"),
        F.concat(F.lit(START), escape(role), F.lit(MESSAGE)).alias("head"),
    ).withColumn("size", F.char_length("head") + F.char_length("body") + len(END))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", "attached")
    placed = rows.withColumn("place", F.row_number().over(in_order)).withColumn(
        "start", F.sum(F.col("size").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "turn", "role", "start", "head", "body", "attached"))).alias("turns")
    )
    trained = F.filter("turns", lambda t: t["role"] == TRAINED_ROLE)
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(trained, lambda t: F.struct(
            (t["start"] + F.char_length(t["head"])).alias("start"), F.char_length(t["body"]).alias("length")
        )).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: F.transform(t["attached"], lambda a: F.struct(
            t["turn"].alias("turn"), a["position"].alias("position"), a["reference"].alias("reference"),
            a["kind"].alias("kind"), a["n_tokens"].alias("n_tokens"),
        )))).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text, unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|start\|>"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(piece, MESSAGE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(piece, MESSAGE, -1), END, 1)).alias("text"),
    ))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of what formatted conversations hold, read back from the formatted text.

    turns_sha256 covers role, line feed, text and line feed of each turn; loss_sha256 the
    texts under the loss spans, joined by nothing.
    """
    turns = F.array_join(F.transform(
        read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    ), "")
    loss = F.array_join(F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"]))
    ), "")
    return conversations.withColumn("_loss", loss).select(
        "conv_id", "n_turns",
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("_loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("_loss"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
    )


def format_texts(conversations: DataFrame, sizes: Expansion = Expansion()) -> DataFrame:
    """``format_conversations`` for turns whose content is plain text, in a column ``text``."""
    part = F.struct(
        F.lit("text").alias("kind"), F.col("text").alias("text"), F.lit(None).cast("string").alias("reference"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages"),
    )
    return format_conversations(conversations.select("conv_id", "turn", "role", F.array(part).alias("content")), sizes)
