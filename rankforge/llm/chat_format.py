"""Format conversations of typed content parts as training text.

A turn is a list of parts: text, image, audio or document. Each part becomes
either its escaped text or a placeholder in the same place, and everything that
is not text is listed as an attachment with the number of tokens it expands to.
Control strings inside texts are escaped, so nobody can forge a turn, and
reading the text back gives every turn exactly as it was.

Everything is a built-in Spark function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
BREAK = r"<\|im_(?:start|sep|end)\|>"

PART = (
    "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
)
IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 512


def escape(text: Column) -> Column:
    """text without any ``<|``: one ``!`` more after each ``<`` that stands
    before a (possibly already escaped) ``|``."""
    return F.regexp_replace(text, r"<(!*)\|", "<$1!|")


def unescape(text: Column) -> Column:
    """The inverse of escape()."""
    return F.regexp_replace(text, r"<(!*)!\|", "<$1|")


def text_part(text: Column) -> Column:
    """A plain text as the only part of a turn."""
    rest = [F.lit(None).cast(t) for t in ("string", "int", "int", "double", "int")]
    names = ["kind", "text", "uri", "width", "height", "seconds", "pages"]
    values = [F.lit("text"), text, *rest]
    return F.array(F.struct(*(v.alias(n) for v, n in zip(values, names))).cast(PART))


def part_tokens(part: Column) -> Column:
    """Tokens that an attachment expands to; unknown sizes count as one unit."""
    patches = lambda side: F.ceil(F.coalesce(part[side], F.lit(1)) / F.lit(IMAGE_PATCH))
    return (
        F.when(part["kind"] == "image", patches("width") * patches("height"))
        .when(
            part["kind"] == "audio",
            F.ceil(F.coalesce(part["seconds"], F.lit(1.0)) * AUDIO_TOKENS_PER_SECOND),
        )
        .otherwise(F.coalesce(part["pages"], F.lit(1)) * DOCUMENT_TOKENS_PER_PAGE)
        .cast("long")
    )


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def visit_part(part: Column) -> Column:
    """What stands in the formatted text for one part."""
    return F.when(_is_text(part), escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), F.url_encode(part["kind"]), F.lit("|>"))
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    formatted: ``<|im_start|>role<|im_sep|>content<|im_end|>`` for each turn.
    loss: for each piece between control strings, whether a model learns from
    it: the contents of assistant turns.
    attachments: turn, kind, uri and tokens of every part that is not text, in
    the order of their placeholders.

    NULL roles, parts and texts count as empty. Turns with an equal number stay
    apart, ordered by role and content.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    flat = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.coalesce(F.col("role"), F.lit("")).alias("role"),
            F.array_join(F.transform(parts, visit_part), "").alias("content"),
            F.transform(
                F.filter(parts, lambda p: ~_is_text(p)),
                lambda p: F.struct(
                    F.col("turn").alias("turn"), p["kind"].alias("kind"), p["uri"].alias("uri"),
                    part_tokens(p).alias("tokens"),
                ),
            ).alias("attachments"),
        ).alias("turn"),
    )
    chats = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    written = F.transform(
        "turns",
        lambda t: F.concat(
            F.lit(START), F.url_encode(t["role"]), F.lit(SEP), t["content"], F.lit(END)
        ),
    )
    nothing = F.lit(False)
    loss = F.flatten(
        F.transform("turns", lambda t: F.array(nothing, nothing, t["role"] == "assistant"))
    )
    return chats.select(
        "conv_id",
        F.array_join(written, "").alias("formatted"),
        F.concat(loss, F.array(nothing)).alias("loss"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns as (role, text), and learned,
    the texts under the loss mask. Placeholders stay in the texts."""
    cut = chats.withColumn("pieces", F.split("formatted", BREAK))
    every_third = lambda first: F.filter("pieces", lambda p, i: i % 3 == first)
    turns = F.transform(
        F.arrays_zip(every_third(1).alias("role"), every_third(2).alias("text")),
        lambda t: F.struct(
            F.url_decode(t["role"]).alias("role"), unescape(t["text"]).alias("text")
        ),
    )
    masked = F.filter(
        F.arrays_zip(F.col("pieces").alias("text"), F.col("loss").alias("loss")),
        lambda p: p["loss"],
    )
    return cut.select(
        "conv_id", "formatted", "attachments", turns.alias("turns"),
        F.transform(masked, lambda p: unescape(p["text"])).alias("learned"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format turns of plain text, read the result back and digest what it says."""
    chats = format_chats(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = read_chats(chats)
    told = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
