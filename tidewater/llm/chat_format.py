r"""Format conversations as training text with a mask of what to learn.

A message holds typed parts: text, images, audio and documents.  A visitor
turns them into text: written text as it is, but for control strings, and
everything else into a placeholder, whose attachment and number of tokens are
recorded.  A message becomes ``<|role|>\n``, its parts, ``<|/turn|>\n``.

Neighbouring text parts are one text, so a control string can't arise where
they meet.  Control strings of this and other templates inside a text (``<|``, ``<s>``,
``</s>``, ``[INST]``, ``<SYS>>`` and so on) get a backslash after their first
character; those that have backslashes there already get one more, so that
taking one away gives back any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL_REST = r"(?=\||/?s>|/?SYS>>|/?INST\])"
END = "<|/turn|>\n"
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

ROLE_CODES = (("%", "%25"), ("|", "%7C"), ("/", "%2F"), ("\n", "%0A"))

IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 600


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_REST, r"$1$2")


def _role_mark(role: Column) -> Column:
    """A role in a header line; characters that would end it or make it the end mark are written as codes."""
    for plain, code in ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def _role_of(mark: Column) -> Column:
    for plain, code in reversed(ROLE_CODES):
        mark = F.replace(mark, F.lit(code), F.lit(plain))
    return mark


class PartVisitor:
    """What each kind of part becomes: its text in the output and its number of tokens there.

    Subclass it to change placeholders or token counts.  A part of unknown
    kind is an attachment without tokens; a null kind is text.
    """

    attachments = ("image", "audio", "document")

    def text(self, text: Column) -> Column:
        """What a run of neighbouring text parts, already joined, becomes."""
        return escape(text)

    def placeholder(self, part: Column) -> Column:
        known = F.when(part["kind"].isin(*self.attachments), part["kind"]).otherwise(F.lit("file"))
        return F.concat(F.lit("<|"), known, F.lit("|>"))

    def image_tokens(self, part: Column) -> Column:
        return F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)

    def audio_tokens(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND)

    def document_tokens(self, part: Column) -> Column:
        return part["pages"] * F.lit(TOKENS_PER_PAGE)

    def visit(self, parts: Column) -> Column:
        """The text of a whole message."""

        def step(seen: Column, part: Column) -> Column:
            written = F.concat(seen["done"], self.text(seen["run"]), self.placeholder(part))
            run = F.concat(seen["run"], F.coalesce(part["text"], F.lit("")))
            is_text = self.is_text(part)
            return F.struct(
                F.when(is_text, seen["done"]).otherwise(written).alias("done"), F.when(is_text, run).otherwise("").alias("run")
            )

        start = F.struct(F.lit("").alias("done"), F.lit("").alias("run"))
        return F.aggregate(parts, start, step, lambda seen: F.concat(seen["done"], self.text(seen["run"])))

    def is_text(self, part: Column) -> Column:
        return F.coalesce(part["kind"], F.lit("text")) == "text"

    def tokens(self, part: Column) -> Column:
        counts = F.when(part["kind"] == "image", self.image_tokens(part))
        counts = counts.when(part["kind"] == "audio", self.audio_tokens(part))
        return F.coalesce(counts.when(part["kind"] == "document", self.document_tokens(part)), F.lit(0)).cast("long")


def text_parts(text: Column) -> Column:
    """The parts of a message that is plain text."""
    absent = [F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *absent)).cast(f"array<{PART}>")


def format_chats(messages: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``formatted``, ``loss_spans``, ``attachments``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of
    ``PART``); other columns are ignored.  Messages are in order of ``turn``,
    null first, ties by role and text.  A null role or null parts count as empty.
    ``loss_spans`` has the start (from 0) and length in characters of what
    assistants said; ``attachments`` the kind, ref and number of tokens of each
    placeholder, in order.
    """
    visitor = visitor or PartVisitor()
    parts = F.filter(F.coalesce("parts", F.expr(f"cast(array() as array<{PART}>)")), lambda p: p.isNotNull())
    attached = F.transform(
        F.filter(parts, lambda p: ~visitor.is_text(p)),
        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), visitor.tokens(p).alias("tokens")),
    )
    rows = messages.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        visitor.visit(parts).alias("content"),
        attached.alias("attached"),
    ).withColumns({"mark": _role_mark(F.col("role"))})
    size = F.length("mark") + F.length("content") + len(END)
    before = (
        Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)))
    said = F.when(
        F.col("role") == "assistant",
        F.struct((F.col("start") + F.length("mark")).alias("start"), F.length("content").cast("long").alias("length")),
    )
    message = F.struct(
        "start", F.concat("mark", "content", F.lit(END)).alias("text"), said.alias("said"), "attached"
    )
    ordered = F.array_sort(F.collect_list(message))
    return rows.groupBy("conv_id").agg(ordered.alias("m")).select(
        "conv_id",
        F.array_join(F.col("m.text"), "").alias("formatted"),
        F.filter("m.said", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("m.attached").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of each message, read from a formatted conversation."""
    messages = F.filter(F.split(formatted, r"<\|/turn\|>\n", -1), lambda m: m != "")
    return F.transform(
        messages,
        lambda m: F.struct(
            _role_of(F.regexp_extract(m, r"^<\|([^|]*)\|>\n", 1)).alias("role"),
            unescape(F.regexp_replace(m, r"^<\|[^|]*\|>\n", "")).alias("text"),
        ),
    )


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was written."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), ""
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, to compare them with their source."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
