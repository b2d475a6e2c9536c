"""Chat turns with typed content parts, flattened into training text.

Every part of a turn is visited by its type: text is escaped, and an image, a sound or
a document becomes a numbered placeholder that stands for as many tokens as the model
spends on it.  Turns are rendered where they lie, one row each, so a conversation may
be longer than any task could hold; joined in order they are its formatted text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The template of a turn: <|im_start|>role, line feed, content, <|im_end|>, line feed.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# A part of a turn.  ``amount`` is an image's area in pixels, a sound's length in
# seconds, or a document's number of pages.
PART_TYPE = "struct<type:string,text:string,uri:string,amount:double>"
UNITS_PER_TOKEN = {"image": 28.0 * 28.0, "audio": 0.04, "document": 1 / 1500}


def escaped(text: Column) -> Column:
    r"""Text in which no control string can begin: ``<|`` becomes ``<\|``, ``<\|`` becomes
    ``<\\|`` and so on, so that ``unescaped`` restores every text exactly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def text_part(text: Column) -> Column:
    """A turn that consists of one text, as an array of parts."""
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"),
                            F.lit(None).cast("string").alias("uri"), F.lit(None).cast("double").alias("amount")))


def formatted_turns(turns: DataFrame, parts: Column, conversation: str = "conv_id", turn: str = "turn",
                    role: str = "role") -> DataFrame:
    """``conv_id, turn, formatted, loss_start, loss_end, attachments`` for every turn.

    ``parts`` is an array of PART_TYPE.  Each attachment is replaced by
    ``<|type:number|>``, numbered within the turn, and listed in ``attachments`` with its
    number, type, uri and tokens.  ``[loss_start, loss_end)`` are the code points of
    ``formatted`` that training learns from: the content of assistant turns.

    Neighbouring texts are one text, so no control string can arise between them.  Null
    parts, texts and roles are empty; a part of an unknown type is an attachment of no
    tokens, named ``unknown`` in its placeholder.  Roles are escaped like texts, and their line feeds become spaces, as
    the first line feed ends the role.  Repeated rows are repeated turns.
    """
    rows = turns.select(turns[conversation].cast("long").alias("conv_id"), turns[turn].cast("long").alias("turn"),
                        F.coalesce(turns[role].cast("string"), F.lit("")).alias("role"),
                        F.filter(F.coalesce(parts.cast(f"array<{PART_TYPE}>"), F.array().cast(f"array<{PART_TYPE}>")),
                                 lambda part: part.isNotNull()).alias("parts"))

    def visited(found: Column, item: Column) -> Column:
        part, number = item["part"], item["number"]
        kind = F.when(part["type"].isin(*UNITS_PER_TOKEN), part["type"]).otherwise("unknown")
        name = F.concat(F.lit("<|"), kind, F.lit(":"), number.cast("string"), F.lit("|>"))
        is_text = part["type"].eqNullSafe(F.lit("text"))
        # Text stays open, and unescaped, until an attachment or the turn ends.
        return F.struct(F.when(is_text, found["done"]).otherwise(F.concat(found["done"], escaped(found["open"]), name)).alias("done"),
                        F.when(is_text, F.concat(found["open"], F.coalesce(part["text"], F.lit("")))).otherwise("").alias("open"))

    def attachment(part: Column, number: Column) -> Column:
        units = F.lit(None).cast("double")
        for kind, size in UNITS_PER_TOKEN.items():
            units = F.when(part["type"] == kind, F.lit(size)).otherwise(units)
        tokens = F.coalesce(F.ceil(part["amount"] / units), F.lit(0)).cast("long")
        return F.struct(number.alias("number"), part["type"].alias("type"), part["uri"].alias("uri"), tokens.alias("tokens"))

    numbered = F.transform("parts", lambda part, number: F.struct(part.alias("part"), number.alias("number")))
    content = F.aggregate(numbered, F.struct(F.lit("").alias("done"), F.lit("").alias("open")), visited,
                          lambda found: F.concat(found["done"], escaped(found["open"])))
    head = F.concat(F.lit(TURN_START), escaped(F.translate("role", "\n", " ")), F.lit("\n"))
    rows = rows.withColumn("head", head).withColumn("content", content)
    start = F.char_length("head")
    end = F.when(F.col("role") == "assistant", start + F.char_length("content")).otherwise(start)
    listed = F.filter(F.transform("parts", attachment), lambda found: ~found["type"].eqNullSafe(F.lit("text")))
    return rows.select("conv_id", "turn", F.concat("head", "content", F.lit(TURN_END)).alias("formatted"),
                       start.cast("long").alias("loss_start"), end.cast("long").alias("loss_end"), listed.alias("attachments"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and return one row of digests per conversation.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: the
    first digest covers role, line feed, text and line feed of each turn, the second
    all unescaped text that is learned from.  A digest has to see a conversation in
    order, so its turns are sorted into one task and streamed through; only the state
    of the digests is held.
    """
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, _, text = formatted[len(TURN_START):-len(TURN_END)].partition("\n")
    return unescaped(role), unescaped(text)


class _Digest:
    def __init__(self, conversation: int | None):
        self.conversation = conversation
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, start: int, end: int) -> None:
        for piece in read_turn(formatted):
            self.turns.update(piece.encode() + b"\n")
        learned = unescaped(formatted[start:end])
        self.loss.update(learned.encode())
        self.n_turns += 1
        self.loss_chars += len(learned)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return (self.conversation, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.formatted_chars)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    open_digest = None
    for batch in batches:
        done = []
        for conversation, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if open_digest is None or open_digest.conversation != conversation:
                if open_digest:
                    done.append(open_digest.row())
                open_digest = _Digest(conversation)
            open_digest.add(*turn)
        if done:
            yield batch_of(done)
    if open_digest:
        yield batch_of([open_digest.row()])
