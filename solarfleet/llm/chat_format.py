"""Conversation records of any known layout, as canonical turns and as training text.

A record is a VARIANT value. The names and nesting of its fields, without their types,
are hashed to a fingerprint, and the fingerprint selects the declared mapping that reads
canonical ``turns`` (role, text) from it. ``formatted_chats`` writes the turns into one
text with a mark around each turn, and says which characters count for the loss.

Odd cases: a null role or text counts as empty. A record whose fields match no layout
keeps its fingerprint and has null ``layout``, ``turns`` and ``formatted``. A record
without turns has an empty text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<turn>"
TURN_END = "</turn>\n"

_MESSAGES = "array<struct<role string, {text} string>>"
_ROLE_NAMES = "CASE x.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE x.from END"


def _pair(question: str, answer: str) -> str:
    return (f"array(struct('user' AS role, {question} AS text), "
            f"struct('assistant' AS role, variant_get(record, '$.{answer}', 'string') AS text))")


def _field(name: str) -> str:
    return f"variant_get(record, '$.{name}', 'string')"


LAYOUTS = {
    "role_text_messages": (
        "OBJECT<messages: ARRAY<OBJECT<role: *, text: *>>>",
        f"variant_get(record, '$.messages', '{_MESSAGES.format(text='text')}')"),
    "role_content_messages": (
        "OBJECT<messages: ARRAY<OBJECT<content: *, role: *>>>",
        f"transform(variant_get(record, '$.messages', '{_MESSAGES.format(text='content')}'), "
        "x -> struct(x.role AS role, x.content AS text))"),
    "from_value_conversations": (
        "OBJECT<conversations: ARRAY<OBJECT<from: *, value: *>>>",
        "transform(variant_get(record, '$.conversations', 'array<struct<from string, value string>>'), "
        f"x -> struct({_ROLE_NAMES} AS role, x.value AS text))"),
    "no_messages": ("OBJECT<messages: ARRAY<*>>", "CAST(array() AS array<struct<role string, text string>>)"),
    "prompt_completion": ("OBJECT<completion: *, prompt: *>", _pair(_field("prompt"), "completion")),
    "prompt_response": ("OBJECT<prompt: *, response: *>", _pair(_field("prompt"), "response")),
    "question_answer": ("OBJECT<answer: *, question: *>", _pair(_field("question"), "answer")),
    "instruction_output": ("OBJECT<instruction: *, output: *>", _pair(_field("instruction"), "output")),
    "instruction_input_output": (
        "OBJECT<input: *, instruction: *, output: *>",
        _pair(f"concat_ws('\\n\\n', {_field('instruction')}, nullif({_field('input')}, ''))", "output")),
}
"""Layout name: its field names and nesting, and the SQL that reads the turns from ``record``."""


def field_signature(record: Column) -> Column:
    """Names and nesting of a VARIANT value's fields, with ``*`` for every plain value."""
    return F.regexp_replace(F.schema_of_variant(record), r"(^|: |ARRAY<)[A-Z_]+(\(\d+,\s*\d+\))?(?=[,>]|$)", "$1*")


def with_turns(records: DataFrame) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and canonical ``turns`` to rows with a VARIANT ``record``."""
    known = {hashlib.sha256(signature.encode()).hexdigest(): (name, sql)
             for name, (signature, sql) in LAYOUTS.items()}
    names, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role string, text string>>")
    for fingerprint, (name, sql) in known.items():
        names = F.when(F.col("fingerprint") == fingerprint, F.lit(name)).otherwise(names)
        turns = F.when(F.col("fingerprint") == fingerprint, F.expr(sql)).otherwise(turns)
    empty = F.lit("")
    clean = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], empty).alias("role"),
                                                  F.coalesce(t["text"], empty).alias("text")))
    return (records.withColumn("fingerprint", F.sha2(field_signature(F.col("record")), 256))
            .withColumn("layout", names).withColumn("turns", clean))


def records_from_rows(rows: DataFrame) -> DataFrame:
    """One record per ``conv_id`` from a table with a row per turn (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, nulls first; rows with the same turn by role,
    then text, and all of them stay. A conversation is one training example, so its
    turns come together in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    messages = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (rows.select("conv_id", "turn", "role", "text").groupBy("conv_id").agg(messages.alias("messages"))
            .select("conv_id", F.to_variant_object(F.struct("messages")).alias("record")))


def _escaped(text: Column) -> Column:
    for plain, safe in (("\\", "\\b"), ("<turn>", "\\lturn>"), ("</turn>", "\\l/turn>")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def formatted_chats(records: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to rows with a VARIANT ``record``.

    Each turn is ``<turn>``, the role, a line end, the text and ``</turn>`` with a line
    end. Backslashes and turn marks inside roles and texts are escaped, so no text can
    open or close a turn, and ``read_chat`` gives back the exact turns. ``loss_spans``
    holds where each assistant text starts and ends in ``formatted``, in characters.
    """
    role = lambda t: F.replace(_escaped(t["role"]), F.lit("\n"), F.lit("\\n"))
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN_START), role(t), F.lit("\n")).alias("head"), _escaped(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("learned")))
    sizes = F.transform("pieces", lambda p: F.struct(
        F.length(p["head"]).cast("long").alias("head"), F.length(p["body"]).cast("long").alias("body"), p["learned"].alias("learned")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(None).cast("array<struct<start bigint, end bigint>>").alias("spans"))
    start = start.withField("spans", F.expr("CAST(array() AS array<struct<start bigint, end bigint>>)"))

    def add(state: Column, size: Column) -> Column:
        begin = state["at"] + size["head"]
        span = F.struct(begin.alias("start"), (begin + size["body"]).alias("end"))
        return F.struct((begin + size["body"] + len(TURN_END)).alias("at"),
                        F.when(size["learned"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return (with_turns(records).withColumn("pieces", pieces)
            .withColumn("formatted", F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), ""))
            .withColumn("loss_spans", F.aggregate(sizes, start, add, lambda state: state["spans"]))
            .drop("pieces"))


def unescaped(text: str) -> str:
    return text.replace("\\l", "<").replace("\\n", "\n").replace("\\b", "\\")


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = (part[len(TURN_START):].partition("\n") for part in formatted.split(TURN_END)[:-1])
    return [(unescaped(role), unescaped(text)) for role, _, text in turns]


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per conversation, digests of what its formatted text and loss spans hold when read back."""

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, formatted, spans in zip(frame["conv_id"], frame["formatted"], frame["loss_spans"]):
                turns = read_chat(formatted)
                learned = "".join(unescaped(formatted[s["start"]:s["end"]]) for s in spans)
                rows.append((key, len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chats.where("formatted IS NOT NULL").select("conv_id", "formatted", "loss_spans").mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
