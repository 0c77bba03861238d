"""Chat transcripts from conversation logs: events are folded into final messages, then rendered by a template.

A log holds one event a row. Kinds: ``message`` (a whole message), ``delta`` (text that a streamed
message of the same role goes on with, or starts), ``end`` (the streamed message is complete),
``edit`` (new text for the latest message of the role) and ``regenerate`` (the latest message of the
role is dropped, and what follows takes its place).

Template: ``<turn role>text</turn>`` and a line end for each message. Inside roles and texts a
backslash comes before each ``\\``, ``<`` and ``>``, so no text can open or close a turn, and
reading back gives the exact texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.runtime import whole_text, with_workers

_TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.)*)</turn>\n", re.DOTALL)
_CONTROL, _ESCAPED = re.compile(r"([\\<>])"), re.compile(r"\\(.)", re.DOTALL)


@dataclass
class Message:
    role: str
    parts: list[str]
    streaming: bool = False


def fold_events(events: Iterable[tuple[str, str, str]]) -> list[tuple[str, str]]:
    """Final (role, text) messages of events (kind, role, text) in order.

    An edit or regeneration without an earlier message of its role starts one or does nothing.
    """
    messages: list[Message] = []
    latest = lambda role: next((k for k in reversed(range(len(messages))) if messages[k].role == role), None)
    for kind, role, text in events:
        if kind == "delta":
            if messages and messages[-1].streaming and messages[-1].role == role:
                messages[-1].parts.append(text)
            else:
                messages.append(Message(role, [text], streaming=True))
        elif kind == "end":
            if messages:
                messages[-1].streaming = False
        elif kind == "edit" and (at := latest(role)) is not None:
            messages[at] = Message(role, [text])
        elif kind == "regenerate":
            if (at := latest(role)) is not None:
                del messages[at]
        elif kind in ("message", "edit"):
            messages.append(Message(role, [text]))
        else:
            raise ValueError(f"unknown kind of event: {kind!r}")
    return [(m.role, "".join(m.parts)) for m in messages]


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(messages: Iterable[tuple[str, str]], trained_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The transcript and the loss mask: spans (start, end) of the texts of the role that a model learns to write."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"<turn {escape(role)}>", escape(text)
        if role == trained_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</turn>\n"]
        at += len(head) + len(body) + 8
    return "".join(parts), spans


def read_back(transcript: str) -> list[tuple[str, str]]:
    """The (role, text) messages of a transcript."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(transcript)]


def format_conversations(
    events: DataFrame, conversation: str = "conv_id", sequence: str = "seq", trained_role: str = "assistant"
) -> DataFrame:
    """One row per conversation: its id, transcript and loss_spans (array of start, end; end exclusive).

    ``events`` also has kind, role and text. Null roles and texts count as empty, a null kind as
    ``message``; null sequence numbers come first, and events with equal ones are ordered by role,
    kind and text. Events of a null conversation form one of their own. A transcript is one value, so one
    conversation must fit in a task; its events are collected only once, already without other columns.
    """

    @F.pandas_udf("transcript string, loss_spans array<struct<start:long,end:long>>")
    def rendered(logs: pd.Series) -> pd.DataFrame:
        rows = [render(fold_events((e["kind"], e["role"], e["text"]) for e in log), trained_role) for log in logs]
        spans = [[{"start": a, "end": b} for a, b in s] for _, s in rows]
        return pd.DataFrame({"transcript": [t for t, _ in rows], "loss_spans": spans})

    event = F.struct(
        F.col(sequence).alias("seq"),
        whole_text("role").alias("role"),
        F.coalesce("kind", F.lit("message")).alias("kind"),
        whole_text("text").alias("text"),
    )
    logs = with_workers(events).groupBy(conversation).agg(F.sort_array(F.collect_list(event)).alias("log"))
    return logs.select(conversation, rendered("log").alias("out")).select(conversation, "out.*")
