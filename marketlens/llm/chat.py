"""Chat conversations as training text, with the parts that count for the loss marked.

A template declares how a turn is written, which role may follow which, and whose texts are learned. A
finite-state machine with the last role as its state checks the order of turns. Control strings inside
texts are escaped and can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEGMENTS = "array<struct<text: string, loss: boolean>>"


@dataclass(frozen=True)
class Template:
    """``turn`` holds the parts of a turn: ``{role}`` and ``{text}`` stand for its own. ``next_roles`` maps each role,
    and "" for the start, to those that may follow. A template's control strings all begin with ``<|``."""

    turn: tuple[str, ...] = ("<|im_start|>", "{role}", "\n", "{text}", "<|im_end|>\n")
    learned: frozenset[str] = frozenset({"assistant"})
    next_roles: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user", "tool"}),
            "tool": frozenset({"assistant"}),
        }
    )

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The parts of one turn, and whether each counts for the loss: only a learned role's text does."""
        own = {"{role}": escaped(role).replace("\n", "\\n"), "{text}": escaped(text)}
        return [(own.get(part, part), part == "{text}" and role in self.learned) for part in self.turn]

    def read(self, turn: str) -> tuple[str, str]:
        """Role and text of one written turn."""
        own = {"{role}": "(?P<role>.*?)", "{text}": "(?P<text>.*)"}
        found = re.fullmatch("".join(own.get(part, re.escape(part)) for part in self.turn), turn, re.DOTALL)
        if not found:
            raise ValueError("not a turn of this template")
        return unescaped(found["role"]), unescaped(found["text"])


def escaped(text: str) -> str:
    """``text`` without ``<|``; :func:`unescaped` restores it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def _formatted(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    now, state, place = None, "", 0
    kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
    for batch in batches:
        places, valid, segments = [], [], []
        for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if conv != now or not place:
                now, state, place = conv, "", 0
            role = role or ""
            valid.append(role in template.next_roles.get(state, ()))
            places.append(place)
            segments.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text or "")])
            state, place = role, place + 1
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(places, pa.int64()), pa.array(valid, pa.bool_()), pa.array(segments, kind)],
            ["conv_id", "place", "in_order", "segments"],
        )


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Write every turn in the template's form.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Returns one row per turn: conv_id, place
    (from 0), in_order (whether its role may follow the one before) and segments (text, loss). Turns out of order are
    marked and written all the same. The rows of a conversation lie together, in order of turn, role and text. NULL roles
    and texts are empty. Turns stream through their task, so a conversation may be longer than its memory.
    """
    dealt = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").repartition("conv_id")
    return dealt.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        lambda batches: _formatted(batches, template),
        f"conv_id long, place long, in_order boolean, segments {_SEGMENTS}",
    )


def _digests(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_out_of_order"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def rows(done: list) -> pa.RecordBatch:
        columns = zip(*((c, n, t.hexdigest(), k, s.hexdigest(), f, o) for c, n, t, k, s, f, o in done), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    now = None
    for batch in batches:
        done = []
        columns = (batch[c].to_pylist() for c in ("conv_id", "place", "in_order", "segments"))
        for conv, place, in_order, segments in zip(*columns, strict=True):
            if place == 0:
                if now:
                    done.append(now)
                now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
            written = "".join(s["text"] for s in segments)
            role, text = template.read(written)
            learned = unescaped("".join(s["text"] for s in segments if s["loss"]))
            now[1] += 1
            now[2].update(f"{role}\n{text}\n".encode())
            now[3] += len(learned)
            now[4].update(learned.encode())
            now[5] += len(written)
            now[6] += not in_order
        if done:
            yield rows(done)
    if now:
        yield rows([now])


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back and sum each one up, to compare it with its source.

    ``formatted`` is what :func:`format_conversations` returns, in its order. Returns per conversation: conv_id, n_turns,
    turns_sha256 (of role, line feed, text, line feed per turn), loss_chars and loss_sha256 (of all text that counts for
    the loss, unescaped), formatted_chars and n_out_of_order (turns whose role may not follow the one before).
    """
    return formatted.select("conv_id", "place", "in_order", "segments").mapInArrow(
        lambda batches: _digests(batches, template),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_out_of_order long",
    )
