"""Format conversations for training, in windows that fit a token budget.

Every turn is written as ``<|start|>role<|text|>text<|end|>``. Control strings inside roles and texts, of this
template and of other common ones, get a backslash after their first character; one that has
backslashes there already gets one more, so removing one restores any text.

A conversation becomes one or more windows of whole turns. A window opens with the system turn,
repeats the last turns of the window before as far as ``history`` tokens allow, and goes on with new turns
until the budget is used. Sums of turn tokens tell where it ends. Only assistant texts that are new
in a window count for the loss; repeated ones are masked.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: Strings that tokenizers or chat templates treat as control marks.
CONTROLS = [START, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>",
            "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_PLAIN = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)

WINDOW_SCHEMA = ("conv_id long, window int, text string, n_tokens long, n_repeated int, n_turns int, "
                 "loss array<struct<start:long,end:long>>")


def escape(text: str) -> str:
    """``text`` without any control string, in a form that :func:`unescape` takes back."""
    return _PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def turns_of(window: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted window."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(window)]


def count_tokens(text: str) -> int:
    """A tokenizer-free estimate: a token for every four bytes begun, and two for the marks around a turn."""
    return -(-len(text.encode()) // 4) + 2


class _Conversation:
    """Collects the turns of one conversation and gives out windows as they fill up."""

    def __init__(self, conv_id: int | None, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: tuple[str, str, int] | None = None
        self.turns: list[tuple[str, str, int]] = []
        self.repeated, self.used, self.windows, self.seen = 0, 0, 0, 0

    def add(self, turn: tuple[str, str, int]) -> Iterator[dict]:
        if len(self.turns) > self.repeated and self.used + turn[2] > self.budget:
            yield self.close()
            self._reopen(turn[2])
        self.turns.append(turn)
        self.used += turn[2]
        if not self.seen and turn[0] == "system":
            self.system = turn
        self.seen += 1

    def _reopen(self, coming: int) -> None:
        """Start the next window with the system turn and the last turns that fit beside a turn of ``coming`` tokens."""
        head = [self.system] if self.system else []
        used = sum(t[2] for t in head)
        room = min(self.history, self.budget - used - coming)
        kept: list[tuple[str, str, int]] = []
        for turn in reversed(self.turns):
            room -= turn[2]
            if room < 0 or turn is self.system:
                break
            kept.insert(0, turn)
        self.turns = head + kept
        self.repeated, self.used = len(self.turns), used + sum(t[2] for t in kept)

    def close(self) -> dict:
        parts, loss, at = [], [], 0
        for number, (role, text, _) in enumerate(self.turns):
            head, body = f"{START}{escape(role)}{TEXT}", escape(text)
            if role == "assistant" and number >= self.repeated:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts.append(f"{head}{body}{END}")
            at += len(parts[-1])
        self.windows += 1
        return {"conv_id": self.conv_id, "window": self.windows - 1, "text": "".join(parts), "n_tokens": self.used,
                "n_repeated": self.repeated, "n_turns": len(self.turns), "loss": loss}


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256,
                         tokens: Callable[[str], int] = count_tokens) -> DataFrame:
    """Windows of formatted text for all conversations in ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``window`` (0, 1, ...), ``text``, ``n_tokens``, ``n_repeated`` (turns at the start that
    an earlier window had already), ``n_turns`` and ``loss`` (character ranges of the text to learn
    from, end excluded). The windows of a conversation follow each other within one task.

    Turns are ordered by ``turn``, ties by role and text; a NULL turn comes first. NULL roles and texts count as
    empty. Rows with a NULL ``conv_id`` are one conversation. Repeated rows are repeated turns. A turn
    above the budget has a window of its own, uncut. An empty table gives no windows.

    Turns are sorted by Spark and read as a stream, so a task holds one window at a time, however
    long a conversation is."""
    ordered = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Conversation | None = None
        for batch in batches:
            rows: list[dict] = []
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        rows.append(current.close())
                    current = _Conversation(conv_id, budget, history)
                rows.extend(current.add((role, text, tokens(text))))
            yield pa.RecordBatch.from_pylist(rows, _ARROW)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.close()], _ARROW)

    return ordered.mapInArrow(run, WINDOW_SCHEMA)


_ARROW = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("n_tokens", pa.int64()),
                    ("n_repeated", pa.int32()), ("n_turns", pa.int32()),
                    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
