"""Read formatted conversations back and digest what they hold."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from widen.llm.chat import turns_of, unescape

DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")


class _Digest:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, n_repeated: int, loss: list[dict]) -> None:
        for role, said in turns_of(text)[n_repeated:]:
            self.n_turns += 1
            self.turns.update(f"{role}\n{said}\n".encode())
        for span in loss:
            learnt = unescape(text[span["start"]:span["end"]])
            self.loss_chars += len(learnt)
            self.loss.update(learnt.encode())
        self.formatted_chars += len(text)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.formatted_chars)


def digest_conversations(windows: DataFrame) -> DataFrame:
    """One row for each conversation in ``windows``, as :func:`widen.llm.chat.format_conversations` returns them.

    Turns and loss text are parsed from the formatted text, repeated history left out: their number
    and length, and SHA-256 of ``role, line end, text, line end`` per turn and of all text under the
    loss mask. ``formatted_chars`` is the length of all windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Digest | None = None
        for batch in batches:
            done = []
            for row in batch.select(["conv_id", "text", "n_repeated", "loss"]).to_pylist():
                if current is None or row["conv_id"] != current.conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Digest(row["conv_id"])
                current.add(row["text"], row["n_repeated"], row["loss"])
            yield _batch(done)
        if current is not None:
            yield _batch([current.row()])

    return windows.mapInArrow(run, DIGEST_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      [c.split()[0] for c in DIGEST_SCHEMA.split(", ")])
