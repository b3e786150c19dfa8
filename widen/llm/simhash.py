"""Near-duplicate texts by SimHash and an index over the bytes of the fingerprints.

A fingerprint has eight bytes. Two fingerprints that differ in at most ``max_bits`` bits
differ in at most that many bytes, so they share at least ``8 - max_bits`` bytes in place.
The index lists fingerprints under every choice of that many positional bytes: whoever
meets in an entry has reached the guaranteed number of matches, all others never meet.
What remains of an entry is ``8 * max_bits`` bits, which bounds its length, and these bits
are compared to verify the link. Equal fingerprints are one row before the index is
built, and an entry reports one link per member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from widen.llm.components import components
from widen.llm.staging import split_join, stored

SEED = 42


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; zero if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    if len(words) < shingle:
        grams = iter([b" ".join(words)])
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` of every row; a NULL text counts as one without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t or b"", shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _near_masks(max_bits: int) -> np.ndarray:
    """All non-zero differences of at most ``max_bits`` bits within the bytes left open."""
    bits = [1 << b for b in range(8 * max_bits)]
    return np.array([sum(c) for n in range(1, max_bits + 1) for c in combinations(bits, n)], np.int64)


def _entry_links(masks: np.ndarray, max_bits: int):
    """Link the members of each index entry to the smallest rest they can reach in it."""
    width = 8 * max_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rests = batch.column("rests")
            sizes = np.diff(rests.offsets.to_numpy())
            entry = np.repeat(np.arange(len(sizes)), sizes)
            packed = np.sort((entry << width) | rests.flatten().to_numpy())
            found = []
            for mask in masks:
                other = packed ^ mask
                at = np.minimum(np.searchsorted(packed, other), len(packed) - 1)
                here = np.flatnonzero((packed[at] == other) & (other < packed))
                found.append(np.stack([here, at[here]]))
            high, low = np.concatenate(found, axis=1)
            label = np.arange(len(packed))
            while True:
                before = label.copy()
                np.minimum.at(label, high, before[low])
                np.minimum.at(label, low, before[high])
                label = label[label]
                if (label == before).all():
                    break
            member = np.flatnonzero(label != np.arange(len(packed)))
            row = pa.array(packed[member] >> width)
            rest = (1 << width) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("choice").take(row), batch.column("shared").take(row),
                 pa.array(packed[member] & rest), pa.array(packed[label[member]] & rest)],
                ["choice", "shared", "rest_a", "rest_b"])

    return run


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``prints.fingerprint`` which
    differ in at most ``max_bits`` (1 to 3) bits. Chains of true links replace the full list of pairs."""
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    fp = F.col("fingerprint")
    entries, restored = [], []
    for choice, open_bytes in enumerate(combinations(range(8), max_bits)):
        cleared = ~sum(255 << (8 * b) for b in open_bytes)
        cleared = cleared if cleared >= -(1 << 63) else cleared + (1 << 64)
        rest = sum((F.shiftrightunsigned(fp, 8 * b).bitwiseAND(F.lit(255)) * (1 << (8 * i))
                    for i, b in enumerate(open_bytes)), F.lit(0).cast("long"))
        entries.append(F.struct(F.lit(choice).alias("choice"), fp.bitwiseAND(F.lit(cleared).cast("long")).alias("shared"),
                                rest.alias("rest")))
        restored.append(open_bytes)

    def whole(rest: str) -> F.Column:
        value = F.lit(None).cast("long")
        for choice, open_bytes in enumerate(restored):
            spread = F.col("shared")
            for i, b in enumerate(open_bytes):
                spread = spread.bitwiseOR(F.shiftleft(F.shiftright(F.col(rest), 8 * i).bitwiseAND(F.lit(255)), 8 * b))
            value = F.when(F.col("choice") == choice, spread).otherwise(value)
        return value

    # Fingerprints are small, but each becomes many entries: share them out before they do.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = (prints.select("fingerprint").distinct().repartition(tasks, "fingerprint").select(F.explode(F.array(*entries)).alias("e")).select("e.*")
             .groupBy("choice", "shared").agg(F.collect_list("rest").alias("rests")).where(F.size("rests") > 1))
    links = index.mapInArrow(_entry_links(_near_masks(max_bits), max_bits),
                             "choice int, shared long, rest_a long, rest_b long")
    return links.select(whole("rest_a").alias("a"), whole("rest_b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``id``, ``fingerprint`` (64-bit number) and ``component`` (the smallest id that
    the row can reach, its own included) for each row of ``docs``, repeated rows included.
    NULL ids take no part in the minimum; a group of them only has a NULL component. Texts
    that are NULL or have no word share fingerprint zero. An empty table gives no rows."""
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    reach = components(near_links(prints, max_bits)).select(F.col("node").alias("fingerprint"), "root")
    classes = stored(first.join(reach, "fingerprint", "left")
                     .withColumn("root", F.coalesce("root", "fingerprint")), "classes")
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component"))
    groups = split_join(classes.select("fingerprint", "root"), smallest, ["root"]).drop("root")
    return split_join(prints, groups, ["fingerprint"]).select("id", "fingerprint", "component")
