"""Packing of tokenized documents into training sequences of a fixed length.

Every task packs its documents online with a fixed number of open windows. A
document's full windows are cut off first; the rest goes where it leaves the
least room. When it fits nowhere, the fullest window is closed and a new one
opened. Windows still open at the end of the tasks are merged afterwards.

A null text counts as empty: its document is the end token alone.
"""

from __future__ import annotations

import base64
import functools
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored

#: How this vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@functools.cache
def byte_encoding(ranks: str):
    """The byte-level BPE encoding of a rank file: base64 token, blank, rank on each line."""
    import tiktoken

    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def token_ids(encoding, text: str) -> list[int]:
    """The ids of a text, in which the end-of-text marker stands for its own token."""
    if END_OF_TEXT in text:
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)


class OpenWindows:
    """At most ``most`` partly filled windows, ordered by the room they have left."""

    def __init__(self, length: int, most: int, first: int) -> None:
        self.length, self.most, self.next = length, most, first
        self.room: list[tuple[int, int]] = []

    def fresh(self) -> int:
        self.next += 1
        return self.next - 1

    def place(self, size: int) -> tuple[int, int]:
        """The window and the offset there for a piece shorter than a window."""
        fit = bisect_left(self.room, (size, -1))
        if fit < len(self.room):
            room, window = self.room.pop(fit)
        else:
            if len(self.room) == self.most:
                self.room.pop(0)
            room, window = self.length, self.fresh()
        if room > size:
            insort(self.room, (room - size, window))
        return window, self.length - room


def _merge_open(length: int):
    """Join partly filled windows: the longest first, each into the sequence it leaves the least room in."""

    def merge(windows: pd.DataFrame) -> pd.DataFrame:
        ordered = windows.sort_values(["used", "window"], ascending=[False, True])
        room: list[tuple[int, int]] = []
        out = []
        for window, used in zip(ordered.window.tolist(), ordered.used.tolist(), strict=True):
            fit = bisect_left(room, (used, -1))
            left, into = room.pop(fit) if fit < len(room) else (length, window)
            out.append((window, into, length - left))
            insort(room, (left - used, into))
        return pd.DataFrame(out, columns=["window", "into", "shift"])

    return merge


def pack_texts(
    docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text", length: int = 2048, end_id: int = 1,
    open_windows: int = 256, merged_at_once: int = 50_000, with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``length`` tokens.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``, and
    ``ids`` unless ``with_ids`` is false. A document ends with ``end_id``. A
    sequence's pieces fill it from 0 without gaps. Repeated rows are packed each.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, window long, offset long, open boolean"
    names = ["start", "length", "ids_crc32", "doc_tokens", "window", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(ranks)
        windows = OpenWindows(length, open_windows, TaskContext.get().partitionId() << 36)
        for batch in batches:
            rows, owners, held = [], [], []
            for owner, content in enumerate(batch.text):
                ids = np.array([*token_ids(encoding, content), end_id], "<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    window, offset = (windows.fresh(), 0) if len(piece) == length else windows.place(len(piece))
                    rows.append((start, len(piece), zlib.crc32(piece), len(ids), window, offset))
                    owners.append(owner)
                    if with_ids:
                        held.append(piece.astype(np.int32))
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "doc_id", batch.doc_id.iloc[owners].to_numpy())
            out["open"] = False
            yield out.assign(ids=held) if with_ids else out
        left = pd.DataFrame([(length - room, window) for room, window in windows.room], columns=["length", "window"])
        left = left.reindex(columns=["doc_id", *names]).assign(open=True)
        yield left.assign(ids=None) if with_ids else left

    packed = stored(source.mapInPandas(pack, columns + (", ids array<int>" if with_ids else "")), "packed")
    still_open = packed.filter("open").select("window", F.col("length").alias("used"))
    groups = max(1, -(-still_open.count() // merged_at_once))
    merged = (
        still_open.groupBy(F.pmod(F.xxhash64("window"), F.lit(groups)).alias("g"))
        .applyInPandas(_merge_open(length), "window long, into long, shift long")
    )
    placed = packed.filter("not open").drop("open").join(merged, "window", "left")
    out = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return placed.select(
        *out, F.coalesce("into", "window").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"), *(["ids"] if with_ids else []),
    )
