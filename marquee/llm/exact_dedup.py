"""Exact deduplication with an index of live text digests in cuckoo filters.

The index is a table with one row per bucket of digests. A row holds a cuckoo
filter (short fingerprints, two possible places each) and the bucket's stored
content: every live digest with its number of texts and the smallest id. Each
bucket takes its share of a batch of texts: a digest that the filter doesn't
know is new and goes in at once; a hit is verified against the stored content,
as two digests can share a fingerprint, and if it holds the copy joins its
group. A filter that overflows is rebuilt at twice the size from the
stored digests. Texts can be taken out again: a digest without texts leaves
the filter and the content.

Texts are equal when they are identical after each run of blanks, tabs and
line ends is replaced by one space. A null text counts as empty. A row with a
null id is grouped like any other but stays only if its group has no id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import free_name, split_by_keys, stored, without_rows

SLOTS = 4
MAX_KICKS = 200
INDEX_SCHEMA = "bucket int, filter binary, digests array<string>, keep_ids array<long>, sizes array<long>"


def text_digest(text: str) -> Column:
    """Lowercase hex SHA-256 of the text with its white space evened out."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


@dataclass
class CuckooFilter:
    """Fingerprints of 16 bits in pairs of places; 0 marks a free slot."""

    table: np.ndarray = field(default_factory=lambda: np.zeros((1, SLOTS), np.uint16))

    @classmethod
    def sized_for(cls, n: int) -> CuckooFilter:
        places = 1 << max(0, int(np.ceil(np.log2(max(1, n) / (SLOTS * 0.9)))))
        return cls(np.zeros((places, SLOTS), np.uint16))

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key & 0xFFFF) or 1
        first = (key >> 16) & (len(self.table) - 1)
        return mark, first, self._other(first, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ ((mark * 0x5BD1E995 >> 7) & (len(self.table) - 1))

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._places(key)
        return mark in self.table[first].tolist() or mark in self.table[second].tolist()

    def insert(self, key: int) -> bool:
        """False if no place was found; the filter must then be rebuilt larger."""
        mark, first, second = self._places(key)
        for place in (first, second):
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return True
        place = second
        for kick in range(MAX_KICKS):
            slot = (mark + kick) % SLOTS
            mark, self.table[place, slot] = int(self.table[place, slot]), mark
            place = self._other(place, mark)
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return True
        return False

    def delete(self, key: int) -> None:
        mark, first, second = self._places(key)
        for place in (first, second):
            held = np.flatnonzero(self.table[place] == mark)
            if len(held):
                self.table[place, held[0]] = 0
                return


@dataclass
class Bucket:
    """The live digests of one bucket: the filter in front, the stored content behind it."""

    filter: CuckooFilter
    content: dict[str, tuple[int | None, int]]

    @staticmethod
    def key(digest: str) -> int:
        return int(digest[8:24], 16)

    def resize(self) -> None:
        """Build the filter anew, twice as large or more, from the stored digests."""
        places = 2 * len(self.filter.table)
        while True:
            self.filter = CuckooFilter(np.zeros((places, SLOTS), np.uint16))
            if all(self.filter.insert(self.key(d)) for d in self.content):
                return
            places *= 2

    def add(self, digest: str, keep_id: int | None, size: int) -> None:
        key = self.key(digest)
        held = self.content.get(digest) if key in self.filter else None
        if held:
            ids = [i for i in (held[0], keep_id) if i is not None]
            self.content[digest] = (min(ids, default=None), held[1] + size)
            return
        self.content[digest] = (keep_id, size)
        if not self.filter.insert(key):
            self.resize()

    def remove(self, digest: str, size: int) -> None:
        """Take ``size`` texts out; the smallest id stays the group's name while any text is left."""
        key = self.key(digest)
        held = self.content.get(digest) if key in self.filter else None
        if held and held[1] > size:
            self.content[digest] = (held[0], held[1] - size)
        elif held:
            del self.content[digest]
            self.filter.delete(key)


def _bucket_of(digest: str, buckets: int) -> Column:
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets)).cast("int")


def update_index(index: DataFrame | None, batch: DataFrame, buckets: int, remove: bool = False) -> DataFrame:
    """The index after ``batch`` (``digest``, ``doc_id``) is added to it or taken out.

    ``buckets`` must stay the same for the life of an index. A bucket is
    handled in one task, so choose it such that a bucket's digests fit there.
    """
    spark = batch.sparkSession
    index = index if index is not None else spark.createDataFrame([], INDEX_SCHEMA)

    def combine(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A large group of copies sends one row for each batch of rows; the index merges these.
        for part in parts:
            found = pa.table(part).group_by("digest").aggregate([("doc_id", "min"), ("doc_id", "count", pc.CountOptions("all"))])
            yield from found.select([0, 1, 2]).rename_columns(["digest", "keep_id", "size"]).to_batches()

    partial = batch.select("digest", F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(combine, "digest string, keep_id long, size long")
    partial = partial.withColumn("bucket", _bucket_of("digest", buckets))

    def merge(key: tuple, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        if len(old):
            row = old.iloc[0]
            ids = [None if pd.isna(i) else int(i) for i in row.keep_ids]
            content = dict(zip(row.digests, zip(ids, map(int, row.sizes), strict=True), strict=True))
            bucket = Bucket(CuckooFilter(np.frombuffer(row["filter"], np.uint16).reshape(-1, SLOTS).copy()), content)
        else:
            bucket = Bucket(CuckooFilter.sized_for(len(new)), {})
        ids = new.keep_id.astype("Int64").astype(object)
        for digest, keep_id, size in zip(new.digest, ids, new["size"], strict=True):
            if remove:
                bucket.remove(digest, int(size))
            else:
                bucket.add(digest, None if pd.isna(keep_id) else int(keep_id), int(size))
        return pd.DataFrame({
            "bucket": [key[0]], "filter": [bucket.filter.table.tobytes()], "digests": [list(bucket.content)],
            "keep_ids": [[i for i, _ in bucket.content.values()]], "sizes": [[n for _, n in bucket.content.values()]],
        })

    return index.groupBy("bucket").cogroup(partial.groupBy("bucket")).applyInPandas(merge, INDEX_SCHEMA)


def live_digests(index: DataFrame) -> DataFrame:
    """The content of an index: ``digest``, ``keep_id``, ``group_size``."""
    entries = index.select(F.explode(F.arrays_zip("digests", "keep_ids", "sizes")).alias("e"))
    return entries.select(
        F.col("e.digests").alias("digest"), F.col("e.keep_ids").alias("keep_id"), F.col("e.sizes").alias("group_size")
    )


def copy_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rows_per_bucket: int = 20_000
) -> DataFrame:
    """For every row of ``docs`` the group of equal texts it is in.

    Returns ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. Rows that repeat both the id and the text of
    the row that stays are all marked as kept.
    """
    digests = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_digest(text).alias("digest")), "digests")
    buckets = max(1, -(-digests.count() // rows_per_bucket))
    index = stored(update_index(None, digests, buckets), "digest_index")
    repeated = live_digests(index).filter("group_size > 1")
    found = digests.join(repeated, "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row left of every group of equal texts, all its columns unchanged."""
    groups = copy_groups(docs, doc_id, text).filter("group_size > 1")
    dropped = stored(groups.filter("not kept").select(F.col("text_sha256").alias("digest"), "doc_id").distinct(), "dropped")
    left = without_rows(docs, dropped, digest=text_digest(text), doc_id=F.col(doc_id).cast("long"))
    again = groups.filter("kept").groupBy(F.col("text_sha256").alias("digest")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    again = stored(again.select("digest"), "kept_repeatedly")
    if again.isEmpty():
        return left
    # Rows that repeat the id and text of the row that stays: one of them is enough.
    digest = free_name(left, "digest")
    keyed = left.withColumn(digest, text_digest(text))
    repeats, others = split_by_keys(keyed, F.xxhash64(digest), again, F.xxhash64("digest"))
    return others.unionByName(repeats.dropDuplicates([digest])).drop(digest)
