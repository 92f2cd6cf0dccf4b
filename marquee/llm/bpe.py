"""BPE encoding that encodes text shared by documents once.

Texts are cut into content-defined chunks: a cut falls before a word when a
hash rolling over the bytes in front of it has a given remainder, so equal
passages are cut alike wherever they stand. Each process keeps the tokens of
the chunks it has seen and encodes only new ones. Where two chunks meet, the
words on both sides are encoded again together; if that gives other tokens
than the chunks have, the chunks are joined and encoded as one, until every
join agrees. The result equals encoding the whole text at once.

A null text counts as empty: no tokens, and the empty text after decoding.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import runs_of

SLICE_CHARS = 2_000_000
ROLLING_BYTES = 8
#: One word start in so many begins a chunk; words average some seven bytes.
WORDS_PER_CHUNK = 128
#: Tokens kept for known chunks, and known words, before a process starts afresh.
KEPT_TOKENS = 16_000_000
KEPT_WORDS = 800_000
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True


def cut(text: bytes) -> list[bytes]:
    """Content-defined chunks of a text; each begins with a word, joined they are the text."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= ROLLING_BYTES:
        return [text] if text else []
    blank = BLANKS[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    starts = starts[starts >= ROLLING_BYTES]
    windows = np.ndarray(len(data) - ROLLING_BYTES + 1, "<u8", text, strides=(1,))
    rolled = windows[starts - ROLLING_BYTES] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    ends = [0, *starts[rolled % WORDS_PER_CHUNK == 0].tolist(), len(data)]
    return [text[a:b] for a, b in zip(ends, ends[1:], strict=False)]


class ChunkEncoder:
    """Encodes texts with one tokenizer, remembering chunks and words."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        alone = [self._plain(t) for t in ("Ab", " Ab", "ab", "cd.")]
        #: Whether white space only separates words, so that words can be encoded one by one.
        self.by_word = alone[0] == alone[1] and self._plain("ab\n cd.") == alone[2] + alone[3]
        self.caseless = alone[0] == alone[2]
        #: Added tokens are looked for before a text is lower-cased, so their case counts.
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.chunks: dict[bytes, np.ndarray] = {}
        self.joins: set[tuple[bytes, bytes]] = set()
        self._forget_words()
        self.kept = 0

    def _forget_words(self) -> None:
        self.words: dict[bytes, int] = {}
        self.tokens, self.first = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn_words(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        lengths = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words)), strict=True))
        self.tokens = np.concatenate([self.tokens, np.array(found.ids, np.uint32)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(lengths)])

    def _split(self, chunk: bytes) -> list[bytes]:
        """The chunk's words, lower-cased where case makes no difference to their tokens."""
        if not self.caseless:
            return chunk.split()
        lower = chunk.lower()
        if not any(t in lower for t in self.added):
            return lower.split()
        return [w if any(t in w.lower() for t in self.added) else w.lower() for w in chunk.split()]

    def _learn_chunks(self, chunks: list[bytes]) -> None:
        if self.by_word:
            split = [self._split(c) for c in chunks]
            words = [w for s in split for w in s]
            unknown = list(dict.fromkeys(w for w, i in zip(words, map(self.words.get, words), strict=True) if i is None))
            if len(self.words) + len(unknown) > KEPT_WORDS:
                self._forget_words()
                unknown = list(dict.fromkeys(words))
            if unknown:
                self._learn_words(unknown)
            index = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
            start, size = self.first[index], self.first[index + 1] - self.first[index]
            ends = np.cumsum(size)
            tokens = self.tokens[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)]
            last = np.cumsum([len(s) for s in split])
            bounds = np.concatenate([[0], ends])[last]
            parts = np.split(tokens, bounds[:-1])
        else:
            parts = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast([c.decode() for c in chunks], add_special_tokens=False)]
        self.kept += sum(map(len, parts))
        self.chunks.update(zip(chunks, parts, strict=True))

    def _agree(self, left: bytes, right: bytes) -> bool:
        """Whether the words around a join have the same tokens together as apart."""
        a, b = left[-64:].split()[-1:], right[:64].split()[:1]
        if not a or not b or len(a[0]) > 48 or len(b[0]) > 48:
            a, b = [left], [right]
        sides = (a[0] + left[len(left.rstrip()) :], b[0])
        if sides in self.joins:
            return True
        together = self._plain((sides[0] + sides[1]).decode())
        if together != self._plain(sides[0].decode()) + self._plain(sides[1].decode()):
            return False
        self.joins.add(sides)
        return True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.kept > KEPT_TOKENS:
            self.chunks, self.kept = {}, 0
        if len(self.joins) > KEPT_WORDS:
            self.joins = set()
        cuts = [cut(t.encode()) for t in texts]
        new = list(dict.fromkeys(c for chunks in cuts for c in chunks if c not in self.chunks))
        if new:
            self._learn_chunks(new)
        out = []
        for chunks in cuts:
            joined = chunks[:1]
            for chunk in chunks[1:]:
                if self._agree(joined[-1], chunk):
                    joined.append(chunk)
                else:
                    joined[-1] += chunk
            ids = [self.chunks[c] if c in self.chunks else np.array(self._plain(c.decode()), np.uint32) for c in joined]
            out.append(np.concatenate(ids) if ids else np.empty(0, np.uint32))
        return out


@functools.cache
def chunk_encoder(path: str) -> ChunkEncoder:
    """The process's encoder for a tokenizer file, which keeps what it learned from task to task."""
    return ChunkEncoder(path)


def encode_texts(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """One row per row of ``docs``: its tokens, their digest, and the digest of the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (unless ``with_ids`` is false),
    ``ids_sha256`` over the ids as little-endian 32-bit integers, and
    ``decoded_sha256``. ``tokenizer`` is a file that every executor has.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    extra = ", ids array<int>" if with_ids else ""
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string{extra}"

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = chunk_encoder(tokenizer)
        for batch in batches:
            for part in runs_of(batch.text.str.len().to_numpy(), SLICE_CHARS):
                ids = encoder.encode(batch.text.iloc[part].tolist())
                decoded = (encoder.tokenizer.decode(i.tolist(), skip_special_tokens=False) for i in ids)
                out = pd.DataFrame({
                    "doc_id": batch.doc_id.iloc[part], "n_tokens": [len(i) for i in ids],
                    "ids_sha256": [hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids],
                    "decoded_sha256": [hashlib.sha256(d.encode()).hexdigest() for d in decoded],
                })
                yield out.assign(ids=[i.astype(np.int32) for i in ids]) if with_ids else out

    return source.mapInPandas(encode, schema)
