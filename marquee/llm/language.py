"""Language identification with one bit-sliced Bloom filter for all languages.

Every slot of the filter is a bitmask of languages. A letter trigram that is
common in a language sets that language's bit in the trigram's slots, so one
lookup (the AND of those slots) returns every language that has the trigram.
A text's trigrams are counted per language, the hits that the filter's fill
would give by chance are taken off, and the language with most hits left wins.

Edge cases: a null text and a text without letters are ``und`` with score 0,
as is every text when nothing could be learned. Rows without a language are
not learned from. Ties go to the language first in alphabetical order.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import runs_of

UNDETERMINED = "und"
#: Characters whose trigrams are looked at together. They take some 60 bytes each, which a worker process may keep.
SLICE_CHARS = 200_000


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all trigrams with a letter in the middle, and for each the index of its text.

    Texts are lower-cased and everything but letters becomes a blank, so the
    first and last letters of words count as such.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join(["", *lowered, ""]).encode("utf-32-le", "replace"), np.uint32)
    letters = _is_letter()[codes]
    codes = np.where(letters, codes, 32).astype(np.uint64)
    middle = np.flatnonzero(letters)
    grams = (codes[middle - 1] << np.uint64(42)) | (codes[middle] << np.uint64(21)) | codes[middle + 1]
    ends = np.cumsum([len(t) + 1 for t in lowered])
    return grams, np.searchsorted(ends, middle, side="right")


def _slots(grams: np.ndarray, probes: int, bits: int) -> list[np.ndarray]:
    mixed = grams * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return [(mixed >> np.uint64(64 - bits - 13 * i)) & np.uint64((1 << bits) - 1) for i in range(probes)]


@dataclass(frozen=True)
class LanguageFilter:
    """``masks[slot, word]`` holds one bit for each language, 64 languages to a word."""

    languages: list[str]
    masks: np.ndarray
    probes: int

    @property
    def bits(self) -> int:
        return len(self.masks).bit_length() - 1

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """For every trigram the bitmask of the languages that contain it."""
        first, *others = _slots(grams, self.probes, self.bits)
        found = self.masks[first]
        for slot in others:
            found &= self.masks[slot]
        return found

    def false_hit_rates(self) -> np.ndarray:
        fill = [((self.masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(self.languages))]
        return np.array(fill) ** self.probes

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The index of each text's language (-1: undetermined) and its share of the text's trigrams."""
        grams, owner = _trigrams(texts)
        total = np.bincount(owner, minlength=len(texts)).astype(float)
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        found, rates = self.hits(grams), self.false_hit_rates()
        counts = np.empty((len(texts), len(self.languages)))
        for i, rate in enumerate(rates):
            hit = (found[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            raw = np.bincount(owner, weights=hit, minlength=len(texts))
            counts[:, i] = (raw - total * rate) / max(1 - rate, 1e-9)
        best = counts.argmax(axis=1)
        share = np.clip(counts[np.arange(len(texts)), best] / np.maximum(total, 1), 0, 1)
        return np.where(total > 0, best, -1), np.where(total > 0, share, 0.0)


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang").text:
            for part in runs_of(texts.str.len().to_numpy(), SLICE_CHARS):
                grams, n = np.unique(_trigrams(texts.iloc[part].tolist())[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})


def learn_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_share: float = 2e-5, probes: int = 3
) -> LanguageFilter:
    """Learn the filter from every labelled row of ``docs``.

    A trigram enters a language's filter when it makes up ``min_share`` of that
    language's trigrams or more. So a language has ``1 / min_share`` of them at
    the most, whatever the size of the corpus, which bounds the filter.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counts = (
        labelled.mapInPandas(_count_trigrams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").filter(F.col("n") >= F.col("total") * min_share)
    kept = common.select("lang", "gram").toPandas()
    languages = sorted(kept.lang.unique())
    bits = max(10, int(np.ceil(np.log2(max(1, kept.gram.nunique()) * 8))))
    masks = np.zeros((1 << bits, max(1, -(-len(languages) // 64))), np.uint64)
    for i, name in enumerate(languages):
        grams = kept.gram[kept.lang == name].to_numpy().astype(np.uint64)
        for slot in _slots(grams, probes, bits):
            masks[slot, i // 64] |= np.uint64(1 << (i % 64))
    return LanguageFilter(languages, masks, probes)


def language_of(model: LanguageFilter, text: str = "text") -> Column:
    """A struct ``(lang_pred, score)`` for the whole text of each row."""
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        found = [model.predict(texts.iloc[part].tolist()) for part in runs_of(texts.str.len().to_numpy(), SLICE_CHARS)]
        best, share = (np.concatenate([f[i] for f in found]) if found else np.empty(0, int) for i in (0, 1))
        return pd.DataFrame({"lang_pred": names[best], "score": share.astype(float)})

    return predict(F.col(text))
