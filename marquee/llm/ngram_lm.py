"""Text scores from a word bigram model with deleted interpolation.

A word's probability mixes three estimates: the word after its predecessor,
the word by itself, and any word of the vocabulary. The weights of the mixture
depend on how often the predecessor was seen. They are learned by expectation
maximisation on texts that are held out while the estimates are counted;
scoring then uses the counts of all training texts.

Counts never meet on one machine. Texts are dealt into blocks of some
megabytes. A block asks for each word and word pair that it holds just once,
as a sorted array of hashes, and brings its own counts along. Shards of the
hash range add up what all blocks sent and answer with arrays in the order
asked. So a pair that every text holds costs one entry for each block. The
answers meet the block's texts again, and each text's counts are stored; the
weights and the scores come from those.

A null text counts as empty: one token, the end of the text. Without training
texts there are no counts, and every token has probability one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import in_fold, stored

#: Hashes have 56 bits, which sorted arrays of them hold in five bytes each. The last bit tells words and pairs apart.
END, BEGIN = np.uint64(2), np.uint64(4)
ODD = np.uint64(1)
#: The block number under which shards send their part of the corpus totals.
TOTALS = -1
#: Mixture weights are learned apart for predecessors seen 0, 1, 2-3, 4-7, ... times.
CLASSES = 24
COUNTS_SCHEMA = (
    "doc_id {}, held_out boolean, tune boolean, n_tokens long, word_all binary, pair_all binary, "
    "word_fit binary, pair_fit binary, begin_all long, begin_fit long, n_all long, v_all long, n_fit long, v_fit long"
)


def _planes(values: np.ndarray) -> bytes:
    """Non-negative integers byte plane by byte plane, without the high planes that are all zero; their number comes first."""
    values = values.astype(np.uint64)
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : data[0]] = planes.T
    return values.view(np.uint64).ravel()


def _words(text: str) -> np.ndarray:
    """Hashes of a text's lower-cased words and of its end."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.append((hashes >> np.uint64(8)) & ~ODD, END)


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash for each word with its predecessor; the first word's is the beginning of the text."""
    before = np.concatenate([[BEGIN], words[:-1]]) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (before ^ (before >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9) + words * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(8)) | ODD


def _block_keys(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words; the block's distinct keys in order; where all texts' words, then pairs are among them."""
    words = [_words(t) for t in texts]
    flat = np.concatenate([*words, *map(_pairs, words)])
    keys, place = np.unique(np.append(flat, BEGIN), return_inverse=True)
    half = (len(flat)) // 2
    return words, keys, place[:half], place[half : 2 * half]


def _ask(shards: int):
    """What a block sends: for each shard its keys there, and how often the block's training texts have them."""

    def ask(block: pd.DataFrame) -> pd.DataFrame:
        words, keys, word_at, pair_at = _block_keys(block.text.tolist())
        sizes = [len(w) for w in words]
        counts = []
        for part in (~block.held_out & ~block.tune, ~block.held_out & block.tune):
            weight = np.repeat(part.to_numpy(float), sizes)
            n = np.bincount(word_at, weight, len(keys)) + np.bincount(pair_at, weight, len(keys))
            n[np.searchsorted(keys, BEGIN)] = part.sum()
            counts.append(n)
        owner = ((keys >> np.uint64(24)) * np.uint64(shards)) >> np.uint64(32)
        bounds = np.searchsorted(owner, np.arange(shards + 1))
        rows = []
        for shard, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if b > a:
                steps = np.diff(keys[a:b], prepend=np.uint64(0))
                rows.append((shard, block.block.iloc[0], _planes(steps), *(_planes(n[a:b]) for n in counts)))
        return pd.DataFrame(rows, columns=["shard", "block", "keys", "fit", "tune"])

    return ask


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """A shard adds up all blocks' counts and gives every block the sums for its keys."""
    keys = [np.cumsum(_from_planes(k), dtype=np.uint64) for k in asked["keys"]]
    sizes = np.cumsum([len(k) for k in keys])[:-1]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = [
        np.bincount(place, np.concatenate([_from_planes(c) for c in asked[kind]]).astype(float), len(distinct))
        for kind in ("fit", "tune")
    ]
    fit, tune = (n.astype(np.uint64) for n in sums)
    every = fit + tune
    word = ((distinct & ODD) == 0) & (distinct != BEGIN)
    totals = [x for n in (every, fit) for x in (int(n[word].sum()), int((n[word] > 0).sum()))]
    out = pd.DataFrame({
        "block": asked.block, "shard": asked.shard,
        "every": [_planes(x) for x in np.split(every[place], sizes)], "tune": [_planes(x) for x in np.split(tune[place], sizes)],
    })
    out[["n_all", "v_all", "n_fit", "v_fit"]] = 0
    total = pd.DataFrame([(TOTALS, asked.shard.iloc[0], b"", b"", *totals)], columns=out.columns)
    return pd.concat([out, total])


def _join_counts(columns: list[str]):
    """A block's texts with the counts of their words and pairs, or a shard's totals as rows without a text."""

    def join(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(block):
            return answers.groupby("block")[["n_all", "v_all", "n_fit", "v_fit"]].sum().reindex(columns=columns)
        words, keys, word_at, pair_at = _block_keys(block.text.tolist())
        answers = answers.sort_values("shard")
        counts = {k: np.concatenate([_from_planes(c) for c in answers[k]]) for k in ("every", "tune")}
        every, fit = counts["every"], counts["every"] - counts["tune"]
        begin = np.searchsorted(keys, BEGIN)
        ends = np.cumsum([0, *map(len, words)])
        rows = []
        for row, a, b in zip(block.itertuples(), ends, ends[1:], strict=False):
            tuning = [_planes(fit[at[a:b]]) for at in (word_at, pair_at)] if row.tune and not row.held_out else [None, None]
            rows.append((
                row.doc_id, row.held_out, row.tune, b - a, _planes(every[word_at[a:b]]), _planes(every[pair_at[a:b]]),
                *tuning, every[begin], fit[begin],
            ))
        return pd.DataFrame(rows, columns=columns[:10]).reindex(columns=columns)

    return join


def corpus_counts(
    docs: DataFrame, held_out: Column, tune: Column, doc_id: str = "doc_id", text: str = "text",
    block_bytes: int = 8 << 20, shard_bytes: int = 8 << 20,
) -> DataFrame:
    """For each text the training counts of all its words and pairs, stored; see ``COUNTS_SCHEMA``.

    ``held_out`` texts are counted nowhere, ``tune`` texts only in the columns
    of all training texts. The corpus totals are in rows without ``n_tokens``.
    """
    size = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    blocks, shards = max(1, -(-size // block_bytes)), max(1, -(-size // shard_bytes))
    source = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
        held_out.alias("held_out"), tune.alias("tune"),
    ).withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int"))
    schema = COUNTS_SCHEMA.format(source.schema["doc_id"].dataType.simpleString())
    asked = source.groupBy("block").applyInPandas(_ask(shards), "shard int, block int, keys binary, fit binary, tune binary")
    answers = asked.groupBy("shard").applyInPandas(
        _answer, "block int, shard int, every binary, tune binary, n_all long, v_all long, n_fit long, v_fit long"
    )
    names = [c.split()[0] for c in schema.split(", ")]
    joined = source.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(_join_counts(names), schema)
    return stored(joined, "ngram_counts")


def _estimates(
    word: bytes, pair: bytes, begin: int, n: int, v: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: the class of its predecessor's count, and the estimates by pair and by word."""
    c, both = _from_planes(word).astype(float), _from_planes(pair)
    before = np.concatenate([[begin], c[:-1]])
    group = np.minimum(np.ceil(np.log2(before + 1)), CLASSES - 1).astype(int)
    return group, both / np.maximum(before, 1), c / max(n, 1)


def learn_weights(counts: DataFrame, n: int, v: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights per predecessor class, by expectation maximisation on the ``tune`` texts' tokens.

    Tokens are gathered as counts of equal (class, pair estimate, word
    estimate), both rounded to an eighth of a power of two. That bounds what
    reaches the driver, whatever the number of tokens.
    """

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [_estimates(r.word_fit, r.pair_fit, r.begin_fit, n, v) for r in batch.itertuples()]
            if parts:
                group, pair, word = (np.concatenate(x) for x in zip(*parts, strict=True))
                level = [np.where(p > 0, np.round(np.log2(np.maximum(p, 1e-18)) * 8), 1).astype(int) for p in (pair, word)]
                yield pd.DataFrame({"g": group, "pair": level[0], "word": level[1]}).value_counts().reset_index(name="n")

    tuning = counts.filter("word_fit is not null").select("word_fit", "pair_fit", "begin_fit")
    table = tuning.mapInPandas(gather, "g int, pair int, word int, n long").groupBy("g", "pair", "word").agg(F.sum("n").alias("n"))
    seen = table.toPandas()
    estimates = [np.where(seen[k] <= 0, np.exp2(seen[k] / 8), 0.0) for k in ("pair", "word")]
    p = np.stack([*estimates, np.full(len(seen), 1 / (v + 1))], axis=1)
    group, times = seen.g.to_numpy(int), seen.n.to_numpy(float)
    weights = np.full((CLASSES, 3), 1 / 3)
    weights[0] = [0, 0.5, 0.5]  # an unseen predecessor has no pairs
    for _ in range(rounds):
        share = weights[group] * p
        share *= (times / np.maximum(share.sum(axis=1), 1e-300))[:, None]
        total = np.stack([np.bincount(group, share[:, k], CLASSES) for k in range(3)], axis=1)
        mass = total.sum(axis=1, keepdims=True)
        weights = np.where(mass > 0, total / np.maximum(mass, 1e-300), weights)
    # No class may call an unknown word impossible.
    return (weights + [0, 0, 1e-6]) / (1 + 1e-6)


def score_texts(
    docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", tune_folds: int = 10
) -> DataFrame:
    """The model's log10 probability of every whole text, learned from those not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (words by themselves, one added to each
    count) and ``score``. One in ``tune_folds`` training texts tunes the mixture.
    """
    counts = corpus_counts(docs, held_out, in_fold(doc_id, tune_folds, 0), doc_id, text)
    totals = counts.filter("n_tokens is null").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_all", "v_all", "n_fit", "v_fit"))).first()
    n, v = totals.n_all, totals.v_all
    weights = learn_weights(counts, totals.n_fit, totals.v_fit)

    @F.pandas_udf("n_known long, base_score double, score double")
    def score(word: pd.Series, pair: pd.Series, begin: pd.Series) -> pd.DataFrame:
        rows = []
        for w, p, b in zip(word, pair, begin, strict=True):
            group, by_pair, by_word = _estimates(w, p, b, n, v)
            c = by_word * max(n, 1)
            base = np.log10((c + 1) / (n + v + 1))
            mix = weights[group]
            own = np.log10(mix[:, 0] * by_pair + mix[:, 1] * by_word + mix[:, 2] / (v + 1))
            rows.append((int((c > 0.5).sum()), base.sum(), own.sum()))
        return pd.DataFrame(rows, columns=["n_known", "base_score", "score"])

    scored = counts.filter("n_tokens is not null").withColumn("s", score("word_all", "pair_all", "begin_all"))
    return scored.select("doc_id", "held_out", "n_tokens", "s.n_known", F.lit(n).cast("long").alias("train_tokens"), "s.base_score", "s.score")
