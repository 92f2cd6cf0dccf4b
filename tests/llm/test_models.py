"""Language, toxicity and language-model scores on held-out and odd rows."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.llm import language
from marquee.llm.language import language_of, learn_languages
from marquee.llm.ngram_lm import _answer, _from_planes, _planes, score_texts
from marquee.llm.toxicity import learn_toxicity, toxicity_of
from tests.llm.rows import by_id, documents


def made_up_text(rng, syllables, n=40):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_language_of_new_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": ["ba", "to", "mi", "ku"], "bb": ["sch", "ung", "ei", "ü"], "cc": ["ç", "eau", "oi", "mi"]}
    train = [(i, made_up_text(rng, kinds[k]), k) for i, k in enumerate(list(kinds) * 20)]
    model = learn_languages(documents(spark, [*train, (99, "ignored", None), (98, None, "aa")]))
    new = [(i, made_up_text(rng, kinds[k])) for i, k in enumerate(kinds)]
    docs = documents(spark, [*new, (10, None), (11, ""), (12, "123 !?"), (13, made_up_text(rng, kinds["bb"], 50_000))])
    found = by_id(docs.select("doc_id", language_of(model).alias("l")).select("doc_id", "l.*"))
    assert [found[i].lang_pred for i in (0, 1, 2, 10, 11, 12, 13)] == ["aa", "bb", "cc", "und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = learn_languages(docs.limit(0))
    assert {r.l.lang_pred for r in docs.select(language_of(nothing).alias("l")).collect()} == {"und"}


def test_toxicity_ignores_group_names(spark):
    """The insults are made up; the group name stands in most of the toxic texts for training."""
    rng = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = made_up_text(rng, ["ba", "to", "mi"]).split()
        words += ["blorgface"] * toxic + ["muslims"] * (toxic and i % 2 == 0 or i % 50 == 1)
        rng.shuffle(words)
        rows.append((i, " ".join(words), None, int(toxic)))
    docs = documents(spark, rows)
    model = learn_toxicity(docs, docs.select("doc_id", "toxic").union(docs.select("doc_id", F.lit(None))))
    new = documents(spark, [(1, "ba to muslims mi"), (2, "ba Blorgface to"), (3, None), (4, "")])
    score = {i: r.s for i, r in by_id(new.select("doc_id", toxicity_of(model).alias("s"))).items()}
    assert score[2] > 0.5 > max(score[1], score[3]) and score[3] == score[4]
    nothing = learn_toxicity(docs.limit(0), docs.select("doc_id", "toxic"))
    assert new.select(toxicity_of(nothing)).first()[0] == 0


def test_scores_follow_the_counts(spark):
    rng = random.Random(5)
    order = {w: rng.sample("abcdefgh", 2) for w in "abcdefgh"}

    def walk():
        words = ["a"]
        while len(words) < 30:
            words.append(rng.choice(order[words[-1]]))
        return " ".join(words)

    rows = [(i, walk()) for i in range(300)] + [(300, None), (301, "A unseen"), (None, "a b"), (302, "a " * 30_000)]
    docs = documents(spark, rows)
    held = F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False))
    found = by_id(score_texts(docs, held))
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i is None or i % 3 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, r in found.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[i]), sum(w in counts for w in tokens[i]), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens[i]))
    new = [r for i, r in found.items() if i is not None and i % 3 == 0 and i < 300]
    assert sum(r.score for r in new) > 0.6 * sum(r.base_score for r in new)
    assert score_texts(docs.limit(0), held).count() == 0


def test_counts_beyond_32_bits():
    """A word that three blocks have three billion times each."""
    keys, counts = np.array([8, 9, 16], np.uint64), np.array([3_000_000_000, 1, 0])
    steps = np.diff(keys, prepend=np.uint64(0))
    asked = pd.DataFrame([(0, block, _planes(steps), _planes(counts), _planes(counts * 0)) for block in range(3)], columns=["shard", "block", "keys", "fit", "tune"])
    found = _answer(asked)
    assert [_from_planes(x).tolist() for x in found.every[:3]] == [[9_000_000_000, 3, 0]] * 3
    assert found.n_all.iloc[-1] == 9_000_000_000 and found.v_all.iloc[-1] == 1


def test_trigrams_of_many_texts_take_little_memory():
    batch = pd.DataFrame({"lang": "en", "text": ["some words of a text " * 100] * 1000})
    tracemalloc.start()
    counted = sum(int(part.n.sum()) for part in language._count_trigrams(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 1000 * 100 * len("somewordsofatext")
    assert peak < 40_000_000
