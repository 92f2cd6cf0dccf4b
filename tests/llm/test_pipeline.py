"""The whole pipeline over odd documents. All texts, keys and languages here are made up for the test."""

import random
import tempfile

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest int, language string, bucket string"


def _documents(spark):
    rng = random.Random(21)
    vocabularies = {
        lang: ["".join(rng.choices(letters, k=rng.randrange(3, 9))) for _ in range(300)]
        for lang, letters in {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "жзийклмн"}.items()
    }

    def prose(lang, words):
        return " ".join(rng.choices(vocabularies[lang], k=words))

    texts = {i: (prose(lang, 120), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20, 100)}
    key = "".join(rng.choices("0123456789abcdef", k=40))
    near = texts[100][0].split(" ")
    near[60] = "changed"
    texts |= {
        1: (None, None), 2: ("", "aa"), 3: ("1234 5678 !!", "aa"), 4: ("北京" * 50, None),
        200: (texts[101][0].replace(" ", "\n "), "bb"), 201: (" ".join(near), "aa"),
        202: (prose("aa", 40) + f' token = "{key}" ' + prose("aa", 40), None), 203: (prose("cc", 60_000), "cc"),
    }
    rows = [(i, text, lang, "hot", len(text or ""), 5, "own", "own") for i, (text, lang) in texts.items()]
    # Repeated rows: one of each stays.
    return spark.createDataFrame(rows + rows[:3] + rows[-1:], SCHEMA), texts, key


def test_stages_drop_copies_and_noise_and_keep_the_rest(spark):
    docs, texts, key = _documents(spark)
    folder = tempfile.mkdtemp(prefix="marquee-corpus-")
    docs.write.parquet(f"{folder}/documents.parquet")
    dropped = {
        "language": {1, 2, 3, 4},
        "exact copies": {200},
        "near copies": {201},
        "secrets": set(),
    }
    left, current = set(texts), docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = corpus_pipeline.stored(stage(spark, current, folder), "stage_test")
        left -= dropped[name]
        assert current.columns == docs.columns
        assert {r.doc_id for r in current.select("doc_id").collect()} == left, name
    masked = {r.doc_id: r for r in current.collect()}
    assert current.count() == len(left)
    assert masked[202].text == texts[202][0].replace(key, "[secret]") and masked[202].n_chars == len(masked[202].text)
    assert all(masked[i].text == texts[i][0] for i in left - {202})

    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == left
    for i in left:
        pieces = sorted((r.start, r.length, r.doc_tokens) for r in packed if r.doc_id == i)
        assert [start for start, _, _ in pieces] == [sum(n for _, n, _ in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n, _ in pieces) == pieces[0][2]


def test_no_documents_give_no_sequences(spark):
    folder = tempfile.mkdtemp(prefix="marquee-corpus-")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
