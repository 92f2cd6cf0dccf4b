"""Small tables that the tests build; all texts and ids are made up."""

SCHEMA = "doc_id long, text string, lang string, toxic int, rank int, text_key string, digest int"


def documents(spark, rows):
    """Documents from ``(doc_id, text[, lang[, toxic]])``, with extra columns named like the operators' own."""
    full = [(*r, *[None] * (4 - len(r)), 7, "own", 9) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}
