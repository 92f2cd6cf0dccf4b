"""Secret scanning with a random forest that removes false positives.

Candidates are long unbroken runs of key characters with a digit in them,
strings that begin with an issuer's prefix, and whatever is assigned to a
credential's name, in quotes or up to white space. The
forest judges each by its length, the transitions between its characters, how
much of it consists of dictionary words, the path that the text came from, and
the words next to it. It is trained on labelled findings: those whose issuer's
prefix or assignment to a credential's name tells that they are real, and
those that their form tells to be something else, such as plain numbers.

All of it is DataFrame functions and Spark ML. A null or empty text has no
candidates. Rows that repeat an id are told apart by their text.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import free_name, split_by_keys, stored

#: Prefixes that issuers of keys put in front of them.
ISSUER = r"(?:AKIA|ASIA|ghp_|gho_|ghs_|github_pat_|glpat-|xox[abp]-|sk_live_|sk-|rk_live_|AIza|npm_|SG\.|eyJ)"
#: Strings that look like keys wherever they stand.
KEY = (
    rf"(?:(?<![A-Za-z0-9]){ISSUER}[A-Za-z0-9+/_.-]*[A-Za-z0-9+/_-]"
    r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,})={0,2}"
)
CREDENTIAL = (
    r"(?i:passwor[dt]|passwd|pwd|passphrase|secret(?!ar)|token(?!i[sz])|api_?-?key|access_?-?key|private_?-?key"
    r"|credential|auth(?!or(?!i))|bearer)"
)
ASSIGNMENT = CREDENTIAL + r"""[\w-]*+["']?\]?\s*+(?>=>|:=|={1,3}|:(?!:))\s*+(?i:(?:bearer|basic)\s++)?"""
ASSIGNED = ASSIGNMENT + """["']?$"""
#: Up to the closing quote in the same line, or else up to white space.
VALUE = r"""(?:"(?!")[^\r\n]+?(?=(?<!(?<!\\)\\)")|'(?!')[^\r\n]+?(?=(?<!(?<!\\)\\)')|["']?[^\s"']\S*+)"""
#: Assigned values that stand for a secret or say where it is kept.
PLACEHOLDER = r"(?i)^(<.*>?|\$[({a-z_].*|\{.*|\*+|x+|none|null|nil|true|false|undefined|required|change_?me|your\b.*|.*(env|config|settings)\b.*)[,;.)}]*$"
HARMLESS_PATH = r"(?i)(test|example|sample|fixture|mock|doc|vendor|lock)"
#: Elements that are summed together when places are counted.
BLOCK = 256
FEATURES = [
    "length", "digits", "capitals", "kind_changes", "case_changes", "vowel_pairs", "word_share", "harmless_path",
    "credential_near", "assigned", "quoted", "word_before", "word_after",
]


def _share(candidate: Column, pattern: str) -> Column:
    return F.regexp_count(candidate, F.lit(pattern)) / F.length(candidate)


def _running_totals(sizes: Column) -> Column:
    """The sum up to each element. Goes by blocks, as an array is copied whenever it grows."""

    def extend(totals: Column, size: Column) -> Column:
        return F.array_append(totals, F.element_at(totals, -1) + size)

    def summed(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda total, size: total + size)

    firsts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(firsts, lambda first: F.slice(sizes, first, BLOCK))
    reached = F.aggregate(blocks, F.array(F.lit(0)), lambda totals, block: extend(totals, summed(block)))
    within = F.zip_with(
        F.slice(reached, 1, F.size(reached) - 1), blocks,
        lambda base, block: F.slice(F.aggregate(block, F.array(base), extend), 2, BLOCK),
    )
    return F.flatten(within)


def _matches(rows: DataFrame, pattern: str) -> DataFrame:
    """Rows whose ``text`` has matches of ``pattern``: all of them in ``found``, and in ``ends`` the characters up to each one's end."""
    found = rows.withColumn("found", F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).filter(F.size("found") > 0)
    gaps = F.slice(F.split("text", pattern, -1), 1, F.size("found"))
    sized = found.withColumn("sizes", F.zip_with(gaps, "found", lambda gap, match: F.length(gap) + F.length(match)))
    return sized.withColumn("ends", _running_totals(F.col("sizes")))


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Every occurrence of a candidate in each text, with its place and what stands around it."""
    where = F.col(path).cast("string") if path else F.lit("")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(where, F.lit("")).alias("path"))

    def in_context(candidate: Column, end: Column) -> Column:
        start = end - F.length(candidate)
        before = F.substring("text", F.greatest(F.lit(1), start - 47), F.least(start, F.lit(48)))
        after = F.substring("text", end + 1, F.lit(24))
        return F.struct(candidate.alias("candidate"), start.alias("start"), before.alias("before"), after.alias("after"))

    def listed(found: DataFrame) -> DataFrame:
        return found.select("doc_id", F.xxhash64("text").alias("text_key"), "path", F.inline(F.zip_with("found", "ends", in_context)))

    assigned = _matches(rows, ASSIGNMENT + VALUE)
    values = F.transform("found", lambda match: F.regexp_replace(match, f"^{ASSIGNMENT}[\"']?", ""))
    others = listed(assigned.withColumn("found", values)).filter(~F.col("candidate").rlike(rf"^{KEY}[.,;)}}\]]*\z"))
    each = listed(_matches(rows, KEY)).unionByName(others)
    return each.select("doc_id", "text_key", "path", "candidate", "start", "before", "after")


def common_words(docs: DataFrame, text: str = "text", most: int = 20_000) -> DataFrame:
    """The ``most`` words of four letters or more that the most texts have, as ``word``."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))).alias("word"))
    counts = stored(words.filter(F.length("word").between(4, 20)).groupBy("word").count(), "word_counts")
    # Only words at least as common as a power of two that enough of them reach can be among the first.
    power = F.floor(F.log2("count")).alias("power")
    reached = 0
    lowest = 0
    for row in counts.groupBy(power).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("power")).collect():
        reached, lowest = reached + row.n, row.power
        if reached >= most:
            break
    return counts.filter(F.col("count") >= 2**lowest).orderBy(F.desc("count"), "word").limit(most).select("word")


def describe(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """``candidates`` with the columns of ``FEATURES``; ``words`` is a dictionary small enough to broadcast."""
    c = F.col("candidate")
    runs = candidates.select("candidate").distinct().select("candidate", F.explode(F.split(F.lower(c), "[^a-z]+")).alias("word"))
    known = (
        runs.join(F.broadcast(words), "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("known"))
    )
    flags = {
        "harmless_path": F.col("path").rlike(HARMLESS_PATH), "credential_near": F.col("before").rlike(CREDENTIAL),
        "assigned": F.col("before").rlike(r"""[=:]\s*["']?$"""), "quoted": F.col("before").rlike("[\"']$"),
        "word_before": F.col("before").rlike(r"\p{L}{2,}\s$"), "word_after": F.col("after").rlike(r"^\s\p{L}{2,}"),
    }
    shares = {
        "digits": "[0-9]", "capitals": "[A-Z]", "kind_changes": "[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])",
        "case_changes": "[a-z](?=[A-Z])|[A-Z](?=[a-z])", "vowel_pairs": "(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])",
    }
    return (
        candidates.join(known, "candidate", "left")
        .withColumns({"length": F.length(c).cast("double"), "word_share": F.coalesce("known", F.lit(0)) / F.length(c)})
        .withColumns({k: _share(c, p) for k, p in shares.items()})
        .withColumns({k: v.cast("double") for k, v in flags.items()})
        .drop("known")
    )


def label(candidate: Column, before: Column) -> Column:
    """1 for findings that are real by issuer or assignment, 0 for harmless forms, null for the others."""
    issued = candidate.rlike(rf"^{ISSUER}(?=.*[0-9A-Z]).{{12,}}")
    assigned = before.rlike(ASSIGNED)
    # Letters whose case changes more often than between the words of a name.
    mixed = (F.length(candidate) >= 16) & (F.regexp_count(candidate, F.lit("[a-z][A-Z]")) * 5 > F.length(candidate))
    number, uuid = r"^[0-9+/_-]+$", r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
    harmless = candidate.rlike(number) | candidate.rlike(uuid) | candidate.rlike(r"^(/?[a-z]+[/_-])+[a-z]*[0-9]{0,4}$")
    return (
        F.when(assigned & candidate.rlike(PLACEHOLDER), 0.0)
        .when(issued | (assigned & (mixed | candidate.rlike(r"^(?=.*[0-9])(?=.*[^0-9.,;:%]|.{16})"))), 1.0)
        .when(~assigned & harmless, 0.0)
    )


def scan(
    docs: DataFrame, findings: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text",
    path: str | None = None, threshold: float = 0.5, max_findings: int = 20_000,
) -> DataFrame:
    """All candidates in ``docs`` with the forest's ``score`` and ``is_secret``.

    ``findings`` are labelled ones to learn from: ``candidate``, ``before``,
    ``after``, ``path`` and ``label`` (1 real, 0 false). Without them, those
    candidates of ``docs`` that ``label`` can judge are used. The forest sees
    ``max_findings`` different ones of each kind at most, chosen by a hash, so
    that copied texts don't crowd out others. If they don't hold both kinds there
    is nothing to tell apart, and every candidate is as real as they are.
    """
    candidates = stored(find_candidates(docs, doc_id, text, path), "occurrences")
    described = stored(describe(candidates, common_words(docs, text)), "candidates")
    if findings is None:
        labelled = described.withColumn("label", label(F.col("candidate"), F.col("before")))
    else:
        labelled = describe(findings, common_words(docs, text))
    context = ["candidate", "before", "after"]
    different = labelled.filter("label is not null").select("label", *context, *FEATURES).distinct()
    different = stored(different.withColumn("place", F.xxhash64(*context)), "different_findings")
    sizes = {row.label: row["count"] for row in different.groupBy("label").count().collect()}
    sampled = different.limit(0)
    for kind, size in sizes.items():
        # About half as many more than are needed, so that few rows have to be sorted.
        near = F.pmod("place", F.lit(1 << 30)) < min(1.0, 1.5 * max_findings / size) * (1 << 30)
        first = different.filter((F.col("label") == kind) & near).orderBy("place", *context, "harmless_path")
        sampled = sampled.unionByName(first.limit(max_findings))
    labelled = stored(sampled.select("label", *FEATURES), "labelled_findings")
    kinds = labelled.agg(F.min("label").alias("low"), F.max("label").alias("high")).first()
    if kinds.low == kinds.high:
        scored = described.withColumn("score", F.lit(1.0 if kinds.low is None else kinds.low))
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=5, labelCol="label", featuresCol="features")
        model = forest.fit(assembler.transform(labelled))
        judged = model.transform(assembler.transform(described))
        scored = judged.withColumn("score", vector_to_array("probability")[1])
    out = ["doc_id", "text_key", "start", F.length("candidate").alias("length"), "candidate", "score"]
    return scored.select(*out, (F.col("score") >= threshold).alias("is_secret"))


def redact(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", mask: str = "[secret]", **how) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other rows and columns unchanged.

    A string that is a secret in one place is masked all over the text. One
    that is shorter than a key is left alone inside longer words.
    """
    key, other, found = (free_name(docs, n) for n in ("text_key", "secret_doc", "secrets"))
    secrets = (
        scan(docs, doc_id=doc_id, text=text, **how).filter("is_secret")
        .groupBy(F.col("text_key").alias(key), F.col("doc_id").alias(other))
        .agg(F.sort_array(F.collect_set(F.struct(F.length("candidate").alias("n"), "candidate")), asc=False).alias(found))
    )
    secrets = stored(secrets, "secrets")
    keyed = docs.withColumn(key, F.xxhash64(text))
    maybe, clean_docs = split_by_keys(keyed, F.xxhash64(key, doc_id), secrets, F.xxhash64(key, other))
    same = (maybe[key] == secrets[key]) & maybe[doc_id].eqNullSafe(secrets[other])

    def exactly(secret: Column) -> Column:
        quoted = F.concat(F.lit(r"\Q"), F.replace(secret["candidate"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])"))
        return F.when(secret["n"] < 16, alone).otherwise(quoted)

    any_secret = F.array_join(F.transform(found, exactly), "|")
    clean = F.regexp_replace(text, any_secret, F.lit(re.sub(r"([\\$])", r"\\\1", mask)))
    masked = maybe.join(secrets, same, "left").withColumn(text, F.when(F.col(found).isNull(), F.col(text)).otherwise(clean))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return masked.select(*columns).unionByName(clean_docs.select(*columns))
