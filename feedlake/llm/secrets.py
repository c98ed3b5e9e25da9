"""Finding credentials in texts and removing false positives with a random forest.

Candidates are long runs of credential characters and, after a word such as "password", values
of any length and any printable signs. Each is described by its length, its
changes between letter cases and digits, how much of it common letter groups cover, the
path it may stand in and the words around it. A random forest trained on labelled findings
then tells credentials from identifiers, checksums and numbers. Everything is a column
expression or a Spark ML stage, so no Python runs on executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.store import checkpointed

LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?![A-Za-z0-9+/_-])"
# Words that name a credential.
NAMING = r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|private|secret|access)[_ -]?key|auth|credential)"
# A value after such a word ends at a quote or space, without the punctuation before it.
NAMED = rf"""(?<={NAMING}[^\w/.-]{{1,6}})[!-~&&[^"'`=:>,;\[\](){{}}]][!-~&&[^"'`]]*?(?=[.,;:)\]}}>]*(?:[^!-~]|["'`]|$))"""
AROUND = 24  # characters on either side
# Letter groups that are frequent in words and rare in random strings.
COMMON = "ing|ion|ent|the|and|tio|ter|est|ate|ers|sch|ich|ein|che|der|ung|que|les|men|ado|con|par|com|pro|www"
NAMES = NAMING + r"\W{0,6}$"
# Words that name something that only looks like a credential.
HARMLESS = r"(?i)(?:commit|sha\d*|md5|checksum|digest|etag|uuid|revision|build|order|phone|card)\W{0,6}$"
FEATURES = ["length", "changes", "digits", "upper", "hex", "covered", "in_path", "named", "harmless", "quoted", "assigned"]
#: Labelled findings that training reads at most, half of each label.
TRAINED = 20_000


def _count(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("double")


def findings(docs: DataFrame) -> DataFrame:
    """Every candidate in ``docs`` (``doc_id``, ``text``) with its place, surroundings and features.

    Returns ``doc_id, start, value, before, after`` and the columns of ``FEATURES``. A null or
    empty text has none; repeated rows are kept; other columns are ignored.
    """
    text = docs.select("doc_id", "text", F.col("text").rlike(NAMING + r"[^\w/.-]").alias("naming"))
    # Looking back for a naming word at every place is slow, so only texts that have one are read that way.
    either = lambda read: F.when(F.col("naming"), read(f"{NAMED}|{LONG}")).otherwise(read(LONG))
    found = text.filter(F.col("naming") | F.col("text").rlike(LONG)).select(
        "doc_id", either(lambda p: F.split("text", p, -1)).alias("between"), either(lambda p: F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias("values"))
    between, values = F.col("between"), F.col("values")
    parts = found.select("doc_id", F.explode(F.arrays_zip(values.alias("value"), F.slice(between, F.lit(1), F.size(values)).alias("before"),
        F.slice(between, F.lit(2), F.size(values)).alias("after"), _starts(between, values).alias("start"))).alias("x")).select("doc_id", "x.*")
    cut = parts.select("doc_id", F.col("start").cast("long").alias("start"), "value", F.expr(f"right(before, {AROUND})").alias("before"), F.expr(f"left(after, {AROUND})").alias("after"))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "."), "[A-Z]+", ","), "[0-9]+", "#")
    n = F.length("value").cast("double")
    return cut.select(
        "*", n.alias("length"), (F.length(kinds) / n).alias("changes"), (_count(F.col("value"), "[0-9]") / n).alias("digits"),
        (_count(F.col("value"), "[A-Z]") / n).alias("upper"), (_count(F.col("value"), "[0-9a-f]") / n).alias("hex"),
        (_count(F.lower("value"), COMMON) / n).alias("covered"), F.concat("before", "value").rlike(r"\w/[\w/.-]*$").cast("double").alias("in_path"),
        F.col("before").rlike(NAMES).cast("double").alias("named"), F.col("before").rlike(HARMLESS).cast("double").alias("harmless"),
        F.col("before").rlike("[\"'`]$").cast("double").alias("quoted"), F.col("before").rlike("[=:]\\s*[\"'`]?$").cast("double").alias("assigned"))


def _starts(between: Column, values: Column) -> Column:
    """Where each value begins: the lengths of all that comes before it, summed up."""
    lengths = F.zip_with(F.slice(between, 1, F.size(values)), values, lambda b, v: F.struct(F.length(b).alias("b"), F.length(v).alias("v")))
    return F.aggregate(lengths, F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("all")), lambda s, x: F.struct(
        (s["end"] + x["b"] + x["v"]).alias("end"), F.concat(s["all"], F.array(s["end"] + x["b"])).alias("all")), lambda s: s["all"])


def fit(labelled: DataFrame, trained: int = TRAINED) -> PipelineModel | None:
    """Train on ``labelled``: the columns of ``findings`` and ``secret`` (1 or 0). At most ``trained`` rows are used.

    Without rows of both kinds nothing can be learned, and there is no model.
    """
    order = F.xxhash64("value", "before")
    rows = checkpointed(labelled.select(*FEATURES, F.col("secret").cast("double").alias("secret"), order.alias("o")))
    some = rows.filter("secret = 1").orderBy("o").limit(trained // 2).unionAll(rows.filter("secret = 0").orderBy("o").limit(trained // 2))
    if rows.select("secret").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=40, maxDepth=8, seed=17)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(some)


def scan(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """:func:`judged` for every candidate in ``docs``."""
    return judged(findings(docs), model)


def judged(found: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Each of ``found`` (rows of :func:`findings`) with the ``score`` that it is a credential, and ``secret``, whether it is likelier than not.

    Without a model no finding can be ruled out: all scores are 1.
    """
    if model is None:
        return found.select("doc_id", "start", "value", F.lit(1.0).alias("score"), F.lit(True).alias("secret"))
    score = vector_to_array("probability")[1]
    return model.transform(found).select("doc_id", "start", "value", score.alias("score"), (score >= 0.5).alias("secret"))
