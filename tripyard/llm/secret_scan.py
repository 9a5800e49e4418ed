"""Secret scans whose false positives a random forest removes.

A candidate is a run of 16 or more key characters with a digit in it or a known
key prefix before it, or any value of four or more characters that a secret word and an
assignment sign introduce.  Its length, changes of character class, coverage by words of the corpus, path-like
surroundings and neighbouring words decide, by a forest trained on labelled
findings, whether it is a secret.  Everything runs on DataFrame expressions and
Spark's own trees; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.session import scratch_path

KEY_PREFIX = r"(?:A[KS]IA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abeprs]-|[sr]k_live_|sk-|npm_|hf_)"
#: The short lookbehinds spare most places the long one.
ASSIGNED = (r"(?<=[=:\s\"'`])(?<=[=:]\s{0,3}[\"'`]?)"
            r"(?<=(?i:key|key_id|token|secret|password|passwd|pwd|auth|bearer|credentials?)[\"'`]?\s{0,3}[=:]\s{0,3}[\"'`]?)")
CANDIDATE = (r"(?<![A-Za-z0-9+/_\-])(?:(?=[A-Za-z+/_\-]*+[0-9])[A-Za-z0-9+/_\-]{16,}+={0,2}"
             rf"|{KEY_PREFIX}[A-Za-z0-9+/_\-]{{16,}}+={{0,2}})"
             rf"|{ASSIGNED}[^\s\"'`<>,;=:]{{4,}}+")
CLASS_CHANGE = (r"(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])")
SECRET_WORDS = r"(?i)\b(api|access|private)?[ _-]?(key|token|secret|password|passwd|pwd|auth|bearer|credentials?)\b"
HARMLESS_WORDS = r"(?i)\b(commit|revision|sha\d*|md5|checksum|digest|uuid|guid|etag|build|version|order|invoice)\b"
CONTEXT_CHARS = 32
TRAINING_FINDINGS = 20_000
FEATURES = ["length", "class_changes", "distinct_chars", "word_coverage", "is_path", "after_path",
            "is_assigned", "is_quoted", "near_secret_word", "near_harmless_word"]


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared scratch folder, for steps that read them several times."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: ``doc_id``, ``finding_no``, ``start`` (in characters), ``before``, ``candidate``, ``after``."""
    found = (docs.select("doc_id", "text").where(F.col("text").rlike(CANDIDATE))
             .withColumn("row", F.monotonically_increasing_id())
             .select("row", "doc_id", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
                     F.split("text", CANDIDATE, -1).alias("between"))
             .select("row", "doc_id", "between", F.posexplode("found").alias("finding_no", "candidate")))
    before, after = F.get("between", F.col("finding_no")), F.get("between", F.col("finding_no") + 1)
    so_far = Window.partitionBy("row").orderBy("finding_no")
    return (found.select("row", "doc_id", "finding_no", "candidate", F.char_length(before).alias("gap"),
                         F.right(before, F.lit(CONTEXT_CHARS)).alias("before"), F.left(after, F.lit(8)).alias("after"))
            .withColumn("start", F.sum(F.col("gap") + F.char_length("candidate")).over(so_far) - F.char_length("candidate"))
            .select("doc_id", "finding_no", "start", "before", "candidate", "after"))


def _letter_runs(candidate: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(candidate), F.lit("[a-z]{3,}"), F.lit(0)))


def corpus_words(docs: DataFrame) -> DataFrame:
    """The dictionary: every word of three or more letters once, stored for training and scanning alike.

    Candidates are left out, as they would find themselves.
    """
    words = F.split(F.lower(F.regexp_replace("text", CANDIDATE, " ")), "[^a-z]+")
    found = docs.select(F.explode(F.array_distinct(words)).alias("word")).where(F.char_length("word") > 2).distinct()
    return _stored(found, "corpus_words")


def word_coverage(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with ``word_coverage``: the share of a candidate's characters in words of the dictionary."""
    covered = (found.select("candidate").distinct()
               .select("candidate", F.explode(_letter_runs(F.col("candidate"))).alias("word"))
               .join(words, "word").groupBy("candidate").agg(F.sum(F.char_length("word")).alias("letters")))
    return (found.join(covered, "candidate", "left")
            .withColumn("word_coverage", F.coalesce(F.col("letters"), F.lit(0)) / F.char_length("candidate")).drop("letters"))


def with_features(found: DataFrame) -> DataFrame:
    """Add the features that a finding's own text and surroundings give; ``word_coverage`` must be there."""
    text, before = F.col("candidate"), F.coalesce("before", F.lit(""))
    length = F.char_length(text)
    flag = lambda c: c.cast("double")
    return found.withColumns({
        "length": length.cast("double"),
        "class_changes": F.regexp_count(text, F.lit(CLASS_CHANGE)) / length,
        "distinct_chars": F.size(F.array_distinct(F.split(text, ""))) / length,
        "is_path": F.regexp_count(text, F.lit("[/_-]")) / length,
        "after_path": flag(before.rlike(r"(://\S*|[./@#?&])$")),
        "is_assigned": flag(before.rlike(r"[=:]\s*[\"']?$")),
        "is_quoted": flag(before.rlike(r"[\"'`]$")),
        "near_secret_word": flag(before.rlike(SECRET_WORDS)),
        "near_harmless_word": flag(before.rlike(HARMLESS_WORDS)),
    })


def train(findings: DataFrame, words: DataFrame, rows: int = TRAINING_FINDINGS, seed: int = 5) -> PipelineModel | None:
    """Fit the forest on at most ``rows`` labelled findings; None if there are none.

    ``findings`` has ``before``, ``candidate`` and ``is_secret`` (1 or 0); rows
    with a null candidate or label are not labelled.  ``words`` is the dictionary
    from :func:`corpus_words`.
    """
    labelled = _stored(findings.select("before", "candidate", F.col("is_secret").cast("double").alias("is_secret"))
                       .dropna(subset=["candidate", "is_secret"]).orderBy(F.xxhash64("candidate", "before")).limit(rows), "findings")
    if labelled.isEmpty():
        return None
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=24, maxDepth=6, seed=seed,
                                    featureSubsetStrategy="sqrt")
    examples = _stored(with_features(word_coverage(labelled, words)), "finding_features")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(examples)


def scan(docs: DataFrame, model: PipelineModel | None, words: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every candidate of ``docs`` with its ``probability`` and the verdict ``is_secret``; null without a model.

    The secret itself is not returned, only its place, length and digest.  Null
    and empty texts have no candidates; rows of repeated documents are scanned
    like any other.
    """
    found = with_features(word_coverage(_stored(candidates(docs), "candidates"), words))
    probability = vector_to_array("probability")[1] if model else F.lit(None).cast("double")
    return (model.transform(found) if model else found).select(
        "doc_id", "finding_no", "start", F.char_length("candidate").alias("length"),
        F.sha2("candidate", 256).alias("candidate_sha256"), probability.alias("probability"),
        (probability >= threshold).alias("is_secret"))
