"""Text quality by a sparse ensemble of rules.

Statistics of each text are plain column expressions. Boosted trees find where labelled texts
divide by them; every path from a root is a rule, a conjunction of limits on statistics. A
logistic model with a lasso penalty keeps the few rules that matter and weighs
them. The result is compiled back into one column expression, so scoring a corpus is a scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.staging import stage_table

TRAINING_ROWS = 20_000  # labelled texts that the model is fitted on, at most
TREES, DEPTH = 12, 3
PENALTY = 0.002


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; an empty or null text has 0 in all."""
    t = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(t, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def measure(v: Column) -> Column:
        text, words = v["text"], v["words"]
        n_chars, n_words = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))
        share = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / n_chars
        ends = F.length(F.regexp_replace(text, r"[^.?!]+", ""))
        return F.struct(
            F.size(words).cast("double").alias("words"),
            (F.length(text) / n_words).alias("word_length"),
            (F.size(F.array_distinct(words)) / F.sqrt(n_words)).alias("vocabulary"),
            (F.size(F.array_distinct(words)) / n_words).alias("distinct_words"),
            share(r"[^\p{Lu}]+").alias("capitals"),
            share(r"[^0-9]+").alias("digits"),
            share(r"[\p{L}\p{N}\s]+").alias("marks"),
            share(r"[^|#$%&*<>{}=_~^\\]+").alias("symbols"),
            share(r"[^\n]+").alias("line_breaks"),
            (ends / n_words).alias("sentence_ends"))

    names = ["words", "word_length", "vocabulary", "distinct_words", "capitals", "digits", "marks", "symbols", "line_breaks", "sentence_ends"]
    # The one-element array makes text and words variables, so each is worked out once.
    found = F.transform(F.array(F.struct(t.alias("text"), words.alias("words"))), measure)[0]
    return {"statistics": found, **{name: F.col("statistics")[name] for name in names}}


@dataclass(frozen=True)
class Rule:
    """Limits on statistics that hold together, as (name, above, value), and the weight of the rule."""
    limits: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, (F.col(name) > value if above else F.col(name) <= value for name, above, value in self.limits))


@dataclass(frozen=True)
class QualityModel:
    """Rules with their weights; a text's score is the logistic function of their sum."""
    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        """Score between 0 and 1 from columns that text_statistics names."""
        total = reduce(lambda a, b: a + b, (F.when(r.column(), r.weight).otherwise(0.0) for r in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_paths(node, names: list[str], limits: tuple = ()) -> set[tuple]:
    """Limits on the way to every node below the root of a fitted tree."""
    paths = {tuple(sorted(limits))} if limits else set()
    if node.subtreeDepth():
        name, value = names[node.split().featureIndex()], node.split().threshold()
        paths |= tree_paths(node.leftChild(), names, (*limits, (name, False, value)))
        paths |= tree_paths(node.rightChild(), names, (*limits, (name, True, value)))
    return paths


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs as a struct `doc`, and the statistics of each text."""
    found = text_statistics(F.col(text_col))
    rows = docs.select(F.struct("*").alias("doc"), found.pop("statistics").alias("statistics"))
    return rows.select("doc", *(c.alias(name) for name, c in found.items()))


def fit_quality(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = TRAINING_ROWS, seed: int = 1) -> QualityModel:
    """Fit the rules to texts labelled 1 (good) or 0.

    At most `most` rows are used, drawn by hashes of their ids. Rows without a label are
    left out. With one kind of label the model has no rules and gives every text that label;
    without any, every score is 0.5.
    """
    rows = labelled.filter(F.col(label_col).isNotNull())
    rows = rows.select(F.xxhash64(id_col, F.lit(seed)).alias("draw"), F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    share = min(1.0, 1.1 * most / max(1, rows.count()))
    drawn = with_statistics(rows.filter(F.pmod("draw", F.lit(1 << 30)) < share * (1 << 30)))
    names = drawn.columns[1:]
    chosen = stage_table(drawn.select("doc.draw", "doc.label", *names).orderBy("draw", "label", *names).limit(most).drop("draw"), "training_statistics").coalesce(4).cache()
    n, good = chosen.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return QualityModel((), 0.0 if not n else 20.0 if good else -20.0)

    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(chosen)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(vectors)
    paths = sorted(set().union(*(tree_paths(t._call_java("rootNode"), names) for t in trees.trees)))
    rules = [Rule(p) for p in paths]
    fired = chosen.select("label", *(r.column().cast("double").alias(f"rule{i}") for i, r in enumerate(rules)))
    fired = VectorAssembler(inputCols=fired.columns[1:], outputCol="features").transform(fired).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=100).fit(fired)
    chosen.unpersist()
    weights = lasso.coefficients.toArray().tolist()
    return QualityModel(tuple(Rule(r.limits, w) for r, w in zip(rules, weights) if w), float(lasso.intercept))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """One row for each row of docs: doc (a struct of its columns) and score, higher for better texts.

    Whole texts are read. A null text is scored like an empty one. An empty table gives an empty result.
    """
    return with_statistics(docs, text_col).select("doc", model.score().alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy: one in three, by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """The model fitted to `labels` of `documents` that are not held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    train = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return fit_quality(docs.select("doc_id", "text").join(train, "doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every row of `documents`, and the label it predicts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, data_dir))
    doc_id = F.col("doc")["doc_id"]
    return scored.select(doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
