"""Toxicity of texts by logistic regression over hashed words, word pairs and word stems.

The model is fitted by follow-the-regularised-leader steps: every coordinate has its own
learning rate, and a lasso penalty keeps a coordinate at zero until enough texts speak for it.
What is left is a few hundred weights, which are broadcast to score a corpus in one scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.words import mix, text_blocks, word_hashes
from eventlens.sources.staging import stage_table

BITS = 20  # 2**20 coordinates, so dense weights take 8 MB at most
TRAINING_ROWS = 10_000  # labelled texts that the model is fitted on, at most
PASSES = 2
RATE, SMOOTHING, LASSO, RIDGE = 1.0, 1.0, 4.0, 0.1
GAPS = (1, 2, 3)  # word pairs: neighbours, and those with one or two words between them
STEM = 5  # bytes of a word that make its stem

# Words are parted at white space and at every ASCII character but letters and digits.
_PARTED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def _stem_hashes(texts: list[bytes]) -> np.ndarray:
    """Hashes of the first bytes of all words, in the order of the words."""
    data = np.frombuffer(b" ".join(texts), np.uint8)
    place = np.arange(len(data))
    last_space = np.maximum.accumulate(np.where(data == 32, place, -1)) if len(data) else place
    return word_hashes([data[place - last_space <= STEM].tobytes()], fold_case=True)[0]


def text_features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, the text and the coordinate of every one that stands in `texts`, repeats included."""
    parted = [t.translate(_PARTED) for t in texts]
    words, begins = word_hashes(parted, fold_case=True)
    text = np.repeat(np.arange(len(texts)), np.diff(begins))
    coordinate = lambda h: (h >> np.uint64(64 - BITS)).astype(np.int64)
    yield text, coordinate(words)
    yield text, coordinate(mix(_stem_hashes(parted) + np.uint64(1)))
    for gap in GAPS:
        together = text[:-gap] == text[gap:]
        pairs = mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])
        yield text[:-gap][together], coordinate(pairs[together])


def _distinct(text: np.ndarray, coordinate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(text << BITS | coordinate)
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


@dataclass
class Leader:
    """Follow-the-regularised-leader state: sums of gradients and of their squares; the last coordinate is the intercept."""
    gradients: np.ndarray = field(default_factory=lambda: np.zeros((1 << BITS) + 1))
    squares: np.ndarray = field(default_factory=lambda: np.zeros((1 << BITS) + 1))

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.gradients[at]
        lasso = np.full(len(z), LASSO)
        lasso[-1] = 0.0  # callers put the intercept last
        shrunk = np.sign(z) * np.maximum(np.abs(z) - lasso, 0.0)
        return -shrunk / ((SMOOTHING + np.sqrt(self.squares[at])) / RATE + RIDGE)

    def learn(self, coordinates: np.ndarray, label: float) -> None:
        """One step on a text that has the features at `coordinates`."""
        at = np.append(coordinates, 1 << BITS)
        weights = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        squares = self.squares[at]
        self.gradients[at] += gradient - (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / RATE * weights
        self.squares[at] += gradient**2


@dataclass(frozen=True)
class ToxicityModel:
    """Weights other than zero with their coordinates; a text's score is the logistic function of the sum of its own."""
    coordinates: tuple[int, ...]
    weights: tuple[float, ...]
    intercept: float

    def table(self) -> np.ndarray:
        weights = np.zeros(1 << BITS)
        weights[list(self.coordinates)] = self.weights
        return weights


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches, "text"):
        kinds = list(text_features(texts))
        text, coordinate = _distinct(*(np.concatenate(part) for part in zip(*kinds)))
        ends = np.searchsorted(text, np.arange(len(texts) + 1))
        found = [coordinate[a:b].astype("<i4").tobytes() for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([rows.column("draw"), rows.column("label"), pa.array(found, pa.binary())], ["draw", "label", "features"])


def _follow_leader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learn from the texts as they come; memory holds the model and one batch."""
    leader = Leader()
    for batch in batches:
        for label, features in zip(batch.column("label").to_pylist(), batch.column("features").to_pylist()):
            leader.learn(np.frombuffer(features, "<i4"), label)
    weights = leader.weights(slice(None))
    kept = np.flatnonzero(weights[:-1])
    yield pa.RecordBatch.from_pydict({"coordinates": [kept.tolist()], "weights": [weights[kept].tolist()], "intercept": [float(weights[-1])]})


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = TRAINING_ROWS, seed: int = 1) -> ToxicityModel:
    """Fit the weights to texts labelled 1 (toxic) or 0.

    At most `most` rows are used, those with the smallest hashes of their ids, and one task
    learns from them in that order, twice. Rows without a label are left out. With one kind of
    label the model gives every text that label; without any, every score is 0.5.
    """
    rows = labelled.filter(F.col(label_col).isNotNull())
    rows = rows.select(F.xxhash64(id_col, F.lit(seed)).alias("draw"), F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    first = rows.select("draw", "label").orderBy("draw").limit(most + 1).agg(F.count("*"), F.max("draw")).first()
    if first[0] > most:
        rows = rows.filter(F.col("draw") < first[1])
    features = stage_table(rows.mapInArrow(_training_features, "draw long, label double, features binary"), "toxicity_features")
    n, toxic = features.agg(F.count("*"), F.sum("label")).first()
    if not n or toxic in (0, n):
        return ToxicityModel((), (), 0.0 if not n else 20.0 if toxic else -20.0)
    passes = features.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(PASSES))))
    ordered = passes.repartition(1).sortWithinPartitions("pass", "draw", "features", "label").select("label", "features")
    model = ordered.mapInArrow(_follow_leader, "coordinates array<long>, weights array<double>, intercept double").first()
    return ToxicityModel(tuple(model.coordinates), tuple(model.weights), model.intercept)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Score between 0 and 1 of a whole text; null counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = sent.value.table()
        for array in texts:
            scores = [np.zeros(0)]
            for _, block in text_blocks([pa.RecordBatch.from_arrays([array], ["text"])], "text"):
                weighty = [(text[hit], at[hit]) for text, at in text_features(block) for hit in [np.flatnonzero(weights[at])]]
                text, at = _distinct(*(np.concatenate(part) for part in zip(*weighty)))
                total = np.bincount(text, weights[at], len(block)) + sent.value.intercept
                scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            yield pa.array(np.concatenate(scores))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """One row for each row of docs: doc (a struct of its columns) and score, higher for more toxic texts.

    Whole texts are read. A feature counts once however often it stands in a text. A null
    text is scored like an empty one. An empty table gives an empty result.
    """
    return docs.select(F.struct("*").alias("doc"), toxicity_score(docs.sparkSession, model, F.col(text_col)).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy: one in five, by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every row of `documents`, and the label it predicts, learnt from `labels` that are not held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    train = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    model = fit_toxicity(docs.select("doc_id", "text").join(train, "doc_id"))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    doc_id = F.col("doc")["doc_id"]
    return scored.select(doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
