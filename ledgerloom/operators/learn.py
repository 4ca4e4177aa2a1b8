"""Classifiers trained on the model's own labels.

Bank text loses spaces and gets cut, so text features are hashed character
3-grams of the normalised description (plus word tokens); numeric features
are the amount's sign and log size, and for income a recurrence count of the
same payer stem within the user. A logistic regression is trained and applied
where the rows are; only its weights, whose number is fixed, travel. The
hold-out split is a hash of the row key, so it is stable.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.period import utc_date
from ..functions.text import WS_CHARS, no_space_upper
from ..session import new_work_dir
from .ledger import KEY, RISK_FLAGS, SOURCE_TYPES, once

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the library

NO_FLAG = "none"

GRAM_BITS, WORD_BITS = 14, 12
TEXT_FEATURES = (1 << GRAM_BITS) + (1 << WORD_BITS)
SPACES = np.array([ord(c) for c in WS_CHARS], np.uint64)
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)  # odd multipliers, one for each place
POWERS = np.array([pow(0x100000001B3, k + 1, 1 << 64) for k in range(64)], np.uint64)  # one for each letter of a word

STEP_ROWS = 256  # rows that one step of the training looks at
RATE, PENALTY = 0.3, 1e-6
MAX_ROUNDS, LEAST_GAIN = 5, 0.05
PIECES = 32  # the weights are averaged in so many pieces


def holdout(fraction_pct: int = 20):
    """True for the stable test share of rows (by a hash of the key)."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in KEY]), F.lit(100)) < fraction_pct


def _text_features(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed 3-grams and words of capital texts: row and number of each feature, in order of rows, and the features per row."""
    codes = np.frombuffer("\n".join(texts.str.replace("\n", " ")).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    row = np.cumsum(codes == 10)
    dense = ~np.isin(codes, SPACES)
    c, r = codes[dense], row[dense]
    whole = r[2:] == r[:-2]
    grams = ((c[:-2] * MIX[0] + c[1:-1] * MIX[1] + c[2:] * MIX[2]) * MIX[0] >> np.uint64(64 - GRAM_BITS))[whole]
    letter = (codes >= 65) & (codes <= 90)
    starts = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
    c, r = codes[letter], row[starts]
    first = np.cumsum(letter)[starts] - 1
    place = np.arange(len(c)) - np.repeat(first, np.diff(np.append(first, len(c))))
    words = np.add.reduceat(c * POWERS[place % len(POWERS)], first) if len(first) else c
    words = (words * MIX[0] >> np.uint64(64 - WORD_BITS)) + np.uint64(1 << GRAM_BITS)
    rows, features = np.concatenate([row[dense][2:][whole], r]), np.concatenate([grams, words]).astype(np.int64)
    order = np.argsort(rows, kind="stable")
    return rows[order], features[order], np.bincount(rows, minlength=len(texts))


class _Rows:
    """A batch of rows as features: those of the text weigh the same and have length 1 together, numbers are standardised."""

    def __init__(self, texts: pd.Series, numbers: np.ndarray, scale: np.ndarray):
        self.rows, self.features, self.sizes = _text_features(texts)
        self.ends = np.cumsum(self.sizes)
        self.numbers = np.column_stack([np.ones(len(texts)), (numbers - scale[0]) / scale[1]])

    def part(self, first: int, end: int) -> tuple[np.ndarray, ...]:
        begin, stop = self.ends[first] - self.sizes[first], self.ends[end - 1]
        rows = self.rows[begin:stop] - first
        return rows, self.features[begin:stop], 1 / np.sqrt(np.maximum(self.sizes[first:end], 1)), self.numbers[first:end]


def _probabilities(weights: np.ndarray, rows: np.ndarray, features: np.ndarray, length: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Each row's probability of every label (softmax)."""
    scores = numbers @ weights[TEXT_FEATURES:]
    if len(rows):
        begins = np.flatnonzero(np.diff(rows, prepend=-1))
        scores[rows[begins]] += np.add.reduceat(weights[features], begins) * length[rows[begins], None]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _learn(weights: np.ndarray, squares: np.ndarray, batch: _Rows, labels: np.ndarray) -> float:
    """Take the weights through a batch by AdaGrad steps, in place; returns the summed log loss met on the way."""
    loss, place, of_numbers = 0.0, np.zeros(TEXT_FEATURES, int), np.arange(TEXT_FEATURES, len(weights))
    for first in range(0, len(labels), STEP_ROWS):
        end = min(first + STEP_ROWS, len(labels))
        rows, features, length, numbers = batch.part(first, end)
        apart, given = _probabilities(weights, rows, features, length, numbers), (np.arange(end - first), labels[first:end])
        loss -= np.log(np.maximum(apart[given], 1e-12)).sum()
        apart[given] -= 1
        by_row = apart * length[:, None]
        met = np.flatnonzero(np.bincount(features, minlength=TEXT_FEATURES))  # only weights of these features move
        place[met] = np.arange(len(met))
        at, touched = place[features], np.concatenate([met, of_numbers])
        text = [np.bincount(at, column[rows], len(met)) for column in by_row.T]
        slope = np.concatenate([np.column_stack(text), numbers.T @ apart]) / (end - first) + PENALTY * weights[touched]
        squares[touched] += slope * slope
        weights[touched] -= RATE * slope / np.sqrt(squares[touched] + 1e-12)
    return loss


def _fit(train: DataFrame, numeric: list[str], labels: list[str], scale: np.ndarray) -> np.ndarray:
    """Weights of a multinomial logistic regression on all rows of ``train`` (text, label and numbers).

    In each round every task takes the shared weights through its rows once, and
    the tasks' weights are averaged by their rows. Rounds end when the loss
    hardly falls any more. A task holds one batch of rows at a time.
    """
    shape = (TEXT_FEATURES + 1 + len(numeric), len(labels))
    state, before = np.zeros((2, *shape)), np.inf
    numbers_of = {label: i for i, label in enumerate(labels)}

    for _ in range(MAX_ROUNDS):
        def learned(batches: Iterator[pd.DataFrame], state: np.ndarray = state) -> Iterator[pd.DataFrame]:
            (weights, squares), n, loss = state.copy(), 0, 0.0
            for pdf in batches:
                if len(pdf):
                    loss += _learn(weights, squares, _Rows(pdf["text"], pdf[numeric].to_numpy(float), scale),
                                   pdf["label"].map(numbers_of).to_numpy(int))
                    n += len(pdf)
            if n:
                pieces = np.array_split(np.concatenate([weights.ravel(), squares.ravel()]), PIECES)
                yield pd.DataFrame({"piece": range(PIECES), "n": n, "loss": loss, "state": pieces})

        def averaged(pdf: pd.DataFrame) -> pd.DataFrame:
            mean = sum(s * n for s, n in zip(pdf["state"], pdf["n"])) / pdf["n"].sum()
            return pd.DataFrame({"piece": pdf["piece"][:1], "loss": pdf["loss"].sum() / pdf["n"].sum(), "state": [mean]})

        pieces = (train.select("text", "label", *numeric).mapInPandas(learned, "piece int, n long, loss double, state array<double>")
                  .groupBy("piece").applyInPandas(averaged, "piece int, loss double, state array<double>").orderBy("piece").collect())
        state, loss = np.concatenate([p["state"] for p in pieces]).reshape(2, *shape), pieces[0]["loss"]
        if loss > before * (1 - LEAST_GAIN):
            break
        before = loss
    return state[0]


def _fit_predict(rows: DataFrame, label_col: str, numeric: list[str], labelled) -> DataFrame:
    """``rows`` with is_test, predicted and confidence, learned from the labelled rows that are not held out."""
    spark = rows.sparkSession
    x = rows.select(*[c for c in rows.columns if c not in (*numeric, label_col, "description_raw")], F.col(label_col).alias("label"),
                    F.upper(F.coalesce("description_raw", F.lit(""))).alias("text"), holdout().alias("is_test"),
                    F.coalesce(labelled, F.lit(False)).alias("labelled"),
                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric])
    # Written once, in an order that mixes users, as every round reads it again.
    out, order = new_work_dir(spark, "learned_labels"), F.xxhash64(*KEY)
    x.repartition(order).sortWithinPartitions(order).write.parquet(out)
    x = spark.read.schema(x.schema).parquet(out)
    train = x.where("labelled and not is_test")
    facts = train.agg(F.sort_array(F.collect_set("label")).alias("labels"), F.array(*map(F.mean, numeric)).alias("mean"),
                      F.array(*map(F.stddev_pop, numeric)).alias("spread")).first()
    labels = facts["labels"]
    if not labels:
        raise ValueError("no labelled rows to learn from")
    scale = np.array([facts["mean"], [s or 1.0 for s in facts["spread"]]])
    weights = _fit(train, numeric, labels, scale)

    @F.pandas_udf("predicted string, confidence double")
    def predict(text: pd.Series, *numbers: pd.Series) -> pd.DataFrame:
        batch = _Rows(text, np.column_stack(numbers), scale)
        p = _probabilities(weights, *batch.part(0, len(text)))
        return pd.DataFrame({"predicted": np.array(labels, object)[p.argmax(axis=1)], "confidence": p.max(axis=1)})

    return x.withColumn("p", predict("text", *numeric)).select("*", "p.*").drop("p")


def _numeric(df: DataFrame) -> DataFrame:
    a = F.col("amount").cast("double")
    return (df.withColumn("f_sign", F.coalesce(F.signum(a), F.lit(0.0)))
            .withColumn("f_logamt", F.coalesce(F.log1p(F.abs(a)), F.lit(0.0))))


def learn_source_type(ledger: DataFrame) -> DataFrame:
    """Predict source_type from raw text and amount sign, trained on rows whose
    given label is one of the twelve types (others are scored, not learned)."""
    x = _numeric(once(ledger, "amount", "description_raw", "source_type")).withColumn("label", F.col("source_type"))
    labelled = F.coalesce(F.col("label").isin(*SOURCE_TYPES), F.lit(False))
    p = _fit_predict(x, "label", ["f_sign", "f_logamt"], labelled)
    return p.select(*KEY, F.col("source_type").alias("given"), "predicted", "confidence", "is_test")


def learn_risk_flag(ledger: DataFrame) -> DataFrame:
    """Predict risk_flag (or none) from text, amount, timing and per-user
    context; trained on rows with a known flag or none."""
    x = _numeric(once(ledger, "timestamp", "amount", "description_raw", "risk_flag"))
    hour = F.hour(F.timestamp_micros(F.pmod(F.unix_micros("timestamp"), F.lit(86_400_000_000))))
    x = x.withColumn("f_hour", F.coalesce(hour.cast("double"), F.lit(-1.0)))
    per_user = x.groupBy("user_id").agg(F.log1p(F.count("*")).alias("f_user_rows"),
                                        F.log1p(F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0))
                                                .cast("double")).alias("f_user_in"))
    per_day = (x.groupBy("user_id", utc_date("timestamp").alias("__d"))
               .agg(F.count("*").alias("__n")).groupBy("user_id").agg(F.max("__n").alias("__maxday")))
    x = x.join(per_user, "user_id", "left").join(per_day, "user_id", "left") \
        .withColumn("f_user_maxday", F.log1p(F.coalesce("__maxday", F.lit(0))).cast("double"))
    x = x.withColumn("label", F.coalesce(F.col("risk_flag"), F.lit(NO_FLAG)))
    labelled = F.col("label").isin(*RISK_FLAGS, NO_FLAG)
    p = _fit_predict(x, "label", ["f_sign", "f_logamt", "f_hour", "f_user_rows", "f_user_in", "f_user_maxday"], labelled)
    return p.select(*KEY, F.col("label").alias("given"), "predicted", "confidence", "is_test")


def learn_income_flag(ledger: DataFrame) -> DataFrame:
    """Predict is_income for every credit from text, amount and how often the
    same payer stem recurs in the user's credits; trained on labelled credits."""
    x = _numeric(once(ledger, "amount", "description_raw", "is_income").filter(F.col("amount") > 0))
    stem = F.coalesce(F.regexp_replace(no_space_upper("description_raw"), r"[^A-Z]", ""), F.lit(""))
    x = x.withColumn("__stem", stem)
    rec = x.groupBy("user_id", "__stem").agg(F.count("*").alias("__rec"))
    x = x.join(rec, ["user_id", "__stem"], "left").withColumn(
        "f_recur", F.coalesce(F.log1p(F.col("__rec")).cast("double"), F.lit(0.0)))
    x = x.withColumn("label", F.col("is_income").cast("string"))
    p = _fit_predict(x, "label", ["f_logamt", "f_recur"], F.col("label").isNotNull())
    return p.select(*KEY, F.col("is_income").alias("given"), (F.col("predicted") == "true").alias("predicted"),
                    "confidence", "is_test")


def holdout_accuracy(pred: DataFrame) -> DataFrame:
    """Accuracy on held-out rows with a known label, beside the majority-class rate."""
    t = pred.filter(F.col("is_test") & F.col("given").isNotNull()).withColumn("g", F.col("given").cast("string"))
    acc = t.agg(F.avg((F.col("g") == F.col("predicted").cast("string")).cast("double")).alias("accuracy"),
                F.count("*").alias("n_test"))
    major = t.groupBy("g").count().agg(F.max("count").alias("m"))
    return acc.join(major, how="inner").select("accuracy", "n_test", (F.col("m") / F.col("n_test")).alias("majority_rate"))
