"""A quality classifier that learns from rules of thumb instead of labelled documents.

Overlapping heuristic labellers vote on every document: sound, junk, or no opinion.
Expectation maximisation over the counts of all vote patterns estimates how far each labeller can be
trusted, which gives every pattern a posterior probability of being sound. These
posteriors then train a linear scorer on hashed features of the text, which also judges
documents on which the labellers are silent or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hashed features of a text.
WIDTH = 2048
PIECE = 1 << 20
#: Documents that score less are rejected; below one half, as losing a sound document costs more.
KEEP = 0.4
#: Frequent short words of English, French, German and Spanish prose.
COMMON = frozenset(
    (
        "the of and to in a is that it was for on with as at by an be this "
        "le la les de des du et en un une est que qui dans pour pas au sur "
        "der die das und ein eine ist von zu den mit im nicht auf für es dem "
        "el los las del y por con se su para al lo como"
    )
    .encode()
    .split()
)
#: Letters, digits, blanks and line ends are a class each; every other ASCII character is one of its own.
CLASSES = np.arange(256, dtype=np.int64)
CLASSES[[*range(97, 123), *range(128, 256)]] = ord("a")
CLASSES[65:91] = ord("A")
CLASSES[48:58] = ord("0")
SYMBOLS = np.isin(np.arange(256), [*b"#$%&*!|<>{}[]=~^_\\@+"])


@dataclass
class Traits:
    """What the labellers look at; shares lie between 0 and 1."""

    words: int
    upper: float
    symbols: float
    repeats: float
    distinct: float
    common: float
    stops: float


def traits(text: bytes) -> Traits:
    """The traits of a UTF-8 text; of an empty text all are zero."""
    words = text.split()
    n = max(1, len(words))
    counts = np.zeros(256, np.int64)
    for at in range(0, len(text), PIECE):
        counts += np.bincount(np.frombuffer(text, np.uint8, min(PIECE, len(text) - at), at), minlength=256)
    upper = counts[65:91].sum()
    return Traits(
        len(words),
        upper / max(1, upper + counts[97:123].sum() + counts[128:].sum()),
        counts[SYMBOLS].sum() / max(1, len(text)),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(words)) / n,
        sum(map(COMMON.__contains__, words)) / n,
        (counts[46] + counts[63] + counts[33]) / n,
    )


def class_runs(text: bytes) -> np.ndarray:
    """How often each hashed sequence of three character classes comes, runs of one class taken as one."""
    runs = np.zeros(WIDTH)
    for at in range(0, len(text), PIECE):
        kinds = CLASSES[np.frombuffer(text, np.uint8, min(PIECE, len(text) - at), at)]
        kinds = kinds[np.flatnonzero(np.diff(kinds, prepend=0))]
        if len(kinds) > 2:
            mixed = (kinds[:-2] * 16127 + kinds[1:-1] * 251 + kinds[2:]) * 2654435761
            runs += np.bincount((mixed >> 12) % (WIDTH - 64), minlength=WIDTH)
    return runs


#: Each labeller says 1 for sound, -1 for junk and 0 for no opinion.
LABELLERS = (
    lambda t: -1 if t.upper > 0.5 else 1 if t.upper < 0.12 else 0,
    lambda t: -1 if t.symbols > 0.03 else 1 if t.symbols < 0.01 else 0,
    lambda t: -1 if t.repeats > 0.2 else 1 if t.repeats < 0.04 else 0,
    lambda t: 0 if t.words < 20 else -1 if t.common < 0.04 else 1 if t.common > 0.15 else 0,
    lambda t: 0 if t.words < 50 or t.words > 3000 else -1 if t.distinct < 0.1 else 1 if t.distinct > 0.3 else 0,
    lambda t: 0 if t.words < 30 else -1 if t.stops < 0.01 or t.stops > 0.6 else 1 if 0.03 < t.stops < 0.4 else 0,
)


def votes(text: bytes | None) -> int:
    """The labellers' votes as one number in base three; a null text counts as empty."""
    seen = traits(text or b"")
    return sum((label(seen) + 1) * 3**i for i, label in enumerate(LABELLERS))


def features(text: bytes | None) -> np.ndarray:
    """The hashed features of a text: runs of character classes, and its traits by size class."""
    seen, runs = traits(text or b""), class_runs(text or b"")
    runs = np.sqrt(runs / max(1.0, runs.sum()))
    for i, share in enumerate((seen.repeats, seen.distinct, seen.common, seen.upper)):
        runs[WIDTH - 64 + 16 * i + min(15, int(16 * share))] = 0.5
    return runs


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The probability of being sound for each vote pattern, and each labeller's estimated accuracy.

    Votes are taken as independent given the class, and silence as no evidence. Junk of one sort
    alarms few labellers, so the first guess is that a single vote for junk suffices.
    """
    given = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    against, voted = given == 0, given != 1
    sound = np.where(against.any(1), 0.1, 0.95)
    for _ in range(rounds):
        logs = []
        for weight, least, most in ((counts * (1 - sound), 0.2, 0.99), (counts * sound, 0.001, 0.1)):
            alarm = (weight @ against + 0.5) / (weight @ voted + 1)
            alarm = np.clip(alarm, least, most)  # an alarm always speaks for junk
            logs.append(np.log(weight.sum() + 1) + np.where(against, np.log(alarm), np.log(1 - alarm) * voted).sum(1))
        sound = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    right = np.where(against, 1 - sound[:, None], sound[:, None]) * voted
    return sound, (counts @ right) / np.maximum(1, counts @ voted)


def fit(rows: np.ndarray, sound: np.ndarray, rounds: int = 200, rate: float = 4.0) -> np.ndarray:
    """Weights, the bias last, of a logistic scorer trained on soft labels; both classes weigh the same.

    The last column of ``rows`` is one for every text.
    """
    weight = sound / max(1e-9, sound.sum()) + (1 - sound) / max(1e-9, (1 - sound).sum())
    weights, speed = np.zeros(rows.shape[1]), np.zeros(rows.shape[1])
    for _ in range(rounds):
        error = (1 / (1 + np.exp(-(rows @ weights.astype(np.float32)))) - sound) * weight
        speed = 0.9 * speed - rate * (error.astype(np.float32) @ rows / 2 + 1e-5 * weights)
        weights += speed
    return weights


def train(spark: SparkSession, texts: DataFrame, sample_rows: int = 4000, seed: int = 7) -> np.ndarray | None:
    """A scorer for ``texts`` (``text``, binary); None when there are none.

    Votes are counted over all texts. The scorer itself is fitted on at most about ``sample_rows``
    texts, drawn by a hash of their content so that reruns agree. Copies of a text are drawn once: however
    many rows share one, the sample stays small.
    """
    vote = F.pandas_udf(lambda s: pd.Series([votes(t) for t in s], dtype="int32"), "int")
    counted = texts.select(vote("text").alias("pattern")).groupBy("pattern").count().collect()
    if not counted:
        return None
    patterns, counts = np.array([tuple(r) for r in counted]).T
    sound, _ = posteriors(patterns, counts)
    known = dict(zip(patterns.tolist(), sound.tolist()))
    share = min(1.0, sample_rows / counts.sum())
    drawn = texts.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30)))
    drawn = drawn.select("text").distinct()

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [features(t).astype(np.float16).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"features": rows, "sound": [known[votes(t)] for t in batch["text"]]})

    labels, parts = [], []
    for row in drawn.mapInPandas(sample, "features binary, sound double").toLocalIterator():
        labels.append(row["sound"])
        parts.append(np.frombuffer(row["features"], np.float16))
    if not parts:
        return np.zeros(WIDTH + 1)
    rows = np.ones((len(parts), WIDTH + 1), np.float32)
    for i, part in enumerate(parts):
        rows[i, :-1] = part
    return fit(rows, np.array(labels))


def quality_scores(spark: SparkSession, docs: DataFrame, text_col: str = "text", sample_rows: int = 4000) -> DataFrame:
    """``docs`` with the column ``quality``, the probability that the text is sound prose, in place of one of that name.

    Every row gets a score, null and empty texts included. Equal texts get equal scores.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    weights = train(spark, docs.select(text.alias("text")), sample_rows)
    known = spark.sparkContext.broadcast(weights)

    def score(texts: pd.Series) -> pd.Series:
        w = known.value
        return pd.Series([1 / (1 + np.exp(-float(features(t) @ w[:-1] + w[-1]))) for t in texts], dtype="float64")

    return docs.withColumn("quality", F.pandas_udf(score, "double")(text) if weights is not None else F.lit(1.0))
