"""Scores texts for insults with a string-kernel support vector machine.

The kernel compares words by the letter triples they share in order, with gaps allowed and
weighted down (a subsequence kernel). An inserted letter only widens gaps, so ``idxiot`` stays close
to ``idiot``, and so do a stem's inflected forms. Characters that are no letters are left out of a
word, and single letters in a row count as a word.

Training compares words with a few landmark words (the Nyström method) and fits a linear
machine on these similarities. As the kernel is a sum over letter triples, the machine folds into
one weight per triple, and scoring a word needs no landmark.

Labels belong to texts, not to words. Training therefore alternates: it takes the most suspect
word of each toxic text as an example, fits the machine, and looks for the most suspect words
again (multiple-instance learning).
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import unused_column
from tallyframe.llm.encoding import WordMemo

# Single characters with one space between them, as in "i d i o t".
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
NO_LETTER = re.compile(r"[\W\d_]+")
ACCENTED = 12  # codes that the accented Latin letters share
OTHERS = 20  # codes that the letters from U+0100 on share, of whatever alphabet
SYMBOLS = 29 + ACCENTED + OTHERS  # a gap, 26 letters, the two ends of a word, accented and other letters
SPAN = 6  # characters that a triple may span
DECAY = 0.6  # weight of each character that a triple skips
WINDOW = 24  # longer words are compared by overlapping windows of this many characters


def words_of(text: str) -> set[str]:
    """The distinct words of a text, and its runs of single characters joined."""
    lowered = text.lower()
    found = set(lowered.split())
    found.update(run.replace(" ", "") for run in SPACED.findall(lowered))
    return found


def fold(word: str) -> str:
    """The letters of a lower-case ``word``. Those from U+0100 on become one of the capitals A to T, which it cannot hold."""
    word = NO_LETTER.sub("", word)
    if not word.isascii():
        word = "".join(c if c < "\u0100" else chr(ord("A") + ord(c) % OTHERS) for c in unicodedata.normalize("NFC", word))
    return word


def _codes() -> np.ndarray:
    """The symbol of each Latin-1 byte; the two characters after ``z`` stand for the ends of a word, capitals for other letters."""
    codes = np.zeros(256, np.int64)
    codes[ord("a") : ord("z") + 3] = np.arange(1, 29)
    codes[0xDF:] = 29 + np.arange(0x100 - 0xDF) % ACCENTED
    codes[ord("A") : ord("A") + OTHERS] = 29 + ACCENTED + np.arange(OTHERS)
    return codes


CODES = _codes()


@lru_cache(maxsize=None)
def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index triples i < j < k of a word that span at most SPAN characters, and their weights, of norm 1."""
    found = [(i, j, k) for i in range(length) for k in range(i + 2, min(length, i + SPAN)) for j in range(i + 1, k)]
    index = np.array(found, np.int64).reshape(-1, 3)
    weight = DECAY ** (index[:, 2] - index[:, 0] - 2.0)
    return index, (weight / max(1e-9, np.sqrt((weight**2).sum()))).astype(np.float32)


def _by_length(words: list[str]):
    """Words of equal length together: which words, their triples' codes, and the triples' weights."""
    groups: dict[int, list[tuple[int, str]]] = {}
    for at, word in enumerate(words):
        for start in range(0, max(1, len(word) - WINDOW // 2), WINDOW // 2) if len(word) > WINDOW else (0,):
            part = "{" + word[start : start + WINDOW] + "|"
            groups.setdefault(len(part), []).append((at, part))
    for length, group in groups.items():
        index, weight = _triples(length)
        for start in range(0, len(group), 20_000):
            at, parts = zip(*group[start : start + 20_000], strict=True)
            symbols = CODES[np.frombuffer("".join(parts).encode("latin-1"), np.uint8)].reshape(-1, length)
            first, second, third = symbols[:, index[:, 0]], symbols[:, index[:, 1]], symbols[:, index[:, 2]]
            codes = (first * SYMBOLS + second) * SYMBOLS + third
            codes[(first == 0) | (second == 0) | (third == 0)] = 0
            yield np.array(at), codes, weight


def similarities(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The kernel between each word and each landmark."""
    marks = np.zeros((SYMBOLS**3, len(landmarks)), np.float32)
    for at, codes, weight in _by_length(landmarks):
        np.add.at(marks, (codes, at[:, None]), weight[None, :])
    marks[0] = 0
    found = np.zeros((len(words), len(landmarks)), np.float32)
    for at, codes, weight in _by_length(words):
        for start in range(0, len(at), 500):
            part = slice(start, start + 500)
            np.maximum.at(found, at[part], weight @ marks[codes[part]])
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per letter triple, the machine's offset, and the curve from margin to score."""

    weights: np.ndarray
    offset: float
    slope: float
    middle: float

    def margins(self, words: list[str]) -> np.ndarray:
        found = np.full(len(words), self.offset if len(words) else 0.0, np.float64)
        best = np.full(len(words), -np.inf)
        for at, codes, weight in _by_length(words):
            np.maximum.at(best, at, self.weights[codes] @ weight)
        return found + np.where(np.isfinite(best), best, 0.0)

    def score(self, margin: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (margin - self.middle), -30, 30))))


def fit_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton steps on the points within the margin."""
    x = np.c_[x, np.ones(len(x))].astype(np.float64)
    solution, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(20):
        inside = y * (x @ solution) < 1
        part = x[inside] * weight[inside, None]
        new = np.linalg.solve(part.T @ x[inside] + penalty, part.T @ y[inside])
        if np.allclose(new, solution, atol=1e-6):
            break
        solution = new
    return solution[:-1], float(solution[-1])


def train(toxic: list[set[str]], clean: list[set[str]], landmarks: int = 160, negatives: int = 8_000, rounds: int = 3) -> ToxicityModel:
    """Learn from the folded words of toxic and clean texts. Without both kinds every score is 0."""
    if not toxic or not clean:
        return ToxicityModel(np.zeros(SYMBOLS**3, np.float32), 0.0, 1.0, 30.0)
    in_clean = Counter(word for words in clean for word in words)
    in_toxic = Counter(word for words in toxic for word in words)
    suspects = [[word for word in words if word not in in_clean] for words in toxic]
    # To begin with, a text's example is the word it shares with most other toxic texts and no clean one.
    chosen = Counter(max(words, key=lambda w: (in_toxic[w], w)) for words in suspects if words)
    chosen = Counter({word: n for word, n in chosen.items() if in_toxic[word] > 1}) or chosen
    others = sorted(in_clean, key=lambda w: (-in_clean[w], w))
    step = max(1, len(others) // negatives)
    against = others[::step]
    model = ToxicityModel(np.zeros(SYMBOLS**3, np.float32), 0.0, 1.0, 0.0)
    every = sorted({word for words in suspects for word in words})
    for _ in range(rounds):
        examples = sorted(chosen, key=lambda w: (-chosen[w], w))
        if not examples:
            break
        marks = sorted({*examples[: landmarks // 2], *against[:: max(1, len(against) // (landmarks // 2))]})
        values, vectors = np.linalg.eigh(similarities(marks, marks).astype(np.float64))
        large = values > 1e-4 * values.max()
        root = vectors[:, large] / np.sqrt(values[large])
        words = [*examples, *against]
        y = np.r_[np.ones(len(examples)), -np.ones(len(against))]
        weight = np.r_[np.sqrt([chosen[w] for w in examples]) * 10, np.ones(len(against))]
        solution, offset = fit_machine(similarities(words, marks) @ root, y, weight)
        triples = np.zeros(SYMBOLS**3, np.float32)
        for at, codes, share in _by_length(marks):
            np.add.at(triples, codes, (root @ solution)[at][:, None].astype(np.float32) * share[None, :])
        triples[0] = 0
        model = ToxicityModel(triples, offset, 1.0, 0.0)
        margin = dict(zip(every, model.margins(every), strict=True))
        chosen = Counter(max(words, key=lambda w: (margin[w], w)) for words in suspects if words)
        wrong = model.margins(others)
        against = sorted({*others[::step], *(others[k] for k in np.argsort(-wrong)[: negatives // 4])})
    words = ["", *every, *others]
    margin = dict(zip(words, model.margins(words), strict=True))
    highest = lambda texts: np.array([max(map(margin.__getitem__, words), default=margin[""]) for words in texts])
    return _calibrated(model, highest(toxic), highest(clean))


def _calibrated(model: ToxicityModel, toxic: np.ndarray, clean: np.ndarray) -> ToxicityModel:
    """Put the middle of the curve where the fewest training texts fall on the wrong side."""
    cuts = np.unique(np.r_[toxic, clean])
    cuts = (np.r_[cuts[0] - 1, cuts] + np.r_[cuts, cuts[-1] + 1]) / 2
    missed = np.searchsorted(np.sort(toxic), cuts) / len(toxic)
    false = 1 - np.searchsorted(np.sort(clean), cuts) / len(clean)
    best = np.flatnonzero(missed + 2 * false == (missed + 2 * false).min())
    return ToxicityModel(model.weights, model.offset, 4.0, float(np.median(cuts[best])))


def train_on_labels(docs: DataFrame, labels: DataFrame, most_texts: int = 2000) -> ToxicityModel:
    """Fit on at most ``most_texts`` toxic and twice as many clean texts, taken by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``. Rows without either are ignored, and a text with
    several labels counts as toxic if one says so.
    """
    rated = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_hash = F.xxhash64("doc_id")
    taken = [rated.where(F.col("toxic") == k).orderBy(by_hash, "doc_id").limit(n) for k, n in ((1, most_texts), (0, 2 * most_texts))]
    # The number of rows is bounded above, so one side of this join is always small.
    chosen = docs.select("doc_id", "text").join(F.broadcast(taken[0].unionByName(taken[1])), "doc_id")

    def distinct_words(batches):
        for batch in batches:
            words = [" ".join({fold(word) for word in words_of(text or "")} - {""}) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(words, pa.string())], names=["toxic", "words"])

    rows = chosen.select(F.col("toxic").cast("int"), "text").mapInArrow(distinct_words, "toxic int, words string").collect()
    texts = lambda kind: [set(row["words"].split()) for row in rows if row["toxic"] == kind]
    return train(texts(1), texts(0))


def score_texts(docs: DataFrame, model: ToxicityModel, result: str = "score", keep_text: bool = True) -> DataFrame:
    """``docs`` with the score of column ``text``, 0 to 1, decided by its most suspect word. Null counts as empty."""
    kept = [name for name in docs.columns if keep_text or name != "text"]

    def score(batches):
        memo = WordMemo(lambda words: model.margins([fold(word) for word in words]).tolist())
        nothing = float(model.margins([""])[0])
        for batch in batches:
            scores = []
            for start in range(0, len(batch), 100):
                texts = [words_of(text or "") for text in batch["text"].slice(start, 100).to_pylist()]
                margin = memo.values(set().union(*texts)).__getitem__
                scores += [model.score(max(map(margin, words), default=nothing)) for words in texts]
            part = batch.select(kept)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=[*kept, result])

    return docs.mapInArrow(score, docs.select(*kept, F.lit(0.0).alias(result)).schema)


def is_held_out(doc_id: str = "doc_id"):
    """A fixed fifth of the ids, never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def model_of(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """A model of the stored labels outside the held-out fifth."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out())
    return train_on_labels(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)


def drop_toxic_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` with a score under one half, with their columns as they were."""
    result = unused_column(docs, "score")
    return score_texts(docs, model, result).where(F.col(result) < 0.5).drop(result)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity score, to filter training data; held-out rows measure the model."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, model_of(spark, sf_dir), keep_text=False)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
