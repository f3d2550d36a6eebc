"""Toxicity scores from a string-kernel support vector machine.

Words are compared by the letter sequences they have in common, where letters
may be skipped: a skipped letter lowers a sequence's weight but does not lose
it, so an insult with letters put between its own still looks like itself.
The kernel is approximated from a set of landmark words (Nyström's method), in
which a linear support vector machine is trained.  A text is as toxic as its
most toxic word.

The decision is linear in the sequences' weights, so it is folded into one
table of sequence weights, and scoring a text costs a few look-ups a letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.columns import schema_with, slices

LENGTH = 4  # letters in a sequence
SPAN = 2 * LENGTH - 1  # letters from a sequence's first to its last, at most: one may be put in between any two
DECAY = 0.5  # weight of each skipped letter
TABLE_BITS = 22
THRESHOLD = 0.7
CLEAN_COST = 3  # what a clean text taken for toxic costs, where a toxic one taken for clean costs 1
SCORED_BYTES = 1 << 18  # of text at a time; scoring takes about a hundred times as much memory
FREQUENT = 10  # times that a toxic word is more frequent in toxic than in clean texts, at least
EXAMPLES = 10_000  # words of a kind that the machine learns from, at most

_OFFSETS = [(0, *rest) for rest in combinations(range(1, SPAN), LENGTH - 1)]
_WEIGHTS = np.array([DECAY ** (offsets[-1] + 1 - LENGTH) for offsets in _OFFSETS])


@dataclass(frozen=True)
class Model:
    """Sequence weights and the line that turns a decision into log odds."""

    table: np.ndarray
    slope: float
    offset: float

    def probability(self, decisions: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * decisions + self.offset, -50, 50)))


class Letters:
    """Texts as one run of code points, with the word and the text that each belongs to.

    Words are what white space separates, with one space before them, so that
    a sequence can tell the start of a word.  Single characters that single
    spaces separate are taken as one word, as in spaced-out spelling, and
    punctuation marks between single letters are left out.
    """

    def __init__(self, texts: list[str | None]):
        codes = [np.frombuffer((" " + (x or "").lower() + " ").encode("utf-32-le", "replace"), np.uint32) for x in texts]
        row = np.repeat(np.arange(len(codes)), [len(x) for x in codes])
        code = np.concatenate(codes) if codes else np.zeros(0, np.uint32)
        blank = (code <= 0x20) | (code == 0xA0)
        alone = np.zeros(len(code), bool)
        alone[1:-1] = ~blank[1:-1] & blank[:-2] & blank[2:]
        mark = (code > 0x20) & (code < 0x7F) & ~((code >= 0x30) & (code <= 0x39) | (code >= 0x61) & (code <= 0x7A))
        single = np.zeros(len(code), bool)
        single[1:-1] = ~(blank | mark)[1:-1] & (blank | mark)[:-2] & (blank | mark)[2:]
        joint = np.zeros(len(code), bool)
        joint[1:-1] = blank[1:-1] & alone[:-2] & alone[2:] | mark[1:-1] & single[:-2] & single[2:]
        begins = blank & ~joint
        kept = ~blank & ~joint
        kept[:-1] |= begins[:-1] & ~blank[1:]
        word = np.cumsum(begins)[kept]
        code = np.where(blank, 0x20, code)
        self.code, self.row = code[kept].astype(np.int64), row[kept]
        self.first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, np.int64)
        self.word = np.repeat(np.arange(len(self.first)), np.diff(np.append(self.first, len(word))))
        self.word_row = self.row[self.first]

    def sequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Table places of the letter sequences, the words they stand in, and their weight."""
        for offsets, weight in zip(_OFFSETS, _WEIGHTS, strict=True):
            last = len(self.code) - offsets[-1]
            if last <= 0:
                continue
            whole = np.flatnonzero(self.word[:last] == self.word[offsets[-1] :])
            place = np.zeros(len(whole), np.int64)
            for offset in offsets:
                place = place * 1_000_003 + self.code[whole + offset]
            yield (place * 0x9E3779B1 >> 13) & ((1 << TABLE_BITS) - 1), self.word[whole], weight

    def decisions(self, table: np.ndarray) -> np.ndarray:
        """The model's decision for each word; 0 for words shorter than a sequence."""
        total, norm = np.zeros(len(self.first)), np.zeros(len(self.first))
        for place, word, weight in self.sequences():
            total += np.bincount(word, table[place] * weight, len(self.first))
            norm += np.bincount(word, minlength=len(self.first)) * weight**2
        return total / np.sqrt(np.maximum(norm, 1e-9))


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, table place and normalised weight of every sequence of the words."""
    letters = Letters(words)
    parts = [(letters.word_row[word], place, np.full(len(place), weight)) for place, word, weight in letters.sequences()]
    word, place, weight = (np.concatenate(x) for x in zip(*parts, strict=True))
    norm = np.sqrt(np.bincount(word, weight**2, len(words)))
    return word, place, weight / norm[word]


def _train(words: list[str], toxic: np.ndarray, landmarks: int) -> np.ndarray:
    """Sequence weights of a support vector machine that tells toxic words from others."""
    word, place, weight = _features(words)
    chosen = np.concatenate([np.flatnonzero(toxic)[: landmarks // 2], np.flatnonzero(~toxic)[: landmarks // 2]])
    order = np.argsort(word, kind="stable")
    ends = np.searchsorted(word[order], np.arange(len(words) + 1))
    own = [order[ends[k] : ends[k + 1]] for k in chosen]
    kernel = np.zeros((len(words), len(chosen)), np.float32)
    table = np.zeros(1 << TABLE_BITS, np.float32)
    for k, entries in enumerate(own):
        np.add.at(table, place[entries], weight[entries])
        kernel[:, k] = np.bincount(word, weight * table[place], len(words))
        table[place[entries]] = 0
    values, vectors = np.linalg.eigh(kernel[chosen].astype(np.float64))
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    target = np.where(toxic, 1.0, -1.0)
    cost = np.where(toxic, len(words) / (2 * toxic.sum()), len(words) / (2 * (~toxic).sum()))
    solution = np.zeros(root.shape[1] + 1)
    for _ in range(30):  # Newton steps on the squared hinge loss
        matrix, vector = 0.1 * np.eye(len(solution)), np.zeros(len(solution))
        for first in range(0, len(words), 2048):
            part = slice(first, first + 2048)
            features = np.hstack([kernel[part] @ root, np.ones((len(target[part]), 1))])
            pull = cost[part] * (target[part] * (features @ solution) < 1)
            matrix += features.T @ (features * pull[:, None])
            vector += features.T @ (pull * target[part])
        step = np.linalg.solve(matrix, vector)
        if np.allclose(step, solution, atol=1e-6):
            break
        solution = step
    for share, entries in zip(root @ solution[:-1], own, strict=True):
        np.add.at(table, place[entries], share * weight[entries])
    return table


def sample_labels(labels: DataFrame, id_column: str = "doc_id", label: str = "toxic", sample: int = 6000) -> DataFrame:
    """At most ``sample`` ids of each class (1 and 0), taken by hash; an id with both labels is toxic."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull()).groupBy(id_column).agg(F.max(label).alias(label))
    ordered = known.orderBy(F.xxhash64(id_column), id_column)
    return ordered.where(F.col(label) == 1).limit(sample).union(ordered.where(F.col(label) == 0).limit(sample))


def learn(labelled: DataFrame, text: str = "text", label: str = "toxic", landmarks: int = 400) -> Model | None:
    """A model from texts labelled 1 (toxic) or 0; ``None`` when a class has no text.

    ``labelled`` should be a sample, as :func:`sample_labels` takes it; equal
    texts count once.  The toxic examples are the fewest words that are much
    more frequent in toxic than in clean texts and together account for the
    toxic ones, so a clean text may quote an insult or have a wrong label.  The
    clean examples are other words of clean texts, first any, then also those
    that look most toxic to a first machine.  Near-copies mostly share their
    smallest word hash, so they count as one text.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1) and text is not null")
    sampled = rows.groupBy("text").agg(F.max("toxic").alias("toxic")).checkpoint()
    words = sampled.select("toxic", F.array_distinct(F.split(F.lower("text"), r"[\s\p{Punct}]+")).alias("words"))
    words = words.withColumn("family", F.array_min(F.transform("words", lambda x: F.xxhash64(x))))
    words = words.select("toxic", "family", F.explode("words").alias("word")).where(F.length("word").between(LENGTH, 40)).distinct()
    counted = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).checkpoint()
    families = {x["toxic"]: x["count"] for x in words.select("toxic", "family").distinct().groupBy("toxic").count().collect()}
    # Two standard deviations are added to a clean count, as a few texts say little about how frequent a word is.
    most_clean = (F.col("clean") + 2 * F.sqrt("clean")) * (FREQUENT * families.get(1, 0))
    telling = (F.col("toxic") >= 2) & (F.col("toxic") * families.get(0, 0) >= most_clean)
    suspects = counted.where(telling).orderBy(F.desc("toxic"), "word").limit(EXAMPLES)
    texts = words.join(suspects.select("word"), "word").groupBy("family").agg(F.collect_set("word").alias("words"))
    bad = _explaining([set(x["words"]) for x in texts.collect()])
    seen_clean = counted.where((F.col("clean") > 0) & ~telling).select("word")
    clean = [x["word"] for x in seen_clean.orderBy(F.xxhash64("word")).limit(EXAMPLES).collect()]
    if not bad or not clean:
        return None
    table = _train(bad + clean, np.arange(len(bad) + len(clean)) < len(bad), landmarks)
    confusing = score(seen_clean, Model(table, 1.0, 0.0), "word").orderBy(F.desc("score"), "word").limit(EXAMPLES)
    clean = list(dict.fromkeys([x["word"] for x in confusing.collect()] + clean))
    table = _train(bad + clean, np.arange(len(bad) + len(clean)) < len(bad), landmarks)
    raw = Model(table, 1.0, 0.0)
    scored = score(sampled, raw).select("toxic", "score").toArrow()
    shares = np.clip(scored["score"].to_numpy(), 1e-12, 1 - 1e-12)
    return _calibrated(table, np.log(shares / (1 - shares)), scored["toxic"].to_numpy() == 1)


def _explaining(texts: list[set[str]], times: int = 3) -> list[str]:
    """Few words of which every text has ``times`` where it can, the most widespread first.

    A word is chosen only while it explains at least two texts.
    """
    chosen: list[str] = []
    waiting = [[words, times] for words in texts]
    counts = Counter(word for words in texts for word in words)
    while counts:
        word, count = min(counts.items(), key=lambda x: (-x[1], x[0]))
        if count < 2:
            break
        chosen.append(word)
        for text in waiting:
            if word in text[0]:
                text[0].discard(word)
                text[1] -= 1
                if not text[1]:
                    counts.subtract(text[0])
                    text[0].clear()
        del counts[word]
    return chosen


def _calibrated(table: np.ndarray, decisions: np.ndarray, toxic: np.ndarray) -> Model:
    """The model whose threshold makes the least costly errors on the given texts, halfway between the classes."""
    order = np.argsort(decisions)
    errors = np.cumsum(toxic[order] / max(toxic.sum(), 1)) + CLEAN_COST * (1 - np.cumsum(~toxic[order] / max((~toxic).sum(), 1)))
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    lower = decisions[order[best[0]]]
    upper = decisions[order[min(best[-1] + 1, len(order) - 1)]]
    cut = (lower + upper) / 2
    slope = 4 / max(np.median(decisions[toxic]) - cut, 1e-3)
    return Model(table, slope, np.log(THRESHOLD / (1 - THRESHOLD)) - slope * cut)


def score(documents: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``documents`` with ``score`` from 0 to 1, that of the whole text's most toxic word.

    A text without words, or any text without a model, is taken as clean.  A
    column named ``score`` is replaced.
    """
    kept = documents.drop("score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            scores = np.zeros(len(batch))
            for first, last in slices(batch[place], SCORED_BYTES) if fitted else ():
                letters = Letters(batch[place].slice(first, last - first).to_pylist())
                highest = np.full(last - first, -1.0 if fitted.slope == 1 else 0.0)
                if len(letters.first):
                    np.maximum.at(highest, letters.word_row, letters.decisions(fitted.table))
                scores[first:last] = fitted.probability(highest)
            yield batch.append_column("score", pa.array(scores))

    place = kept.columns.index(text)
    return kept.mapInArrow(each, schema_with(kept, "score double"))


def without_toxic(documents: DataFrame, model: Model | None, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with the columns they had."""
    had_score = "score" in documents.columns
    source = documents.withColumnRenamed("score", "_score") if had_score else documents
    clean = score(source, model).where(F.col("score") < threshold).drop("score")
    return clean.withColumnRenamed("_score", "score").select(documents.columns) if had_score else clean
