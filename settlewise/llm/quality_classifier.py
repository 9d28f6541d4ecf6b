"""A quality score learned from trusted good texts and unlabelled ones.

Unlabelled text is a mixture of good and poor. With the share of good text in it (the
class prior) the risk on poor text can be written without any poor label, as the risk on
the mixture less that on the good part. That difference cannot be negative, so whenever
a step drives it below zero the step is taken back (non-negative risk). The prior comes from
the same data: among the texts that look best, the mixture holds little but good ones, and
its share of them over the good texts' own share approaches the prior. All unlabelled texts
measure it, except for a small part that teaches the order of looks.

The model adds one weight per measure and range of its values, so it bends where the
data do and can still be read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.llm.frames import stored
from settlewise.llm.quality_rules import chosen, sampled
from settlewise.llm.text_statistics import MEASURES, measures, text_statistics

#: Texts that take part in the model's steps; more are sampled by a hash of their id. The ranges of
#: values and the class prior come from all unlabelled texts.
MOST_GOOD, MOST_UNLABELLED = 20_000, 40_000
#: Ranges of a measure's values, and texts that each one needs on average.
_RANGES, _TEXTS_A_RANGE = 24, 60


@dataclass
class Scorer:
    """Weights by measure and range; ``score`` gives the probability of a good text."""

    edges: np.ndarray
    weights: np.ndarray

    def ranges(self, values: np.ndarray) -> np.ndarray:
        found = [np.searchsorted(self.edges[i], values[:, i], side="left") for i in range(len(MEASURES))]
        return np.stack(found, axis=1) + np.arange(len(MEASURES)) * (self.edges.shape[1] + 1)

    def raw(self, ranges: np.ndarray) -> np.ndarray:
        return self.weights[ranges].sum(axis=1) + self.weights[-1]

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(self.ranges(values)), -30, 30)))

    def total(self) -> Column:
        """The sum of a text's weights as an expression over its counts."""
        total, weights = F.lit(float(self.weights[-1])), self.weights[:-1].reshape(len(MEASURES), -1)
        for value, edges, own in zip(measures().values(), self.edges, weights, strict=True):
            total = total + F.element_at(F.lit(own.tolist()), _range_of(value, edges) + 1)
        return total

    def column(self) -> Column:
        """The score as an expression over the counts of a text."""
        return 1 / (1 + F.exp(-F.greatest(F.least(self.total(), F.lit(30.0)), F.lit(-30.0))))


def _range_of(value: Column, edges: np.ndarray) -> Column:
    return F.size(F.filter(F.lit(edges.tolist()), lambda edge: edge < value))


def _descend(scorer: Scorer, good: np.ndarray, mixed: np.ndarray, prior: float, steps: int) -> None:
    """Minimise the non-negative risk by Adam.

    The loss is the sigmoid, which is bounded: with an unbounded one the small error in
    the prior would outweigh the poor texts.
    """
    first, second = np.zeros_like(scorer.weights), np.zeros_like(scorer.weights)

    def slope(ranges: np.ndarray, each: np.ndarray) -> np.ndarray:
        out = np.bincount(ranges.ravel(), np.repeat(each, ranges.shape[1]), minlength=len(scorer.weights))
        out[-1] = each.sum()
        return out / len(ranges)

    for step in range(1, steps + 1):
        g, m = scorer.raw(good), scorer.raw(mixed)
        good_p, mixed_p = 1 / (1 + np.exp(-np.clip(g, -30, 30))), 1 / (1 + np.exp(-np.clip(m, -30, 30)))
        good_turn, mixed_turn = good_p * (1 - good_p), mixed_p * (1 - mixed_p)
        poor_risk = mixed_p.mean() - prior * good_p.mean()
        poor = slope(mixed, mixed_turn) - prior * slope(good, good_turn)
        gradient = poor - prior * slope(good, good_turn) if poor_risk >= 0 else -poor
        gradient += 1e-4 * scorer.weights
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        scorer.weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)


def estimate_prior(good: np.ndarray, theirs: np.ndarray, count: int) -> float:
    """Share of good texts in the mixture: the least ratio of the upper tails of its scores and theirs.

    ``good`` has the good texts' scores, and ``theirs`` the share of the ``count`` mixed texts
    that reach each of the ``tail_limits`` of ``good``.
    """
    ours = 1 - np.searchsorted(np.sort(good), tail_limits(good), side="left") / len(good)
    slack = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(good)) + 1 / np.sqrt(count))
    best = np.argmin((theirs + slack) / np.maximum(ours, 1e-9))
    return float(np.clip(theirs[best] / max(ours[best], 1e-9), 0.05, 0.98))


def tail_limits(good: np.ndarray) -> np.ndarray:
    return np.quantile(good, np.linspace(0.05, 0.95, 91))


def value_ranges(rows: DataFrame, count: int) -> np.ndarray:
    """Upper ends of ``count`` ranges of each measure, all but the last, that hold about equally many of ``rows``.

    Values are counted by their first digits, which gives a short table of counts however many
    rows there are, and the same ends in every run.
    """
    columns = measures()
    digits = F.expr("pow(10, floor(log10(value)) - 3)")
    each = rows.select(F.posexplode(F.array(*(columns[x] for x in MEASURES))).alias("measure", "value"))
    rounded = F.when(F.col("value") > 0, F.ceil(F.col("value") / digits) * digits).otherwise(0.0)
    found = each.groupBy("measure", rounded.alias("value")).count().toPandas().sort_values(["measure", "value"])
    edges = []
    for i in range(len(MEASURES)):
        own = found[found["measure"] == i]
        reached = own["count"].cumsum().to_numpy()
        edges.append(own["value"].to_numpy(float)[np.searchsorted(reached, np.linspace(0, 1, count + 2)[1:-1] * reached[-1])])
    return np.stack(edges)


def fit(good: np.ndarray, others: DataFrame, steps: int = 400) -> Scorer | None:
    """A scorer from the measures of good texts and the counts of all unlabelled ones; None if there are none of these."""
    number = others.count()
    if not number:
        return None
    mixed = _values(sampled(others, MOST_UNLABELLED, 2))
    count = int(np.clip(min(len(good), number) // _TEXTS_A_RANGE, 4, _RANGES))
    edges = value_ranges(others, count)
    apart = Scorer(edges, np.zeros(len(MEASURES) * (count + 1) + 1))
    g, m = apart.ranges(good), apart.ranges(mixed)
    teaching = chosen(min(0.5, MOST_UNLABELLED / 2 / number), 3)
    taught, rest = apart.ranges(_values(others.where(teaching))), others.where(~teaching)
    prior, left = 0.5, number - len(taught)
    if len(g) > 1 and len(taught) and left:
        _descend(apart, g[::2], taught, 0.5, steps // 4)
        held = apart.raw(g[1::2])
        limits = [F.lit(float(x)) for x in tail_limits(held)]
        tails = rest.select(apart.total().alias("raw")).agg(*(F.avg((F.col("raw") >= x).cast("double")) for x in limits)).first()
        prior = estimate_prior(held, np.array(tails, dtype=float), left)
    scorer = Scorer(edges, np.zeros_like(apart.weights))
    _descend(scorer, g, m, prior, steps)
    return scorer


def _values(rows: DataFrame) -> np.ndarray:
    columns = measures()
    found = rows.select("doc_id", *(columns[x].alias(x) for x in MEASURES)).toPandas().sort_values(["doc_id", *MEASURES], kind="stable")
    return found[list(MEASURES)].to_numpy(float)


def held_out():
    """Whether a document is kept from learning: the CRC-32 of its id as text is a multiple of 5."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _counted(docs: DataFrame) -> DataFrame:
    return stored(text_statistics(docs.withColumn("doc_id", F.col("doc_id").cast("bigint")), ["doc_id"]), "quality-counts")


def _score(scorer: Scorer | None) -> Column:
    return F.lit(1.0) if scorer is None else scorer.column()


def learn_scorer(counts: DataFrame, labels: DataFrame) -> Scorer | None:
    """A scorer from counts of texts and ``labels`` (``doc_id``, ``quality``), without the held-out ids.

    Only ``quality`` = 1 is used. None if there is no such text, or no unlabelled one.
    """
    learning = labels.where(~held_out()).select(F.col("doc_id").cast("bigint"), "quality")
    trusted = learning.where("quality = 1").select("doc_id").distinct()
    good = _values(sampled(trusted, MOST_GOOD, 1).join(counts, "doc_id"))
    others = counts.where(~held_out()).join(labels.select(F.col("doc_id").cast("bigint")).distinct(), "doc_id", "left_anti")
    return fit(good, others) if len(good) else None


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row of ``docs`` (``doc_id``, ``text``).

    The score is the estimated probability that a text is good, from its shape alone; null
    and empty texts are scored as texts without words. ``predicted`` is 1 from ``threshold``
    on. Without trusted texts or without unlabelled ones every score is 1.
    """
    counts = _counted(docs)
    score = _score(learn_scorer(counts, labels))
    return counts.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_poor_texts(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, with their columns as they are."""
    score = _score(learn_scorer(_counted(docs), labels))
    renamed = docs.toDF(*(f"own_{i}" for i in range(len(docs.columns)))).withColumn("text", F.col(f"own_{docs.columns.index('text')}"))
    scored = text_statistics(renamed, renamed.columns[:-1]).where(score >= threshold)
    return scored.select(*(F.col(f"own_{i}").alias(name) for i, name in enumerate(docs.columns)))
