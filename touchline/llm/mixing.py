"""Fit how often each document enters a training mix, so that domains reach target weights.

A document belongs to every domain to some degree: a classifier fitted on labelled documents
gives the posterior of each. Rates are non-negative, one per document, and their expected
token totals per domain should match the targets. That is a least-squares problem, solved by
projected gradient: each step moves every document's rate along the gradient and cuts it at zero, and
Spark sums up the totals again. Steps are scaled by how the domains overlap in the documents that are still
in the mix, and several lengths are tried in one pass, so about ten steps suffice. A rate follows from the posteriors
and the steps so far, so none is stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.staging import staged

DOMAINS = ("good", "poor", "toxic")
# Shares of the mix's tokens: no more poor text than its natural part, hardly any toxic text.
TARGETS = {"good": 0.95, "poor": 0.049, "toxic": 0.001}
FEATURES = 1 << 14
STEP_LENGTHS = [2.0 ** k for k in range(-8, 4)]

_UPPER = bytes(range(65, 91))
_SYMBOLS = b"#*$%&|<>!"
_TO_WORDS = bytes.maketrans(_UPPER + b".,;:!?", _UPPER.lower() + b" " * 6)


def domain_of(quality: Column, toxic: Column) -> Column:
    """Index in ``DOMAINS`` of a labelled document; null without labels."""
    return F.when(toxic == 1, 2.0).when(quality == 0, 1.0).when(quality == 1, 0.0)


def features_of(text: bytes) -> tuple[int, np.ndarray]:
    """A text's number of words, and its features: hashes of its distinct words, and of how much of it
    is repeated, upper case or symbols, in tenths."""
    words = text.translate(_TO_WORDS).split()
    terms = set(words)
    shares = {b"distinct": len(terms) / max(len(words), 1),
              b"symbols": 1 - len(text.translate(None, _SYMBOLS)) / max(len(text), 1),
              b"upper": 1 - len(text.translate(None, _UPPER)) / max(len(text), 1)}
    terms.update(b" %s=%d" % (name, round(10 * share)) for name, share in shares.items())
    return len(words), np.unique(np.fromiter(map(crc32, terms), np.uint32, len(terms)) % FEATURES)


def fit_domains(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> tuple[np.ndarray, np.ndarray] | None:
    """Weights (a row per feature) and intercepts of a classifier of ``DOMAINS``, fitted on at most
    ``most_labelled`` labelled documents, chosen by a hash of their id. None if they name fewer
    than two domains."""
    def vector(text):
        at = features_of(text)[1]
        return SparseVector(FEATURES, at, np.ones(len(at)))

    features = F.udf(vector, VectorUDT())
    chosen = (labels.select("doc_id", domain_of(F.col("quality"), F.col("toxic")).alias("label"))
              .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_labelled))
    # Few rows, read in every iteration: however many tasks scanned the documents, they go to eight.
    labelled = (docs.join(F.broadcast(chosen), "doc_id").select("label", features("text").alias("features"))
                .repartition(8).cache())
    try:
        if labelled.select("label").distinct().count() < 2:
            return None
        model = LogisticRegression(family="multinomial", regParam=0.0005, maxIter=60).fit(labelled)
    finally:
        labelled.unpersist()
    return model.coefficientMatrix.toArray().T.copy(), model.interceptVector.toArray()


def posteriors(docs: DataFrame, weights: np.ndarray, intercepts: np.ndarray) -> DataFrame:
    """``doc_id, n_tokens`` and the posterior of each domain for every row of ``docs(doc_id, text)``."""
    names = ["doc_id", "n_tokens", *[f"p_{d}" for d in DOMAINS]]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(batch.num_rows, np.int64)
            margins = np.full((batch.num_rows, len(DOMAINS)), -np.inf)
            for i, text in enumerate(batch.column(1)):
                sizes[i], at = features_of(text.as_py())
                margins[i, :len(intercepts)] = weights[at].sum(axis=0) + intercepts
            likely = np.exp(margins - margins.max(axis=1, keepdims=True))
            likely /= likely.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), *map(pa.array, likely.T.copy())], names=names)

    return docs.mapInArrow(scored, "doc_id bigint, n_tokens bigint, " + ", ".join(f"{n} double" for n in names[2:]))


def rate_of(posteriors: list[Column], steps: list[np.ndarray]) -> Column:
    """A document's rate after some steps from 1: each adds a share of every domain's change, and cuts at zero."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(rate + sum(p * float(change) for p, change in zip(posteriors, step)), F.lit(0.0))
    return rate


def fit_rates(members: DataFrame, domains: list[str], weights: np.ndarray, tolerance: float = 1e-3,
              most_steps: int = 60) -> list[np.ndarray]:
    """Steps to rates for which the expected totals of ``members(n_tokens, <domains>)`` have the shares ``weights``.

    The mix is as large as needed for the first domain to keep all its tokens. The fit ends when every total is within
    ``tolerance`` of its target, or with the best rates found if the documents can't give the targets.
    """
    size = len(domains)
    n, ps = F.col("n_tokens"), [F.col(d) for d in domains]

    def totals(rate: Column) -> list[Column]:
        return [F.sum(n * p * rate) for p in ps]

    steps: list[np.ndarray] = []
    best: tuple[float, list[np.ndarray]] = (np.inf, [])
    target = None
    while len(steps) <= most_steps:
        rated = members.withColumn("rate", rate_of(ps, steps))
        taken = F.when(F.col("rate") > 0, n).otherwise(0)
        found = np.array([x or 0.0 for x in rated.agg(
            *totals(F.col("rate")), *[F.sum(taken * p * q) for p in ps for q in ps]).first()])
        now, overlap = found[:size], found[size:].reshape(size, size)
        if target is None:
            if not now[0]:
                return []
            target = weights / weights[0] * now[0]
            scale = np.maximum(target, 1e-4 * target.sum())
        missed = np.abs((now - target) / scale).max()
        best = min(best, (missed, list(steps)), key=lambda x: x[0])
        if missed <= tolerance:
            break
        change = -np.linalg.solve(overlap + 1e-9 * (np.trace(overlap) + 1) * np.eye(size), now - target)
        moved = sum(p * float(c) for p, c in zip(ps, change))
        sums = rated.withColumn("move", moved).agg(*[
            total for length in STEP_LENGTHS for total in totals(F.greatest(F.col("rate") + F.col("move") * length, F.lit(0.0)))]).first()
        errors = (np.array(sums, float).reshape(-1, size) - target) / scale
        steps.append(STEP_LENGTHS[int((errors ** 2).sum(axis=1).argmin())] * change)
    return best[1]


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None,
                   most_labelled: int = 20_000) -> DataFrame:
    """Rate of every row of ``docs(doc_id, text)`` in a mix whose domains have the weights ``targets``.

    Returns ``doc_id, n_tokens`` (words), the posteriors ``p_good``, ``p_poor`` and ``p_toxic``, ``rate``
    and ``copies``: the rate rounded up or down by a hash of the id, so that the expected number is the rate.

    A null text is empty. Repeated rows get equal rates, rows without an id are left out. If the labelled
    documents name fewer than two domains, all count as good and all rates are 1. An empty table gives an empty one.
    """
    targets = TARGETS if targets is None else targets
    docs = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    names = [f"p_{d}" for d in DOMAINS]
    model = fit_domains(docs, labels, most_labelled)
    members = staged(posteriors(docs, *(model or (np.zeros((FEATURES, 1)), np.zeros(1)))), "posteriors")
    steps = fit_rates(members, names, np.array([targets[d] for d in DOMAINS])) if model else []
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    return (members.withColumn("rate", rate_of([F.col(n) for n in names], steps))
            .withColumn("copies", (F.floor("rate") + (draw < F.col("rate") % 1).cast("int")).cast("int")))
