"""Document quality by hierarchical empirical Bayes.

A classifier of the text alone gives each document its own evidence.  How good the documents of a
site and of each of its sections are, by that evidence, makes their priors: a section is drawn towards
its site and a site towards the whole corpus, the more so the fewer documents it has.  How strongly is
estimated from how much sites really differ.  A document's quality joins its evidence and its prior.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.tables import settle, texts, without
from corater.llm.wordhash import Slice, slices, words

#: Most labelled documents that the text classifier is fitted on; others are left out by a hash of their id.
SAMPLE = 12_000
WORD_BITS = 18
LEVELS = 16
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[33:127] = True
_SYMBOL[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_SYMBOL[[ord(c) for c in ".,;:'\"-"]] = False
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
FEATURES = (2 << WORD_BITS) + 3 * LEVELS
#: Bytes of a word's beginning that count as its stem.
STEM = 6
#: How many standard errors a word's share among good documents has to differ from that among others.
TELLING = 4.5


def text_features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Which words and stems (hashed) each text has, and its levels of symbols, capitals and repeated words."""
    found, rows = words(part, stem=STEM), np.arange(len(part))
    place = lambda hashes: (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    word = np.unique(found.text_of * FEATURES + place(found.hashes))
    keys = [word, found.text_of * FEATURES + (1 << WORD_BITS) + place(found.stems)]
    size = np.maximum(1, np.diff(part.offsets))
    shares = [1 - np.bincount(word // FEATURES, minlength=len(part)) / np.maximum(1, found.counts)]
    for kind in (_SYMBOL, _CAPITAL):
        total = np.concatenate([[0], np.cumsum(kind[part.data])])
        shares.append((total[part.offsets[1:]] - total[part.offsets[:-1]]) / size)
    for k, share in enumerate(shares):
        level = np.minimum(LEVELS - 1, np.sqrt(np.maximum(share, 0)) * LEVELS).astype(np.int64)
        keys.append(rows * FEATURES + (2 << WORD_BITS) + k * LEVELS + level)
    keys = np.unique(np.concatenate(keys))
    return keys % FEATURES, np.searchsorted(keys, np.arange(len(part) + 1) * FEATURES)


def telling_features(features: np.ndarray, bounds: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Features whose share among good texts and others differs by more than chance, and all levels."""
    own = np.repeat(good, np.diff(bounds))
    n = np.array([good.sum(), len(good) - good.sum()])[:, None]
    counts = np.array([np.bincount(features, own, FEATURES), np.bincount(features, 1 - own, FEATURES)])
    share = counts.sum(axis=0) / len(good)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n).sum())
    telling = (np.abs(counts[0] / n[0] - counts[1] / n[1]) > TELLING * error) & (counts.sum(axis=0) >= 4)
    telling[2 << WORD_BITS:] = True
    return telling


def fit_text_classifier(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, rounds: int = 12) -> np.ndarray:
    """Weights of :func:`text_features`, and a bias at the end, for ``labels`` (``doc_id, good``).

    Logistic regression on at most ``sample`` labelled documents.  Without labels of both kinds all
    weights are zero.
    """
    chosen = (labels.where("good is not null").select("doc_id", F.col("good").cast("int").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches):
        for b in batches:
            for part in slices(b.column("text")):
                features, bounds = text_features(part)
                yield pa.RecordBatch.from_arrays(
                    [b.column("good").slice(part.first, len(part)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(features.astype(np.int32)))],
                    names=["good", "features"])

    rows = texts(docs).join(F.broadcast(chosen), "doc_id").select("good", "text").mapInArrow(
        run, "good int, features array<int>").toArrow().combine_chunks()
    weights = np.zeros(FEATURES + 1)
    good = rows["good"].to_numpy().astype(float)
    if not 0 < good.sum() < len(good):
        return weights
    lists = rows["features"].combine_chunks()
    bounds, features = lists.offsets.to_numpy(), lists.values.to_numpy()
    telling = telling_features(features, bounds, good)
    step, random = np.full(FEATURES + 1, 1e-3), np.random.default_rng(0)
    batches = max(1, len(good) // 32)
    for _ in range(max(rounds, 800 // batches)):  # small samples need more rounds
        for at in np.array_split(random.permutation(len(good)), batches):
            sizes = bounds[at + 1] - bounds[at]
            own = np.concatenate([features[bounds[i]:bounds[i + 1]] for i in at])
            row = np.repeat(np.arange(len(at)), sizes)
            row, own = row[telling[own]], own[telling[own]]
            score = np.bincount(row, weights[own], len(at)) + weights[-1]
            error = good[at] - 1 / (1 + np.exp(-np.clip(score, -30, 30)))
            columns, where = np.unique(np.append(own, FEATURES), return_inverse=True)
            slope = np.bincount(where, np.append(error[row], error.sum())) - 1e-3 * weights[columns]
            step[columns] += slope ** 2
            weights[columns] += 0.15 * slope / np.sqrt(step[columns])
    return weights


def text_evidence(docs: DataFrame, weights: np.ndarray, *more: str) -> DataFrame:
    """``doc_id``, the columns ``more`` and ``evidence``: the classifier's probability that the text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", *more))

    def run(batches):
        w = shared.value
        for b in batches:
            for part in slices(b.column("text")):
                features, bounds = text_features(part)
                total = np.concatenate([[0], np.cumsum(w[features], dtype=np.float64)])
                score = total[bounds[1:]] - total[bounds[:-1]] + w[-1]
                kept = [b.column(c).slice(part.first, len(part)) for c in ("doc_id", *more)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(1 / (1 + np.exp(-np.clip(score, -30, 30))))],
                                                 names=["doc_id", *more, "evidence"])

    return texts(docs, *more).mapInArrow(run, f"{fields}, evidence double")


def _strength(groups: DataFrame, total: str, n: str, parent) -> float:
    """How many documents a group's prior is worth: few where groups differ much, many where they hardly do."""
    spread = parent * (1 - parent)
    r = groups.agg(F.sum(n).alias("n"), F.sum(F.col(n) ** 2).alias("nn"), F.count("*").alias("k"), F.avg(spread).alias("v"),
                   F.sum(F.col(n) * (F.col(total) / F.col(n) - parent) ** 2).alias("between")).first()
    if not r["n"] or r["k"] < 2 or r["n"] * r["n"] == r["nn"]:
        return 100.0
    differ = (r["between"] - (r["k"] - 1) * r["v"]) / (r["n"] - r["nn"] / r["n"])
    return float(np.clip(r["v"] / max(differ, 1e-9) - 1, 1, 1e6))


def quality_scores(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                   least: float = 0.6, sample: int = SAMPLE) -> DataFrame:
    """Quality of every document from its text, its site (``host``) and the site's section (``path``).

    ``labels`` has ``doc_id, good``.  One row per document: ``doc_id, evidence`` (text alone),
    ``host_quality, path_quality`` (posterior means of the other documents there), ``quality`` (0 to 1)
    and ``kept`` (``quality`` is at least ``least``).  Null hosts and sections form groups of their own;
    null texts are empty ones.  An empty table gives no rows.
    """
    scored = docs.select(
        "doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"))
    scored = settle(text_evidence(scored, fit_text_classifier(docs, labels, sample), "host", "path"), "evidence")
    sections = settle(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("s")), "sections")
    hosts = sections.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("s").alias("host_s"))
    r = hosts.agg(F.sum("host_s"), F.sum("host_n")).first()
    overall = float(np.clip((r[0] or 0) / (r[1] or 1), 1e-3, 1 - 1e-3))
    host_worth = _strength(hosts, "host_s", "host_n", F.lit(overall))
    hosts = hosts.withColumn("host_quality", (F.col("host_s") + host_worth * overall) / (F.col("host_n") + host_worth))
    priors = settle(sections.join(hosts, "host"), "site-priors")
    path_worth = _strength(priors, "s", "n", F.col("host_quality"))
    # a document's own evidence counts once: its prior is made from the others
    others = lambda total, n, worth, above: (F.col(total) - F.col("evidence") + worth * above) / (F.col(n) - 1 + worth)
    odds = lambda p: p / (1 - p)
    bounded = lambda c: F.least(F.greatest(F.col(c), F.lit(1e-6)), F.lit(1 - 1e-6))
    joint = odds(bounded("evidence")) * odds(bounded("path_quality")) / odds(overall)
    return scored.join(priors.drop("host_quality"), ["host", "path"]).withColumn(
        "host_quality", others("host_s", "host_n", host_worth, overall)).withColumn(
        "path_quality", others("s", "n", path_worth, F.col("host_quality"))).select(
        "doc_id", "evidence", "host_quality", "path_quality", (joint / (1 + joint)).alias("quality")
    ).withColumn("kept", F.col("quality") >= least)


def drop_low_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                     least: float = 0.6) -> DataFrame:
    """``docs`` without the documents whose quality is below ``least``."""
    return without(docs, quality_scores(docs, labels, host, path, least).where("not kept"), "rejected")
