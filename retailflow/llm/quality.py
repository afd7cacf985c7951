"""Document quality from a text classifier and what is known of each site.

A logistic regression over a text's words and marks gives evidence for each
document. Hosts and their paths get a posterior share of good documents, by
hierarchical empirical Bayes: a path is shrunk towards its host and a host towards
all documents, the more so the fewer documents it has and the less sites differ.
The path's share is the prior that a document's own evidence then updates.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.remembering import forget
from retailflow.llm.storage import stored
from retailflow.sources.tables import read_table

#: Labelled documents that the classifier learns from, at most; chosen by a hash of doc_id.
TRAINING_DOCUMENTS = 12_000
#: How far a word's or mark's share must differ between good and bad documents to count
#: as evidence, in standard deviations of a single document. Weaker ones add noise:
#: measured on documents held out, all words together catch a fifth less of the toxic ones.
LEAST_GAP = 0.1
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")


def tokens(text: str | None) -> set[str]:
    """Distinct words and runs of marks of a text, in lower case."""
    return set(TOKEN.findall((text or "").lower()))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per token, how many documents of this batch hold it, and how many of them are good."""
    forget()
    for batch in batches:
        found = [(token, good) for text, good in zip(batch["text"], batch["good"]) for token in tokens(text)]
        every, good = Counter(token for token, _ in found), Counter(token for token, good in found if good)
        yield pd.DataFrame([(token, count, good[token]) for token, count in every.items()], columns=["token", "documents", "good"])


def _features(batches: Iterator[pd.DataFrame], vocabulary: dict[str, int]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        present = [sorted(vocabulary[token] for token in tokens(text) if token in vocabulary) for text in batch["text"]]
        yield pd.DataFrame({"good": batch["good"], "present": present})


def fit_logistic(present: list[list[int]], good: np.ndarray, width: int, ridge: float = 0.1, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression on sparse 0/1 features, the intercept last.

    Newton's method; each step is solved by conjugate gradients, so that no matrix of
    features by features is ever built.
    """
    rows = np.repeat(np.arange(len(present)), [len(own) + 1 for own in present])
    columns = np.fromiter((at for own in present for at in (*own, width)), np.int64, len(rows))
    penalty = np.full(width + 1, ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(width + 1)

    def odds(of: np.ndarray) -> np.ndarray:
        return np.bincount(rows, of[columns], len(present))

    def gathered(values: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values[rows], width + 1)

    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(odds(weights), -30, 30)))
        curve = np.maximum(chance * (1 - chance), 1e-6)
        scale = gathered(curve) + penalty
        rest = gathered(good - chance) - penalty * weights
        step, near = np.zeros(width + 1), rest / scale
        way, size = near, rest @ near
        enough = size * 1e-6
        for _ in range(50):
            if size <= enough:
                break
            bent = gathered(curve * odds(way)) + penalty * way
            length = size / (way @ bent)
            step, rest = step + length * way, rest - length * bent
            near = rest / scale
            size, before = rest @ near, size
            way = near + size / before * way
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def fit_classifier(documents: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Learn token weights from (doc_id, text) and (doc_id, good boolean).

    Uses at most ``TRAINING_DOCUMENTS`` labelled documents, and every token in three or
    more of them whose share differs by ``LEAST_GAP``. Rows without a label value are left out.
    Returns weights by token, the intercept under ''; the weights give the log odds of
    a good document against the training share. With no labels, only one kind, or no
    such token, all documents are alike and the weights are empty.
    """
    chosen = labels.where("good IS NOT NULL").select("doc_id", "good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good"), "labelled_texts")
    bad, good = (sample.where(F.col("good") == kind).count() for kind in (False, True))
    if not bad or not good:
        return {}
    counts = sample.mapInPandas(_count, "token string, documents long, good long").groupBy("token").agg(
        F.sum("documents").alias("documents"), F.sum("good").alias("good"))
    share = F.col("documents") / (bad + good)
    gap = F.abs(F.col("good") / good - (F.col("documents") - F.col("good")) / bad)
    telling = counts.where((F.col("documents") >= 3) & (gap > LEAST_GAP * F.sqrt(share * (1 - share))))
    names = sorted(row.token for row in telling.select("token").collect())
    if not names:
        return {}
    rows = sample.mapInPandas(partial(_features, vocabulary={name: i for i, name in enumerate(names)}),
                              "good boolean, present array<int>").collect()
    weights = fit_logistic([row.present for row in rows], np.array([row.good for row in rows], float), len(names))
    return dict(zip(names, weights[:-1].tolist())) | {"": float(weights[-1] - np.log(good / bad))}


def _evidence(text: Column, weights: dict[str, float]) -> Column:
    """Log odds of a good document from its text."""
    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        odds = [weights.get("", 0.0) + sum(weights.get(token, 0.0) for token in sorted(tokens(text))) for text in texts]
        return pd.Series(np.clip(np.array(odds, float), -30, 30))
    return evidence(text)


def _chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def _odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def _judge(documents: DataFrame, labels: DataFrame, host: str, path: str, carried: Column) -> DataFrame:
    """Judge each document; ``carried`` is what stays of it, as the column ``document``."""
    site = [F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")) for name in (host, path)]
    scored = stored(documents.select(carried.alias("document"), site[0].alias("host"), site[1].alias("path"), _evidence(
        F.col("text"), fit_classifier(documents, labels)).alias("evidence")), "document_evidence")
    scored = scored.withColumn("own", _chance(F.col("evidence")))
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("good"), F.sum(F.col("own") ** 2).alias("squares"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total, good, squares = paths.agg(F.sum("n"), F.sum("good"), F.sum("squares")).first()
    share = good / total if total else 0.5
    within = max((squares / total if total else 0.25) - share ** 2, 1e-6)

    def strength(sites: DataFrame, n: str, own: str, parent: Column) -> float:
        """Documents that the parent's share counts for: the variance within sites
        over the variance between them, by the method of moments."""
        spread, count, kinds = sites.agg(F.sum(F.col(n) * (F.col(own) / F.col(n) - parent) ** 2), F.sum(n), F.count("*")).first()
        between = max(((spread or 0) - within * kinds) / (count or 1), within / 1e4)
        return within / between

    host_strength = strength(hosts, "host_n", "host_good", F.lit(share))
    hosts = hosts.withColumn("host_share", (F.col("host_good") + host_strength * share) / (F.col("host_n") + host_strength))
    paths = paths.join(hosts, "host")
    path_strength = strength(paths, "n", "good", F.col("host_share"))
    # Stored, so that the join knows its size: documents of a large site then need not meet in one task.
    paths = stored(paths.select("host", "path", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), (
        F.col("good") + path_strength * F.col("host_share")) / (F.col("n") + path_strength))).alias("site_share")), "site_shares")
    chance = _chance(F.col("evidence") + _odds(F.col("site_share")))
    return scored.join(paths, ["host", "path"]).select(
        "document", "evidence", "site_share", chance.alias("chance"), (chance >= 0.5).alias("keep"))


def judge_documents(documents: DataFrame, labels: DataFrame, host: str, path: str) -> DataFrame:
    """Judge each document of (doc_id, text, host, path) by its text and its site.

    ``host`` and ``path`` name the columns of the two site levels; null is a site of
    its own. ``labels`` are (doc_id, good). Returns per row doc_id, evidence (log odds
    from the text), site_share (the path's posterior share of good documents), chance
    (that the document is good) and keep (chance of at least one half). A null or empty
    text has only the intercept as evidence. Rows without a doc_id, or with the same
    one, are documents of their own; an empty table gives no rows.
    """
    judged = _judge(documents, labels, host, path, F.struct("doc_id"))
    return judged.select("document.doc_id", "evidence", "site_share", "chance", "keep")


def keep_good_documents(documents: DataFrame, labels: DataFrame, host: str, path: str) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns."""
    return _judge(documents, labels, host, path, F.struct("*")).where("keep").select("document.*")


def good_documents(labels: DataFrame) -> DataFrame:
    """(doc_id, good) from quality and toxicity marks: good is of quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are worth keeping, judged by text, source and language."""
    return judge_documents(read_table(spark, tables_dir, "documents"),
                           good_documents(read_table(spark, tables_dir, "labels")), host="source", path="lang")
