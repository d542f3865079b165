"""Detect toxic texts with a classifier chain.

Toxicity categories are predicted one after the other by logistic regressions; each also
gets the probabilities of the categories before it.  In training these probabilities are
out-of-fold predictions, so later models learn from what earlier ones really know about
unseen text.  The last category is the overall judgement.  Features are the words of a text
and their beginnings (which inflected words share), present or not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlane.llm.texts import alnum_words, map_texts, unit_hash, written

#: Lengths in bytes of the word beginnings used as features; the whole word is one too.
BEGINNINGS = range(3, 11)


def words_of(text: str | None) -> set[bytes]:
    return set(alnum_words((text or "").lower()))


def features_of(word: bytes) -> list[bytes]:
    """The word itself (marked by a space) and the beginnings of longer words."""
    return [word + b" ", *(word[:n] for n in BEGINNINGS if n < len(word))]


@dataclass(frozen=True)
class ToxicityModel:
    """Number of each feature, and per category its name, weights and the chain's weights."""

    features: dict[bytes, int]
    links: list[tuple[str, np.ndarray, np.ndarray, float]]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per category, for rows of 0/1 features."""
        out = np.zeros((len(x), 0))
        for _, weights, chain, bias in self.links:
            out = np.column_stack((out, _sigmoid(x @ weights + out @ chain + bias)))
        return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression with an L2 penalty by Newton steps; the last weight is the bias."""
    x = np.column_stack((x, np.ones(len(x))))
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = _sigmoid(x @ w)
        slope = x.T @ (p - y) + ridge * w
        curve = (x.T * np.maximum(p * (1 - p), 1e-6)) @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _with_features(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by its distinct features; each byte is written as the character of that number."""

    def prepare():
        def work(texts):
            return {"features": [sorted({f.decode("latin-1") for w in words_of(t) for f in features_of(w)}) for t in texts]}

        return work

    return map_texts(rows, "text", {"features": ("array<string>", pa.list_(pa.string()))}, prepare)


def _telling_features(texts: DataFrame, groups: list[str], usual: list[float], most: int) -> list[str]:
    """Features that stand in a category's texts far more often than in clean ones, category by category.

    A feature must be so uneven that chance would hardly make one such among a million
    features.  Of a word's beginnings that stand in the same number of texts the longest is
    kept.  Texts are counted in Spark; only the telling features come to the driver.
    """
    toxic = F.col("label") != 0
    members = [toxic & F.col("group").eqNullSafe(F.lit(g)) for g in groups] + [toxic]
    number = lambda rows: F.sum(rows.cast("double"))
    counts = texts.select(F.explode("features").alias("feature"), "group", "label").groupBy("feature").agg(
        number(~toxic).alias("outside"),
        F.array(*(F.struct(F.lit(c).alias("category"), number(m).alias("inside"), F.lit(u).alias("usual")) for c, (m, u) in enumerate(zip(members, usual)))).alias("found"),
    )
    share = (F.col("inside") + 0.5) / (F.col("inside") + F.col("outside") + 1)
    evidence = F.col("inside") * F.log(share / F.col("usual")) + F.col("outside") * F.log((1 - share) / (1 - F.col("usual")))
    strong = (
        counts.select("feature", "outside", F.inline("found"))
        .where((F.col("inside") >= 3) & (share > 0.5))
        .withColumn("evidence", evidence)
        .where(F.col("evidence") > float(np.log(1e6)))
    )
    kept: dict[int, dict[tuple[float, float, str], str]] = {c: {} for c in range(len(members))}
    for r in sorted(strong.collect(), key=lambda r: (r.category, -r.evidence, -len(r.feature), r.feature)):
        kept[r.category].setdefault((r.inside, r.outside, r.feature[:3]), r.feature)
    return list(dict.fromkeys(f for found in kept.values() for f in list(found.values())[:most]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "toxic",
    group: str = "lang",
    sample: int = 6000,
    folds: int = 5,
    most_features: int = 150,
) -> ToxicityModel:
    """Train the chain on about ``sample`` labelled rows, drawn by ``key``.

    ``labels`` has ``key`` and the 0/1 column ``label``; ``docs`` has ``key``, ``text`` and
    ``group``.  The chain's categories are toxic text of each group, in code-point order (with
    the language as group: toxic German, toxic English, ...), then toxic text of any kind.
    Rows with a null key or label teach nothing.  A category with one kind of rows only
    predicts that kind; without labelled rows nothing is toxic.
    """
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label")).dropna()
    share = min(1.0, sample / max(known.count(), 1))
    drawn = F.broadcast(known.where(unit_hash("key", seed="toxicity") < share))  # about ``sample`` short rows
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.col(f"`{group}`").alias("group"))
    texts = written(_with_features(rows.join(drawn, "key")))
    sizes = {(r.group, r.toxic): r["count"] for r in texts.groupBy("group", (F.col("label") != 0).alias("toxic")).count().collect()}
    groups = sorted(g for g, is_toxic in sizes if is_toxic and g is not None)
    clean, toxic = (sum(n for (_, is_toxic), n in sizes.items() if is_toxic == t) for t in (False, True))
    categories = [f"{label}_{g}" for g in groups] + [label]
    # A category's share may be far higher among texts of its own kind, hence a tenth at least.
    usual = [min(max(n / max(n + clean, 1), 0.1), 0.999) for n in [sizes[g, True] for g in groups] + [toxic]]
    chosen = {f: i for i, f in enumerate(_telling_features(texts, groups, usual, most_features))}
    telling = F.array_intersect("features", F.array(*map(F.lit, chosen)).cast("array<string>"))
    seen = texts.select("key", "group", "label", F.size("features").alias("size"), telling.alias("telling")).collect()
    seen.sort(key=lambda r: (r.key, r.label, r.size))
    y = np.array([[bool(r.label) and r.group == g for g in groups] + [bool(r.label)] for r in seen], dtype=float).reshape(-1, len(categories))
    x = np.zeros((len(seen), len(chosen)))
    for i, r in enumerate(seen):
        x[i, [chosen[f] for f in r.telling]] = 1
    links, before = [], np.zeros((len(y), 0))
    fold = np.arange(len(y)) % folds
    for c, name in enumerate(categories):
        if not 0 < y[:, c].sum() < len(y):
            share = float(y[:, c].mean()) if len(y) else 0.0
            links.append((name, np.zeros(len(chosen)), np.zeros(c), 30.0 if share else -30.0))
            before = np.column_stack((before, np.full(len(y), share)))
            continue
        full = np.column_stack((x, before))
        unseen = np.zeros(len(y))
        for k in range(folds):
            w = _fit_linear(full[fold != k], y[fold != k, c])
            unseen[fold == k] = _sigmoid(full[fold == k] @ w[:-1] + w[-1])
        w = _fit_linear(full, y[:, c])
        links.append((name, w[: len(chosen)], w[len(chosen) : -1], float(w[-1])))
        before = np.column_stack((before, unseen))
    return ToxicityModel({f.encode("latin-1"): i for f, i in chosen.items()}, links)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Judge whole texts.

    Replaces ``text`` by ``p_<category>`` for each category of the chain, and ``toxic``:
    whether the last category's probability reaches ``threshold``.  A null or empty text has
    no features and is judged as such, which is clean in any corpus where most texts are.
    Rows are judged one by one; columns of the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"p_{link[0]}" for link in model.links]
    columns = {name: ("double", pa.float64()) for name in names} | {"toxic": ("boolean", pa.bool_())}

    def prepare():
        known = shared.value
        seen: dict[bytes, tuple[int, ...]] = {}

        def numbers(word: bytes) -> tuple[int, ...]:
            if word not in seen:
                if len(seen) >= 500_000:
                    seen.clear()
                seen[word] = tuple(known.features[f] for f in features_of(word) if f in known.features)
            return seen[word]

        def work(texts):
            x = np.zeros((len(texts), len(known.features)))
            for i, text in enumerate(texts):
                x[i, [n for word in words_of(text) for n in numbers(word)]] = 1
            p = known.probabilities(x)
            return {name: p[:, i] for i, name in enumerate(names)} | {"toxic": p[:, -1] >= threshold}

        return work

    return map_texts(docs.drop(*columns), text, columns, prepare)
