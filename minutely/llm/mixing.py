"""Mix documents of several domains to target weights, in Spark expressions only.

A classifier learned from labelled documents gives each document a probability
for every domain, so a document counts towards several domains in part. Rates
(how often a document is used) are then fitted by projected gradient descent:
the expected tokens of each domain, summed over all documents, should match the
targets, and no rate may be negative. Each step is one aggregation over a small
table, in which documents with nearly the same probabilities are one row. A rate
follows from a document's probabilities and the short list of steps so far, so
no state is stored per document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutely.llm.storage import stored

#: Labelled documents that the classifier learns from, at most (about).
SAMPLE_ROWS = 20_000
#: Word stems and traits that the classifier looks at.
FEATURES = 300
#: Letters at the beginning of a word that stand for it, so its other forms count alike.
STEM = 5
_SLOTS = 1 << 14
#: Standard deviations by which a feature's frequency must differ to be used.
_DISTINCT = 5.0
STEPS = 50
#: Steps of the classifier's fit over its sample, and the weight that keeps its evidence small.
NEWTON_STEPS = 15
RIDGE = 0.3
TOLERANCE = 1e-3
#: The fit has converged when a step leaves more than this share of the error.
CONVERGED = 0.999
#: Documents whose probabilities agree in this many decimals are fitted as one.
DECIMALS = 3


class DomainModel(NamedTuple):
    """Softmax regression over hashed features: a table of hashes and each domain's evidence in it."""

    domains: list[str]
    hashes: np.ndarray
    evidence: list[np.ndarray]
    start: list[float]


def _stem_hashes(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(F.substring(word, 1, STEM)))


def _held(df: DataFrame, **columns: Column) -> DataFrame:
    """Compute columns once, whatever later expressions read them: a one-row generator keeps them apart."""
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def _with_features(df: DataFrame) -> DataFrame:
    """Add the word count ``_words`` and the feature hashes ``_found`` of column ``_text``.

    Features are the distinct word stems and two traits: how varied the words are
    for the text's length, and how many symbols there are.
    """
    text = F.col("_text")
    df = _held(df, _all=_stem_hashes(text))
    df = _held(df, _distinct=F.array_distinct("_all"))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    variety = F.floor(F.size("_distinct") * 10 / F.greatest(F.size("_all"), F.lit(1)))
    density = F.least(F.floor(symbols * 20 / F.greatest(F.size("_all"), F.lit(1))), F.lit(5))
    length = F.floor(F.log2(F.size("_all") + F.lit(1.0)))
    traits = F.array(F.xxhash64(F.lit("variety"), variety, length), F.xxhash64(F.lit("symbols"), density))
    return df.withColumn("_words", F.size("_all")).withColumn("_found", F.concat("_distinct", traits)).drop("_all", "_distinct")


def learn_domains(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DomainModel:
    """Learn the domains of ``labels`` (``doc_id``, ``domain``) from the texts of ``docs``.

    About ``sample_rows`` labelled ids, chosen by hash, are used and sent to
    all executors. Rows with a null domain are ignored.
    """
    labels = labels.where("domain IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "domain")
    n = labels.count()
    part = int(min(1.0, sample_rows / max(n, 1)) * 1_000_000)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part)
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).join(F.broadcast(chosen), "doc_id")
    sample = stored(_with_features(sample).select("domain", "_found"), "labelled-features")
    sizes = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().orderBy("domain").collect()}
    domains, total = list(sizes), sum(sizes.values())
    if not domains:
        return DomainModel([], np.zeros(_SLOTS, np.int64), [], [])
    has = [F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)]
    counts = sample.select("domain", F.explode("_found").alias("h")).groupBy("h").agg(*has)
    share = (sum(F.col(f"n{k}") for k in range(len(domains))) + 1) / (total + 2)
    apart = [
        F.abs(F.col(f"n{k}") - share * size) / F.sqrt(share * (1 - share) * size + 1) for k, size in enumerate(sizes.values())
    ]
    strongest = F.greatest(*apart, F.lit(0.0))
    rows = counts.withColumn("z", strongest).where(F.col("z") > _DISTINCT).orderBy(F.desc("z"), "h").limit(FEATURES).collect()
    hashes = np.zeros(_SLOTS, np.int64)
    for row in reversed(rows):  # where two features share a slot, the stronger one stays
        hashes[row["h"] % _SLOTS] = row["h"]
    examples = sample.select("domain", _hits(hashes).alias("hits")).collect()
    return DomainModel(domains, hashes, *_softmax_regression(examples, domains, np.flatnonzero(hashes)))


def _slot(h: Column) -> Column:
    return F.pmod(h, F.lit(_SLOTS)).cast("int")


def _hits(hashes: np.ndarray) -> Column:
    """The features of ``_found`` that the model knows."""
    known = F.lit(hashes)
    return F.filter("_found", lambda h: F.get(known, _slot(h)) == h)


def _softmax_regression(examples: list, domains: list[str], slots: np.ndarray) -> tuple[list[np.ndarray], list[float]]:
    """Each domain's evidence per slot and its start value, from (domain, feature hashes) of the sample."""
    place = {int(slot): i for i, slot in enumerate(slots)}
    x = np.zeros((len(examples), len(slots) + 1), np.float64)
    x[:, -1] = 1
    y = np.zeros((len(examples), len(domains)), np.float64)
    for i, (domain, hits) in enumerate(examples):
        x[i, [place[h % _SLOTS] for h in hits]] = 1
        y[i, domains.index(domain)] = 1
    n, k = x.shape[1], len(domains)

    def odds_of(weights: np.ndarray) -> np.ndarray:
        odds = x @ weights
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def loss_of(weights: np.ndarray, p: np.ndarray) -> float:
        return float(-np.log(np.maximum((p * y).sum(axis=1), 1e-30)).sum() + RIDGE / 2 * (weights**2).sum())

    weights = np.zeros((n, k))
    p = odds_of(weights)
    loss = loss_of(weights, p)
    for _ in range(NEWTON_STEPS):
        curve = np.zeros((k * n, k * n))
        for a in range(k):
            for b in range(a, k):
                block = x.T @ (x * (p[:, a] * ((a == b) - p[:, b]))[:, None])
                curve[a * n : a * n + n, b * n : b * n + n] = curve[b * n : b * n + n, a * n : a * n + n] = block
        slope = (x.T @ (p - y) + RIDGE * weights).T.ravel()
        step = np.linalg.solve(curve + RIDGE * np.eye(k * n), slope).reshape(k, n).T
        while loss_of(weights - step, odds_of(weights - step)) > loss and np.abs(step).max() > 1e-6:
            step = step / 2
        weights = weights - step
        p = odds_of(weights)
        loss, before = loss_of(weights, p), loss
        if before - loss < 1e-4 * before:
            break
    evidence = [np.zeros(_SLOTS) for _ in domains]
    for table, column in zip(evidence, weights.T, strict=True):
        table[slots] = column[:-1]
    return evidence, [float(v) for v in weights[-1]]


def classify(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Give each document its domain probabilities.

    Returns ``row`` (the input row, all its columns untouched), ``n_words`` and
    ``posterior`` (an array in the order of ``model.domains``).
    """
    df = _with_features(docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("_text")))
    df = _held(df, _hits=_hits(model.hashes))

    def log_odds(start: float, evidence: np.ndarray) -> Column:
        table = F.lit(evidence)
        return F.aggregate("_hits", F.lit(start), lambda total, h: total + F.get(table, _slot(h)))

    logs = [log_odds(start, evidence) for start, evidence in zip(model.start, model.evidence, strict=True)]
    df = _held(df, _logs=F.array(*logs))
    df = _held(df, _odds=F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs"))))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b)
    df = _held(df, _total=total)
    return df.select("row", F.col("_words").cast("long").alias("n_words"), F.transform("_odds", lambda x: x / F.col("_total")).alias("posterior"))


def _rate(steps: list[list[float]], n: int) -> Column:
    """The rate after some gradient steps: each moves it against its domains' errors, but not below zero."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    table = F.lit(np.array(steps).ravel())
    move = lambda i: sum((F.get("posterior", F.lit(k)) * F.get(table, i * n + k) for k in range(n)), F.lit(0.0))
    return F.aggregate(F.sequence(F.lit(0), F.lit(len(steps) - 1)), rate, lambda r, i: F.greatest(F.lit(0.0), r - move(i)))


def fit_rates(classified: DataFrame, domains: list[str], targets: Mapping[str, float]) -> Column:
    """Fit document rates so that each domain's expected words reach its target share.

    The output is as large as the domains with a target allow without
    repeating the one with the largest share. Returns the rate as an expression
    over ``posterior``; its size depends on the steps taken, not on the data.
    """
    n = len(domains)
    if not n or not any(targets.get(d, 0) > 0 for d in domains):
        return F.lit(1.0)
    expected = lambda rate: [F.coalesce(F.sum(F.col("n_words") * F.get("posterior", F.lit(k)) * rate), F.lit(0.0)) for k in range(n)]
    words_of = [F.sum(F.col("n_words") * F.get("posterior", F.lit(k))).alias(f"w{k}") for k in range(n)]
    alike = classified.groupBy(F.transform("posterior", lambda p: F.round(p, DECIMALS)).alias("near")).agg(
        F.sum("n_words").alias("n_words"), *words_of
    )
    mean = F.array(*[F.col(f"w{k}") / F.col("n_words") for k in range(n)])
    classified = stored(alike.where("n_words > 0").select("n_words", mean.alias("posterior")), "alike-documents")
    have = np.array(classified.agg(*expected(F.lit(1.0))).first(), float)
    share = np.array([float(targets.get(d, 0.0)) for d in domains])
    main = int(share.argmax())
    goal = share * have[main] / share[main]
    scale = np.maximum(have, 1.0)
    steps: list[list[float]] = []
    now = have
    error, before = np.abs(now - goal).sum(), np.inf
    while len(steps) < STEPS and error > TOLERANCE * max(goal.sum(), 1.0) and error < CONVERGED * before:
        # Probabilities add up to one, so a full step in this scale cannot overshoot.
        steps.append(((now - goal) / scale).tolist())
        now = np.array(classified.agg(*expected(_rate(steps, n))).first(), float)
        error, before = np.abs(now - goal).sum(), error
    return _rate(steps, n)


def copies(rate: Column, key: Column) -> Column:
    """Whole number of uses for a rate; a hash of ``key`` decides about the fraction, so totals are kept on average."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return F.floor(rate + chance).cast("int")


def mix(
    docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], columns: Sequence[str] | None = None
) -> DataFrame:
    """Decide how often each of ``docs`` (``doc_id``, ``text``) is used so that domains reach their target shares.

    ``labels`` (``doc_id``, ``domain``) covers some of the documents. Returns
    the input ``columns`` (all by default) with ``n_words``, ``posterior``
    (domain to probability), ``rate`` and ``copies`` (0 leaves the document out);
    input columns with these names are replaced. A null text counts as empty.
    Without labels, or without a target for a labelled domain, every document
    is used once.
    """
    added = ("n_words", "posterior", "rate", "copies")
    names = [c for c in (columns or docs.columns) if c not in added]
    model = learn_domains(docs, labels)
    judged = classify(docs, model).select(*[F.col("row")[c].alias(c) for c in names], "n_words", "posterior")
    judged = stored(judged, "domain-posteriors")
    rate = fit_rates(judged, model.domains, targets)
    domains = F.array(*[F.lit(d) for d in model.domains]).cast("array<string>")
    return judged.withColumn("rate", rate).select(
        *names,
        "n_words",
        F.map_from_arrays(domains, "posterior").alias("posterior"),
        "rate",
        copies(F.col("rate"), F.col("doc_id")).alias("copies"),
    )
