"""Mixing text domains to target weights, with soft membership.

A naive Bayes classifier, learned from a labelled table, gives each document a
probability for every domain: labels may be missing or wrong, and a text may
belong to two domains.  Each document then gets a rate, the number of times it
enters the mix.  The rates are non-negative, make the expected tokens of every
domain meet its target, and stay as near to 1 as possible in the sense of least
squares.

That problem has one multiplier for each domain, and a document's rate is
``max(0, 1 - sum of probability * multiplier)``.  Projected gradient steps on
the multipliers need one sum per domain and pass, so nothing but those sums
leaves the executors.  All work on rows is done by Spark SQL functions.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.llm.storage import checkpointed
from laneflow.llm.tables import read_table

BUCKETS = 4096
ROWS_PER_DOMAIN = 1000  # labelled rows of each domain that the classifier is fitted on
HASHES = 1 << 48
# A text counts as this many independent words, so that long ones stay uncertain.
EVIDENCE_WORDS = 20
TOLERANCE = 1e-3
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
MAX_STEPS = 100


def word_buckets(text: Column) -> Column:
    """The hash bucket (from 1) of every word; a null text has none."""
    words = F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), "\n\t\r", "   "), " "), lambda w: w != "")
    return F.transform(words, lambda w: (F.pmod(F.xxhash64(w), F.lit(BUCKETS)) + 1).cast("int"))


def _sum_of(places: str, table: Column) -> Column:
    """Sum of the table's values at the given places."""
    return F.aggregate(places, F.lit(0.0), lambda total, place: total + F.element_at(table, place))


@dataclass
class DomainModel:
    """For each domain its prior and the log-probability of every bucket."""

    domains: list[str]
    priors: list[float]
    log_chances: list[list[float]]

    def probabilities(self, docs: DataFrame, *kept: str) -> DataFrame:
        """Columns ``kept``, ``n_tokens`` (words) and ``domain_chance``, an array in the order of ``domains``."""
        counted = docs.select(*kept, word_buckets(F.col("text")).alias("buckets"))
        # Read from a constant text, a long table is one constant and not thousands of them.
        tables = [F.from_json(F.lit(json.dumps(row)), "array<double>") for row in self.log_chances]
        sums = [_sum_of("buckets", table) for table in tables]
        scored = counted.select(*kept, F.size("buckets").alias("n_tokens"), F.array(*sums).alias("sums"))
        weight = F.lit(float(EVIDENCE_WORDS)) / F.greatest("n_tokens", F.lit(EVIDENCE_WORDS))
        scores = [F.col("sums")[k] * weight + math.log(p) for k, p in enumerate(self.priors)]
        scored = scored.select(*kept, "n_tokens", F.array(*scores).alias("scores"))
        raised = scored.select(*kept, "n_tokens", F.transform("scores", lambda s: F.exp(s - F.array_max("scores"))).alias("raised"))
        total = F.aggregate("raised", F.lit(0.0), lambda a, b: a + b)
        return raised.select(*kept, "n_tokens", F.transform("raised", lambda r: r / total).alias("domain_chance"))


def fit_domains(labelled: DataFrame, targets: dict[str, float] | None = None) -> DomainModel | None:
    """Learn from ``text`` and ``domain``, and ``doc_id`` if there is one.

    All rows count for the domains and their priors.  Words are learned from
    about ``ROWS_PER_DOMAIN`` rows of each domain, chosen by hash, so a rare
    domain is known as well as a common one.  With ``doc_id`` the choice tells
    copies of a text apart.  Rows without a domain are ignored.
    Returns None where no row has one.  A target for an unknown domain is an error.
    """
    key = F.col("doc_id") if "doc_id" in labelled.columns else F.lit(0)
    named = labelled.select("text", F.col("domain").cast("string").alias("domain"), key.alias("key")).where("domain is not null")
    sizes = {r["domain"]: r["count"] for r in named.groupBy("domain").count().collect()}
    if unknown := sorted(set(targets or {}) - set(sizes)):
        raise ValueError(f"no labelled row has the target domains {unknown}")
    if not sizes:
        return None
    limits = {d: HASHES * min(n, ROWS_PER_DOMAIN) // n for d, n in sizes.items()}
    limit = F.element_at(F.from_json(F.lit(json.dumps(limits)), "map<string,long>"), F.col("domain"))
    sample = named.where(F.pmod(F.xxhash64("text", "key"), F.lit(HASHES)) < limit)
    sample = sample.select("domain", word_buckets(F.col("text")).alias("buckets"))
    counts = sample.select("domain", F.explode("buckets").alias("b")).groupBy("domain", "b").count().collect()
    domains = sorted(sizes)
    table = {d: [0.5] * BUCKETS for d in domains}
    for row in counts:
        table[row["domain"]][row["b"] - 1] += row["count"]
    chances = [[math.log(n / sum(table[d])) for n in table[d]] for d in domains]
    return DomainModel(domains, [sizes[d] / sum(sizes.values()) for d in domains], chances)


def rate_column(multipliers: list[float]) -> Column:
    """The rate of a document, from its ``domain_chance``."""
    pull = sum((F.col("domain_chance")[k] * m for k, m in enumerate(multipliers)), F.lit(0.0))
    return F.greatest(F.lit(0.0), 1 - pull)


def _domain_tokens(members: DataFrame, n: int, rate: Column) -> list[float]:
    """Expected tokens of each domain when documents enter at ``rate``."""
    sums = [F.sum(F.col("n_tokens") * F.col("domain_chance")[k] * rate).alias(f"d{k}") for k in range(n)]
    return [x or 0.0 for x in members.agg(*sums).first()]


def fit_rates(members: DataFrame, model: DomainModel, targets: dict[str, float] | None, exponent: float = 0.7) -> list[float]:
    """Multipliers that bring the domains' expected tokens to their targets.

    ``targets`` weighs the domains.  Without it, a domain's weight is its share
    of tokens to the power of ``exponent``, which lifts small ones.  The size of
    the mix is the smallest for which no domain must shrink.
    """
    n = len(model.domains)
    now = _domain_tokens(members, n, F.lit(1.0))
    weights = [targets.get(d, 0.0) for d in model.domains] if targets else [(x / (sum(now) or 1)) ** exponent for x in now]
    size = (1 + 2 * TOLERANCE) * max((x / w for x, w in zip(now, weights, strict=True) if w > 0), default=0.0)
    wanted, multipliers = [w * size for w in weights], [0.0] * n
    for _ in range(MAX_STEPS):
        got = _domain_tokens(members, n, rate_column(multipliers))
        if all(abs(g - w) <= TOLERANCE * max(w, x, 1) for g, w, x in zip(got, wanted, now, strict=True)):
            break
        # Scaled by a domain's own tokens, a full step never overshoots.
        multipliers = [m + (g - w) / max(x, 1e-9) for m, g, w, x in zip(multipliers, got, wanted, now, strict=True)]
    return multipliers


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``domain_chance`` (by domain) and ``rate`` of every row of ``docs``.

    ``labelled`` has ``text`` and ``domain``.  Null and empty texts have no
    tokens and the domains' prior chances.  Without any labelled row every rate
    is 1.  Repeated rows and null ids keep their own rows; other columns are
    ignored.
    """
    model = fit_domains(labelled, targets)
    if model is None:
        none = F.lit(None).cast("map<string,double>")
        return docs.select("doc_id", F.size(word_buckets(F.col("text"))).alias("n_tokens"), none.alias("domain_chance"), F.lit(1.0).alias("rate"))
    members = checkpointed(model.probabilities(docs, "doc_id"))
    rate = rate_column(fit_rates(members, model, targets))
    named = F.map_from_arrays(F.lit(model.domains), "domain_chance")
    return members.select("doc_id", "n_tokens", named.alias("domain_chance"), rate.alias("rate"))


def mixed_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None,
                    least: float = 0.0) -> DataFrame:
    """``docs`` with each row repeated by its rate, which is raised to ``least``.

    A rate of 1.3 gives one row, and a second one for three documents in ten,
    chosen by a hash of the id and the text.  With ``least`` 1 no row is lost.
    """
    model = fit_domains(labelled, targets)
    if model is None:
        return docs
    members = model.probabilities(docs.select(F.struct("*").alias("doc"), "doc_id", "text"), "doc", "doc_id")
    sizes = checkpointed(members.select("n_tokens", "domain_chance"))
    chance = F.pmod(F.xxhash64("doc.doc_id", "doc.text"), F.lit(1_000_000)) / 1_000_000
    rate = F.greatest(F.lit(least), rate_column(fit_rates(sizes, model, targets)))
    copies = F.floor(rate + chance).cast("int")
    return members.select("doc", F.explode(F.array_repeat(F.lit(0), copies))).select("doc.*")


def language_rates(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``mixing_rates`` by ``lang``; weights of languages without documents are left out."""
    present = {r["lang"] for r in docs.where(F.col("lang").isin(*weights)).select("lang").distinct().collect()}
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    return mixing_rates(docs, labelled, {lang: weight for lang, weight in weights.items() if lang in present})


def mixing_rates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring the languages of the documents to ``LANGUAGE_WEIGHTS``."""
    return language_rates(read_table(spark, folder, "documents"), LANGUAGE_WEIGHTS)
