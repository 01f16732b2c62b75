"""Quality scores, secrets, mixing and the whole pipeline."""

from __future__ import annotations

import random
import re
import string

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from laneflow.llm import mixing, quality, secret_scan
from tests.conftest import data_dir


def test_quality_is_learned_without_the_held_out_labels(spark):
    folder = data_dir("sf0.01")
    scores = quality.score_quality_query(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95


def test_quality_without_positives_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, quality int")
    assert [r.score for r in quality.score_quality(docs, labels).collect()] == [1.0] * 3


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def test_known_secret_shapes_match_plain_patterns(spark):
    # Made-up credentials for the test.
    parts = ["password", "Token", "api_key", ":", "=", '"', " ", "\n", "AKIA", "ABCDEFGH1234567890", "deadbeef",
             "0123456789abcdef", "é😀", "secret", "Zz9+/", "abcdefghijkl"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1000)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.scan_secrets(docs).collect():
        text = texts[row.doc_id] or ""
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert row.base_spans == ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]


def test_random_strings_are_found_and_names_are_not(spark):
    rng = random.Random(0)
    # Made-up keys and identifiers for the test.
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) + "7" for _ in range(50)]
    names = [f"customer_account_settings_{i}_total_amount_{i}" for i in range(500)] + ["1234567890" * 4, "ab1" * 15]
    docs = spark.createDataFrame(list(enumerate(f"see {t} here" for t in keys + names)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(docs).collect()}
    assert sum(found[i] == "random:4:45" for i in range(50)) >= 45
    assert not any("random" in found[i] for i in range(50, len(found)))


def test_hexadecimal_keys_are_found_in_any_form(spark):
    rng = random.Random(0)
    # Made-up keys and numbers for the test.
    keys = ["".join(rng.choices("0123456789ABCDEF", k=k)) for k in (40, 64) for _ in range(50)]
    for letters in ("0123456789abcdef", "0123456789ABCDEF"):
        keys += ["-".join("".join(rng.choices(letters, k=k)) for k in (8, 4, 4, 4, 12)) for _ in range(50)]
    numbers = [f"2024-01-{i % 28 + 1:02}-0000-{i:08}" for i in range(100)] + ["ABCD-1234-" * 3 + "ABCD"]
    docs = spark.createDataFrame(list(enumerate(f"see {t} here" for t in keys + numbers)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(docs).collect()}
    hits = [f"random:4:{4 + len(k)}" == found[i] for i, k in enumerate(keys)]
    assert [sum(hits[i : i + 50]) >= 40 for i in range(0, 200, 50)] == [True] * 4, [sum(hits[i : i + 50]) for i in range(0, 200, 50)]
    assert not any("random" in found[i] for i in range(len(keys), len(found)))


def test_mix_meets_its_targets(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labelled = docs.select("text", F.col("lang").alias("domain"))
    targets = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    rates = mixing.mixing_rates(docs, labelled, targets)
    assert rates.count() == docs.count() and rates.where("rate < 0").count() == 0
    total = rates.select(F.explode("domain_chance"), "n_tokens", "rate").groupBy("key").agg(F.sum(F.col("value") * F.col("n_tokens") * F.col("rate")))
    tokens = dict(map(tuple, total.collect()))
    for domain, weight in targets.items():
        assert abs(tokens[domain] / sum(tokens.values()) - weight) < 0.01
    mixed = mixing.mixed_documents(docs, labelled, targets, least=1.0)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == docs.count()


def test_language_query_meets_its_weights(spark):
    rates = mixing.mixing_rates_query(spark, data_dir("sf0.01"))
    total = rates.select(F.explode("domain_chance"), "n_tokens", "rate").groupBy("key").agg(F.sum(F.col("value") * F.col("n_tokens") * F.col("rate")))
    tokens = dict(map(tuple, total.collect()))
    assert all(abs(tokens[d] / sum(tokens.values()) - w) < 0.01 for d, w in mixing.LANGUAGE_WEIGHTS.items())


def test_rare_domains_are_known_and_unknown_targets_are_errors(spark):
    common = spark.range(60_000).select(F.concat(F.lit("plain words "), "id").alias("text"), F.lit("common").alias("domain"))
    rare = spark.createDataFrame([("seldom seen terms", "rare"), ("seldom read terms", "rare")], "text string, domain string")
    labelled = common.union(rare)
    model = mixing.fit_domains(labelled)
    assert model.domains == ["common", "rare"] and model.priors == [60_000 / 60_002, 2 / 60_002]
    docs = labelled.select(F.monotonically_increasing_id().alias("doc_id"), "text")
    with pytest.raises(ValueError, match="missing"):
        mixing.mixing_rates(docs, labelled, {"common": 0.5, "missing": 0.5})


def test_pipeline_stages_keep_the_columns_of_documents(spark):
    folder = data_dir("odd")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    clashing = table.limit(60).withColumns({c: F.lit("x") for c in ("line", "place", "key", "code", "doc", "n_tokens", "dropped")})
    for docs in (clashing, clashing.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, folder)
            assert result.columns == docs.columns
            docs = result
    encoded = corpus_pipeline.run(spark, folder)
    assert 0.7 * table.count() < encoded.select("doc_id").distinct().count() < table.count()


def test_language_rates_of_odd_tables(spark):
    """No rows, one language only, and a language that consists of copies."""
    schema, weights = "doc_id long, text string, lang string, rate int", {"en": 0.5, "de": 0.5}
    assert mixing.language_rates(spark.createDataFrame([], schema), weights).collect() == []
    texts = [None, "", "the same words " * 40_000, "the same words", "the same words"]
    one = mixing.language_rates(spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)], schema), weights).collect()
    assert len(one) == 5 and all(abs(r.rate - 1) < 0.02 for r in one)
    copies = [(i, "immer derselbe Satz", "de", 1) for i in range(20_000)]
    model = mixing.fit_domains(spark.createDataFrame(copies, schema).withColumnRenamed("lang", "domain"))
    assert len(set(model.log_chances[0])) > 1  # its words were learned
