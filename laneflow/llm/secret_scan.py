"""Secrets in text: known shapes, and strings too random to be words.

Known shapes are found by patterns: assignments to password-like names, access
key ids and long hexadecimal strings.

Other keys have no fixed shape but are random.  Every long run of letters,
digits and the signs of base64 that has a digit is tested in the encoding that
its characters suggest:

* uniformity: the chi-squared statistic of its characters counts how often two
  places hold the same one.  Text does so more often than random data, so few
  coincidences speak against text, and the more so the longer the string;
* runs: switches between the lower and the upper half of the alphabet;
* serial correlation: neighbours that depend on each other, as in counted or
  repeated characters.

A string that looks non-random in the last two is no secret.  The p-values of
the first go through a false-discovery control over all texts, separately for
each doubling of the length, since short strings are many and prove little.

Everything runs in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.llm.storage import checkpointed
from laneflow.llm.tables import read_table

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 12
ACCESS = "(AKIA[A-Z0-9]{14,})"
HEX = "([0-9a-f]{16,})"
RUN = "((?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+)"
KINDS = ("assign", "access", "hex", "random")

HEX_DIGITS = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

# Chance that two characters of an identifier or a number are equal, by encoding.
TEXT_COINCIDENCE = {HEX_DIGITS: 0.12, BASE32: 0.07, BASE64: 0.055}
MAX_DEVIATIONS = 3.5
FALSE_DISCOVERY_RATE = 0.01
BINS_PER_DIGIT = 10  # resolution of p-values, in parts of a power of ten
MAX_BIN = 30 * BINS_PER_DIGIT


def _spans(text: str, pattern: str) -> Column:
    """All matches as (start, end, value), counted in characters; value is group 1."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    none = F.lit([]).cast("array<struct<start:int,end:int,value:string>>")
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), F.filter(spans, lambda s: s["end"].isNotNull())).otherwise(none)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _normal_cdf(z: Column) -> Column:
    """The logistic approximation of the normal distribution function."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def randomness_bin(value: Column, alphabet: str) -> Column:
    """How unlike text a string is: ``-log10(p)`` in bins, 0 if it is structured."""
    size, n = len(alphabet), F.length(value)
    chars = F.split(value, "")
    places = F.transform(chars, lambda c: F.instr(F.lit(alphabet), c) - 1.0)
    following = F.slice(places, F.lit(2), F.greatest(n - 1, F.lit(1)))
    pairs = F.arrays_zip(F.slice(places, F.lit(1), F.greatest(n - 1, F.lit(1))).alias("a"), following.alias("b"))

    counts = F.transform(F.array_distinct(chars), lambda c: (n - F.length(F.replace(value, c, F.lit("")))).cast("double"))
    coincidences = _sum(F.transform(counts, lambda k: k * (k - 1) / 2))
    expected = n * (n - 1) / 2 * TEXT_COINCIDENCE[alphabet]
    uniform = 2 * (F.sqrt(coincidences + 0.375) - F.sqrt(expected + 0.375))

    middle, spread = (size - 1) / 2, (size**2 - 1) / 12
    switches = _sum(F.transform(pairs, lambda p: ((p["a"] > middle) != (p["b"] > middle)).cast("double")))
    runs = (switches - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    serial = _sum(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))) / (spread * F.sqrt(n - 1))
    random = (F.abs(runs) <= MAX_DEVIATIONS) & (F.abs(serial) <= MAX_DEVIATIONS)
    digits = -F.log10(F.greatest(_normal_cdf(uniform), F.lit(1e-30)))
    return F.when(random, F.least(F.floor(digits * BINS_PER_DIGIT), F.lit(MAX_BIN))).otherwise(0).cast("int")


def _tested(span: Column) -> Column:
    """A candidate with its length class and the bin of its p-value."""
    digits = F.lower(F.translate(span["value"], "-", ""))  # hexadecimal keys may be upper-case or in groups
    is_hex = digits.rlike("^[0-9a-f]+$")
    value = F.when(is_hex, digits).otherwise(F.translate(span["value"], "-_", "+/"))
    bins = (F.when(is_hex, randomness_bin(value, HEX_DIGITS))
            .when(value.rlike("^[A-Z2-7]+$"), randomness_bin(value, BASE32))
            .otherwise(randomness_bin(value, BASE64)))
    return F.struct(span["start"].alias("start"), span["end"].alias("end"),
                    F.floor(F.log2(F.length(value))).cast("int").alias("length_class"), bins.alias("bin"))


def discovery_bins(candidates: DataFrame) -> dict[int, int]:
    """For each length class the least bin that counts as a discovery.

    The Benjamini-Hochberg rule on binned p-values: the largest p for which the
    share expected by chance among those found stays below the rate.
    """
    counts: dict[int, dict[int, int]] = {}
    for row in candidates.groupBy("length_class", "bin").count().collect():  # a few hundred rows for each class
        counts.setdefault(row["length_class"], {})[row["bin"]] = row["count"]
    least = {}
    for length_class, bins in counts.items():
        tests, found = sum(bins.values()), 0
        for b in sorted(bins, reverse=True):
            found += bins[b]
            if b and tests * 10 ** (-b / BINS_PER_DIGIT) <= FALSE_DISCOVERY_RATE * found:
                least[length_class] = b
    return least


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(spans)
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every text of ``docs``, without showing them.

    One row per input row: ``doc_id``, the numbers of spans of the known shapes
    (``n_assign``, ``n_access``, ``n_hex``), ``base_spans`` (these spans as
    kind:start:end, in characters, end exclusive) and ``spans`` (random strings
    included).  Null texts count as empty.  Repeated rows and null ids keep
    their own rows; other columns are ignored.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = text.select(
        "doc_id",
        F.filter(_spans("text", ASSIGN), lambda s: F.length(s["value"]) >= ASSIGNED_CHARS).alias("assign"),
        _spans("text", ACCESS).alias("access"), _spans("text", HEX).alias("hex"), _spans("text", RUN).alias("runs"))

    def of_kind(kind: str) -> Column:
        number = KINDS.index(kind)
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))

    marked = found.select("doc_id", "runs", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
                          F.concat(*[of_kind(k) for k in KINDS[:3]]).alias("base"))

    def is_new(run: Column) -> Column:
        return run["value"].rlike("[0-9]") & ~F.exists("base", lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"]))

    tested = checkpointed(marked.withColumn("runs", F.transform(F.filter("runs", is_new), _tested)))
    least = discovery_bins(tested.select(F.inline("runs")))
    passes = F.lit([least.get(c, MAX_BIN + 1) for c in range(32)])
    secrets = F.filter("runs", lambda r: r["bin"] >= F.element_at(passes, r["length_class"] + 1))
    random = F.transform(secrets, lambda r: F.struct(r["start"].alias("start"), F.lit(3).alias("kind"), r["end"].alias("end")))
    return tested.select("doc_id", "n_assign", "n_access", "n_hex", _listed(F.col("base")).alias("base_spans"),
                         _listed(F.concat("base", random)).alias("spans"))


def scan_secrets_query(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents; the known shapes also as one digest."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
