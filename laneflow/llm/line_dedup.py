"""Repeated lines across documents, exact or a few edits apart.

Of equal lines the first stays: the one with the smallest document id, then the
smallest line number.  A line that is near an earlier one goes as well, wherever
it stands.  The longer the shorter line of a pair, the more edits may lie
between them: one for every ``CHARS_PER_EDIT`` characters, up to ``MOST_EDITS``.

Near copies come from a segment-partition join.  Of ``edits + 1`` segments of a
line the edits must leave one untouched, so a similar line holds that segment at
nearly the same place.  There is one index for each narrow range of lengths; a
line enters, and probes, those of its own length and slightly shorter lines.
Only hashes are shuffled for that, packed into blocks.  Lines that share one
then meet and are verified by banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from laneflow.llm.edit_distance import within_edits
from laneflow.llm.storage import checkpointed
from laneflow.llm.tables import bound_text_batches, read_table
from laneflow.operators.joins import bounded_side, join_small
from laneflow.session import new_run_dir

MIN_CHARS = 30  # in shorter lines a single edit can change the meaning, so only exact repeats go
CHARS_PER_EDIT = 30
MOST_EDITS = 7
BLOCK_ROWS = 512
PAIRS_AT_ONCE = 1 << 16
CHARS_AT_ONCE = 1 << 18
LINES_PER_TASK = 50_000  # with about 20 keys each
FEW = 8
CLASS_CHARS = 32  # lines whose lengths differ by more than that rarely share an index
# Places in a segment, by how far it can have moved: any distance up to that lies between two of them.
MARKS = ((0,), (0, 1), (0, 1, 2), (0, 1, 3))

ENTRY = np.dtype([("key", np.uint64), ("line_id", np.int64)])
ODD = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93


def split_lines(docs: DataFrame) -> DataFrame:
    """All lines that are not empty, with their place and a hash.

    Rows that are equal in ``doc_id`` and ``text`` have the same ``doc_key``.
    """
    lines = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("length", F.length("line")).where("length > 0")
    return lines.select(F.struct("doc_id", "doc_key", "line_no").alias("place"), F.xxhash64("line").alias("line_id"), "length", "line")


def length_classes(min_edits: int, min_chars: int) -> list[tuple[int, int, int]]:
    """Least length, end and allowed edits of each class of lines that are cut alike."""
    starts = [min_chars, *(s for s in range(CHARS_PER_EDIT, CHARS_PER_EDIT * MOST_EDITS, CHARS_PER_EDIT) if s > min_chars)]
    following = max(CHARS_PER_EDIT * MOST_EDITS, min_chars + 1)
    while following < 1 << 31:
        starts.append(following)
        following += max(CLASS_CHARS, following // CLASS_CHARS)
    return [(a, b, max(min_edits, min(MOST_EDITS, a // CHARS_PER_EDIT))) for a, b in zip(starts, [*starts[1:], 1 << 31])]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD
    return (x ^ (x >> np.uint64(29))) * ODD


def _windows(width: int, edits: int) -> np.ndarray:
    """Columns: segment, whether it is counted from the end, distance from that end, and size of each hashed substring."""
    halves = [(False, edits // 2 + 1), (True, edits - edits // 2)]
    return np.array([(2 * i + from_end, from_end, i * width + mark, max(width - i, 0))
                     for from_end, segments in halves for i in range(segments) for mark in MARKS[i]], np.int64).T


def segment_keys(lines: list[str], classes: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that near lines have in common, and the number of each one's line.

    A line has keys for its own class of lengths and for the one before, if it
    is so little longer that it may be near a line of that class.

    One half of the segments is counted from the start of a line and one from
    its end.  One of the halves has fewer edits than segments.  There some
    segment ``i``, counted from outside, is untouched and has just ``i`` edits
    outside of it, so it has moved by ``i`` places at most.  Each line gives
    substrings at a few places of the segment, shorter by ``i``; for any such
    move two of them are the same characters.
    """
    sizes = np.array([len(line) for line in lines], np.int64)
    begins = np.cumsum(sizes) - sizes
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    # The hash of any substring is a difference of two sums, shifted to its start.
    powers = np.full(len(codes) + 1, BASE, np.uint64)
    powers[0] = 1
    sums = np.append(np.uint64(0), np.cumsum(_mixed(codes + np.uint64(1)) * np.cumprod(powers)[:-1], dtype=np.uint64))
    powers[1:] = pow(BASE, -1, 1 << 64)
    back = np.cumprod(powers)
    order = np.argsort(sizes, kind="stable")
    firsts = np.searchsorted(sizes[order], [first for first, _, _ in classes])
    lasts = np.searchsorted(sizes[order], [end + edits for _, end, edits in classes])
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for k in np.flatnonzero(firsts < lasts):
        first, _, edits = classes[k]
        chosen = order[firsts[k] : lasts[k], None]
        segment, from_end, distance, size = _windows(first // (edits + 1), edits)
        at = begins[chosen] + np.where(from_end, sizes[chosen] - distance - size, distance)
        at = np.clip(at, 0, len(codes) - size)  # substrings of no characters may lie outside
        hashes = _mixed((sums[at + size] - sums[at]) * back[at] + (segment + 16 * first).astype(np.uint64) * ODD)
        keys.append(hashes.ravel())
        owners.append(np.repeat(chosen, len(size)))
    return np.concatenate(keys), np.concatenate(owners)


def _groups(entries: np.ndarray) -> pd.DataFrame:
    """Lines that share a key; equal groups get equal names."""
    def differs(column: str) -> np.ndarray:
        return np.concatenate([[True], entries[column][1:] != entries[column][:-1], [True]])

    entries = entries[np.argsort(entries["key"])]
    new = differs("key") if len(entries) else np.ones(1, bool)
    entries = entries[~(new[1:] & new[:-1])] if len(entries) else entries  # most keys belong to one line
    entries = entries[np.lexsort((entries["line_id"], entries["key"]))]
    if len(entries):
        entries = entries[(differs("key") | differs("line_id"))[:-1]]
    if not len(entries):
        return pd.DataFrame({"key": np.zeros(0, np.int64), "line_id": np.zeros(0, np.int64)})
    starts = np.flatnonzero(differs("key"))
    counts = np.diff(starts)
    names = np.add.reduceat(_mixed(entries["line_id"].astype(np.uint64)), starts[:-1])
    kept = np.repeat(counts > 1, counts)
    return pd.DataFrame({"key": np.repeat(names, counts)[kept].astype(np.int64), "line_id": entries["line_id"][kept]})


def candidate_groups(lines: DataFrame, n_lines: int, classes: list[tuple[int, int, int]]) -> DataFrame:
    """``key`` and ``line_id``: lines that may be near each other have a key in common."""
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_lines // LINES_PER_TASK))
    buckets = 4 * tasks

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("line_id")
            texts, ids = batch["line"].tolist(), batch["line_id"].to_numpy()
            piece = np.cumsum([len(t) for t in texts]) // CHARS_AT_ONCE
            bounds = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
            found = [np.zeros(0, ENTRY)]
            for a, b in zip(bounds, bounds[1:]):
                keys, owners = segment_keys(texts[a:b], classes)
                found.append(np.empty(len(keys), ENTRY))
                found[-1]["key"], found[-1]["line_id"] = keys, ids[a:b][owners]
            entries = np.concatenate(found)
            bucket = (entries["key"] >> np.uint64(24)) % np.uint64(buckets)
            entries, sizes = entries[np.argsort(bucket, kind="stable")], np.bincount(bucket.astype(np.int64), minlength=buckets)
            used, ends = np.flatnonzero(sizes), np.cumsum(sizes)
            yield pd.DataFrame({"bucket": used, "entries": [entries[ends[k] - sizes[k] : ends[k]].tobytes() for k in used]})

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield _groups(np.frombuffer(b"".join([e for batch in batches for e in batch["entries"]]), ENTRY))

    packed = lines.select("line_id", "line").mapInPandas(pack, "bucket long, entries binary")
    return packed.repartition(tasks, "bucket").select("entries").mapInPandas(meet, "key long, line_id long").distinct()


def _letter_counts(line: str) -> np.ndarray:
    return np.bincount(np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32) & 63, minlength=64)


def _earlier(members: list[dict]) -> Iterator[tuple[dict, list[dict]]]:
    """Each open line of a sorted group with the earlier ones that may be near it."""
    lengths = np.array([m["length"] for m in members])
    counts = np.array([_letter_counts(m["line"]) for m in members], np.int32) if len(members) > FEW else None
    for i, member in enumerate(members):
        if member["open"] and i:
            may = np.abs(lengths[:i] - lengths[i]) <= MOST_EDITS
            if counts is not None:  # an edit changes the counts of two letters at most
                may &= np.abs(counts[:i] - counts[i]).sum(axis=1) <= 2 * MOST_EDITS
            earlier = [members[j] for j in np.flatnonzero(may) if members[j]["line_id"] != member["line_id"]]
            if earlier:
                yield member, earlier


def _later_copies(blocks: DataFrame, classes: list[tuple[int, int, int]]) -> DataFrame:
    """``line_id`` and ``length`` of open lines that are near an earlier line of their block."""
    starts, allowed = np.array([c[0] for c in classes]), np.array([c[2] for c in classes])

    def near(pairs: list[tuple[dict, dict]]) -> Iterator[dict]:
        lengths = np.array([(a["length"], b["length"]) for a, b in pairs], np.int64).reshape(-1, 2)
        limits = allowed[np.searchsorted(starts, lengths.min(axis=1), "right") - 1]
        limits[np.abs(lengths[:, 0] - lengths[:, 1]) > limits] = -1
        for limit in set(limits.tolist()) - {-1}:
            some = [pairs[i] for i in np.flatnonzero(limits == limit)]
            found = within_edits([a["line"] for a, _ in some], [b["line"] for _, b in some], limit)
            yield from (b for (_, b), is_near in zip(some, found, strict=True) if is_near)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[int] = set()
        for batch in batches:
            later: dict[int, int] = {}
            waiting = [x for members in batch["members"] for x in _earlier(members)]
            first, size = 0, 1
            while waiting:  # one near line is enough, so most need few comparisons
                waiting = [(b, earlier) for b, earlier in waiting if b["line_id"] not in done and len(earlier) > first]
                pairs = ((a, b) for b, earlier in waiting for a in earlier[first : first + size])
                while some := list(islice(pairs, PAIRS_AT_ONCE)):
                    later |= {b["line_id"]: b["length"] for b in near(some)}
                done |= later.keys()
                first, size = first + size, 4 * size
            yield pd.DataFrame({"line_id": list(later.keys()), "length": list(later.values())}, dtype=np.int64)

    return blocks.select("members").mapInPandas(verify, "line_id long, length int").distinct()


def near_copies(lines: DataFrame, n_lines: int, min_edits: int, min_chars: int) -> DataFrame:
    """``line_id`` and ``length`` of lines that are near an earlier one.

    Large groups are searched in blocks.  Lines that have a near one in their
    own block are settled; only the others meet all blocks.
    """
    classes = length_classes(min_edits, min_chars)
    groups = checkpointed(candidate_groups(lines, n_lines, classes))
    texts = join_small(lines, groups.select("line_id").distinct(), "line_id")
    texts = checkpointed(texts.groupBy("line_id", "length").agg(F.min("place").alias("place"), F.first("line").alias("line")))
    sizes = groups.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("n"))
    own = groups.join(sizes, "key").withColumn("own", F.expr("int(pmod(line_id, n))"))

    def found(members: DataFrame, *block: str) -> DataFrame:
        member = F.struct("place", "line_id", "length", "line", "open")
        blocks = members.join(texts, "line_id").groupBy(*block).agg(F.sort_array(F.collect_list(member)).alias("members"))
        return checkpointed(_later_copies(blocks, classes))

    settled = found(own.withColumn("open", F.lit(True)), "key", "own")
    large = own.where("n > 1")
    unsettled = large.join(settled, "line_id", "left_anti")
    rest = unsettled.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("n_open"))
    asked = unsettled.join(rest, "key").select(
        "key", "line_id", F.explode(F.expr("sequence(0, n - 1)")).alias("own"), F.expr("int(pmod(xxhash64(line_id), n_open))").alias("asking"), F.lit(True).alias("open"))
    held = large.join(rest, "key").select("key", "line_id", "own", F.explode(F.expr("sequence(0, n_open - 1)")).alias("asking"), F.lit(False).alias("open"))
    return settled.union(found(asked.union(held), "key", "own", "asking")).distinct()


def repeated_lines(docs: DataFrame, min_edits: int, min_chars: int) -> DataFrame:
    """``doc_key`` and the numbers of the lines (``dropped``) that repeat earlier ones."""
    spark = docs.sparkSession
    lines = split_lines(docs)
    path = new_run_dir(spark, "lines")
    lines.drop("line").write.parquet(path)  # a tenth of the text, read twice
    places = spark.read.parquet(path)
    copies = places.groupBy("line_id", "length").agg(F.min("place").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copies, _ = bounded_side(copies)
    firsts = lines.where(F.col("length") >= min_chars).join(copies, ["line_id", "length"], "left").where("kept is null or place = kept").drop("kept")
    near = near_copies(firsts, places.count(), min_edits, min_chars).withColumn("near", F.lit(True))
    rules = copies.join(near, ["line_id", "length"], "full")
    found = join_small(places, rules, ["line_id", "length"]).where("near or place <> kept")
    return found.groupBy("place.doc_key").agg(F.collect_set("place.line_no").alias("dropped"))


@F.pandas_udf(StringType())
def _without(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def kept(lines: list[str], numbers: set[int]) -> str:
        return "\n".join(line for i, line in enumerate(lines) if i not in numbers)

    return pd.Series([None if d is None else kept(t.split("\n"), set(d)) for t, d in zip(text, dropped, strict=True)], dtype=object)


# Spark calls a deterministic function again wherever its result is filtered: twice the work, and twice the Python workers.
_without = _without.asNondeterministic()


def drop_repeated_lines(docs: DataFrame, min_edits: int = 1, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without lines that repeat an earlier line of any document.

    Returns columns ``doc`` (the input row), ``text`` (what is left of it) and
    ``n_dropped``.  Exact repeats go at any length, except for empty lines; lines
    shorter than ``min_chars`` characters have no near copies.  From there on
    ``min_edits`` edits are allowed at least.
    Null and empty texts stay as they are; null ids sort first.  Rows that are
    equal in ``doc_id`` and ``text`` count as one document and keep the same
    lines, but a line repeated inside a document stays only once.
    """
    bound_text_batches()
    repeated, _ = bounded_side(repeated_lines(docs, min_edits, min_chars))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("doc_key")).join(repeated, "doc_key", "left")
    changed = _without(F.when(F.col("dropped").isNotNull(), F.col("doc.text")), F.col("dropped"))
    return rows.select("doc", F.coalesce(changed, F.col("doc.text")).alias("text"),
                       F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))


def without_repeated_lines(docs: DataFrame, min_edits: int = 1, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with shortened texts; a document of which nothing new is left goes.

    ``n_chars``, where there is such a column, follows the text.
    """
    cleaned = drop_repeated_lines(docs, min_edits, min_chars)
    cleaned = cleaned.where((F.col("n_dropped") == 0) | (F.trim(F.translate("text", "\n", " ")) != ""))
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[columns.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def drop_repeated_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated lines."""
    cleaned = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc.doc_id", "text", "n_dropped")
