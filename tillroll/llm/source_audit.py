"""Which sources write differently: divergence of word use between the sources of a language.

Word counts come from one pass over the texts (single-pass in-memory indexing).
A task collects postings, that is occurrences of a term in a source, until its
block is full, and then spills them as a run sorted by term, cut by the hash of
the term into one part per shard.  A shard reads the parts of all runs in the order of
their first terms and merges them with a heap, so it holds only the parts that
overlap at the current term.

A group is one source of one language.  Its share of a term is
1 + floor(SCALE * (count + 1) / (N + V)), where N counts the group's occurrences
of the V terms that enough documents of the language have.  Two groups diverge by
the sum over these terms of floor((p - q)^2 / q).  Most terms are missing from
most groups.  So the sum starts with all terms taken as missing from both groups,
and each posting streams its corrections to that.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.storage import stored
from tillroll.llm.text_arrays import text_slices

SCALE = 1_000_000_000
BLOCK_POSTINGS = 400_000
BLOCK_BYTES = 1 << 28
PART_TERMS = 2048
PAIRS_AT_ONCE = 1 << 20

# A term is a run of ASCII letters and bytes of non-ASCII characters; only A to Z are lower-cased.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

# A part of a run: sorted terms joined by spaces and, per term, its postings.
PART_SCHEMA = "shard int, lang string, first binary, terms binary, sources array<string>, sizes binary, places binary, counts binary, docs binary"
TERM_SCHEMA = "lang string, term string, docs long, sources array<string>, counts array<long>"


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()


class Block:
    """Postings of the texts read so far: occurrences and documents per language, source and term."""

    def __init__(self):
        self.counts: dict[tuple[str, str], Counter] = {}
        self.docs: dict[tuple[str, str], Counter] = {}
        self.bytes = 0

    def add(self, lang: str, source: str, text: str) -> None:
        terms = terms_of(text)
        self.counts.setdefault((lang, source), Counter()).update(terms)
        self.docs.setdefault((lang, source), Counter()).update(set(terms))
        self.bytes += len(text)

    def full(self) -> bool:
        return self.bytes > BLOCK_BYTES or sum(map(len, self.counts.values())) > BLOCK_POSTINGS

    def run(self, shards: int) -> Iterator[dict]:
        """The block as one run, sorted by language, shard and term, in parts."""
        for lang in sorted({lang for lang, _ in self.counts}):
            sources = sorted(source for other, source in self.counts if other == lang)
            counters = [self.counts[lang, source] for source in sources]
            terms = list(chain.from_iterable(counters))
            if not terms:
                continue
            column = pa.array(terms, pa.binary())
            columns = {
                "shard": np.fromiter(map(zlib.crc32, terms), np.int64, len(terms)) % shards,
                "term": column,
                "place": np.repeat(np.arange(len(sources), dtype=np.int32), list(map(len, counters))),
            }
            order = pc.sort_indices(pa.table(columns), sort_keys=[(name, "ascending") for name in columns]).to_numpy()
            places = columns["place"][order]
            counts = np.fromiter(chain.from_iterable(c.values() for c in counters), np.int32, len(terms))[order]
            docs = [map(self.docs[lang, source].__getitem__, c) for source, c in zip(sources, counters)]
            docs = np.fromiter(chain.from_iterable(docs), np.int32, len(terms))[order]
            # The first posting of each term, and the first term of each part.
            first = np.flatnonzero(np.diff(column.dictionary_encode().indices.to_numpy()[order], prepend=-1))
            names = column.take(pa.array(order[first])).to_pylist()
            borders = np.append(np.flatnonzero(np.diff(columns["shard"][order][first], prepend=-1)), len(first))
            first = np.append(first, len(order))
            for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
                for low in range(start, end, PART_TERMS):
                    high = min(low + PART_TERMS, end)
                    span = slice(first[low], first[high])
                    yield {
                        "shard": int(columns["shard"][order[first[low]]]), "lang": lang, "sources": sources,
                        "first": names[low], "terms": b" ".join(names[low:high]),
                        "sizes": np.diff(first[low:high + 1]).astype(np.int32).tobytes(),
                        "places": places[span].tobytes(), "counts": counts[span].tobytes(), "docs": docs[span].tobytes(),
                    }


def _postings(part: dict) -> Iterator[tuple[bytes, int, list[tuple[str, int]]]]:
    """The terms of a part in order: term, documents, and (source, count) postings."""
    sizes, places, counts, docs = (np.frombuffer(part[name], np.int32) for name in ("sizes", "places", "counts", "docs"))
    ends = np.cumsum(sizes)
    term_docs = np.add.reduceat(docs, ends - sizes).tolist()
    postings = list(zip(map(part["sources"].__getitem__, places.tolist()), counts.tolist()))
    start = 0
    for term, end, n in zip(part["terms"].split(b" "), ends.tolist(), term_docs):
        yield term, n, postings[start:end]
        start = end


def merge_parts(parts: Iterator[dict]) -> Iterator[tuple[bytes, int, dict[str, int]]]:
    """Merge parts that come in the order of their first terms: term, documents, counts by source.

    The heap holds the next term of every part that has begun.  A term is done
    when no part that begins at or before it is left.
    """
    heap: list[tuple] = []
    current, docs, counts = None, 0, {}

    def taken(until: bytes | None):
        """Take terms from the heap up to the one at which the next part begins."""
        nonlocal current, docs, counts
        while heap and (until is None or heap[0][0] < until):
            term, number, n, postings, rest = heap[0]
            if term != current:
                if current is not None:
                    yield current, docs, counts
                current, docs, counts = term, 0, {}
            docs += n
            for source, count in postings:
                counts[source] = counts.get(source, 0) + count
            following = next(rest, None)
            if following:
                heapq.heapreplace(heap, (following[0], number, *following[1:], rest))
            else:
                heapq.heappop(heap)

    for number, part in enumerate(parts):
        yield from taken(part["first"])
        rest = _postings(part)
        term, n, postings = next(rest)
        heapq.heappush(heap, (term, number, n, postings, rest))
    yield from taken(None)
    if current is not None:
        yield current, docs, counts


def term_frequencies(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """Terms that at least ``min_docs`` documents of their language have, with counts by source.

    Takes text, lang and source, where null counts as ''.  There are as many
    shards as the session has shuffle partitions.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part_types = pa.schema([
        ("shard", pa.int32()), ("lang", pa.string()), ("first", pa.binary()), ("terms", pa.binary()),
        ("sources", pa.list_(pa.string())), *((name, pa.binary()) for name in ("sizes", "places", "counts", "docs")),
    ])

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts(block: Block) -> Iterator[pa.RecordBatch]:
            rows = []
            for part in block.run(shards):
                rows.append(part)
                if len(rows) == 64:
                    yield pa.RecordBatch.from_pylist(rows, part_types)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, part_types)

        block = Block()
        for batch in text_slices(batches):
            for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
                block.add(lang, source, text)
            if block.full():
                yield from parts(block)
                block = Block()
        yield from parts(block)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(row, 1).to_pylist()[0] for batch in batches for row in range(len(batch)))
        for lang, same in groupby(parts, key=lambda p: p["lang"]):
            rows = []
            for term, n, counts in merge_parts(same):
                if n >= min_docs:
                    rows.append((lang, term.decode("utf-8", "surrogatepass"), n, list(counts), list(counts.values())))
                if len(rows) == 10_000:
                    yield frequencies(rows)
                    rows = []
            if rows:
                yield frequencies(rows)

    def frequencies(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())]
        arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(arrays, ["lang", "term", "docs", "sources", "counts"])

    texts = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    runs = texts.mapInArrow(spill, PART_SCHEMA)
    # Terms of different shards never meet, so parts of several shards may be merged together.
    return runs.repartition(shards, "shard").sortWithinPartitions("lang", "first").mapInArrow(merge, TERM_SCHEMA)


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / total), exact for totals below 9 * 10^15."""
    quotient, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digits
    return quotient + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / q) for whole numbers."""
    return (p - q) ** 2 // q


class PairSums:
    """Sums by pair of groups; never more of them than the result has rows for the language."""

    def __init__(self, groups: int):
        self.groups = groups
        self.pairs, self.sums = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, left: np.ndarray, right: np.ndarray, values: np.ndarray) -> None:
        pairs, place = np.unique(np.append(self.pairs, left * self.groups + right), return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, place, np.append(self.sums, values))
        self.pairs, self.sums = pairs, sums

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.pairs // self.groups, self.pairs % self.groups, self.sums


def _pair_sums(terms: pa.RecordBatch, totals: np.ndarray, index: dict[str, int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Corrections of one language's terms to its pairs of groups: group, other group, change.

    ``totals`` is N + V of each group.
    """
    absent = shares(np.zeros_like(totals), totals)
    sizes = np.diff(terms.column("sources").offsets.to_numpy())
    groups = np.fromiter(map(index.__getitem__, terms.column("sources").flatten().to_pylist()), np.int64, sizes.sum())
    counts = terms.column("counts").flatten().to_numpy()
    p = shares(counts, totals[groups])
    everyone = np.arange(len(totals))

    # Where only one of two groups has the term.  Equal counts of a group change a sum equally.
    kinds, times = np.unique(np.stack([groups, p]), axis=1, return_counts=True)
    step = max(1, PAIRS_AT_ONCE // len(totals))
    for k in range(0, kinds.shape[1], step):
        one, share, often = kinds[0, k:k + step, None], kinds[1, k:k + step, None], times[k:k + step, None]
        left, right = (a.ravel() for a in np.broadcast_arrays(one, everyone))
        yield left, right, ((divergence(share, absent) - divergence(absent[one], absent)) * often).ravel()
        yield right, left, ((divergence(absent, share) - divergence(absent, absent[one])) * often).ravel()
    # Where both have it: put in the true value, take out the two corrections made above.
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    partners = np.repeat(sizes, sizes)
    upto = np.cumsum(partners)
    for low in range(0, int(upto[-1]) if len(upto) else 0, PAIRS_AT_ONCE):
        flat = np.arange(low, min(low + PAIRS_AT_ONCE, int(upto[-1])))
        a = np.searchsorted(upto, flat, side="right")
        b = starts[a] + flat - (upto[a] - partners[a])
        left, right = groups[a], groups[b]
        value = divergence(p[a], p[b]) + divergence(absent[left], absent[right])
        value -= divergence(p[a], absent[right]) + divergence(absent[left], p[b])
        yield left, right, value


def _ranked(rows: DataFrame, ranks: int | None = None) -> DataFrame:
    """Ranks by falling value, then item, within each group and part."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= ranks) if ranks else ranked


def _share(count: Column, total: Column) -> Column:
    """``shares`` as a column; decimals keep the product exact."""
    return F.expr("1L") + F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(SCALE), total.cast("decimal(20,0)"))


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """How the sources of each language diverge, and by which terms a source stands out.

    Takes text, lang and source (null: '') and ignores other columns.  Returns
    lang, source, part, item, value and rank.  Part ``pair`` compares a group
    with every other source of its language, also if it has no terms.  Part
    ``term`` lists the ``top_terms`` terms that a group uses more than its
    language does.  An empty table gives an empty result.

    The table of groups, one row for each source of each language, goes to every
    task; the result has one row for each two of them.
    """
    frequencies = stored(term_frequencies(docs, min_docs), "term_frequencies")
    postings = frequencies.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("p")).select(
        "lang", "term", F.col("p.sources").alias("source"), F.col("p.counts").alias("count")
    )
    terms = frequencies.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    sizes = postings.groupBy("lang", "source").agg(F.sum("count").alias("occurrences"))
    occurring = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    groups = occurring.join(sizes, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0)
    groups = stored(groups, "source_groups")
    by_lang: dict[str, list] = {}
    for row in groups.orderBy("lang", "source").collect():
        by_lang.setdefault(row["lang"], []).append((row["source"], row["occurrences"] + row["terms"], row["terms"]))

    def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {lang: [source for source, _, _ in rows] for lang, rows in by_lang.items()}
        index = {lang: {source: k for k, source in enumerate(part)} for lang, part in names.items()}
        totals = {lang: np.array([total for _, total, _ in rows], np.int64) for lang, rows in by_lang.items()}
        sums: dict[str, PairSums] = {}
        for batch in batches:
            start = 0
            for lang, same in groupby(batch.column("lang").to_pylist()):
                end = start + sum(1 for _ in same)
                whole = sums.setdefault(lang, PairSums(len(names[lang])))
                for part in _pair_sums(batch.slice(start, end - start), totals[lang], index[lang]):
                    whole.add(*part)
                start = end
        for lang, whole in sums.items():
            left, right, value = whole.result()
            rows = [[lang] * len(left), [names[lang][k] for k in left], [names[lang][k] for k in right], value]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, rows)), ["lang", "source", "item", "value"])

    total = F.col("occurrences") + F.col("terms")
    one = groups.select("lang", "source", "terms", total.alias("total"))
    two = groups.select("lang", F.col("source").alias("item"), total.alias("item_total"))
    p, q = _share(F.lit(0), F.col("total")), _share(F.lit(0), F.col("item_total"))
    missing = one.join(two, "lang").where((F.col("source") != F.col("item")) & (F.col("terms") > 0))
    missing = missing.select("lang", "source", "item", (F.call_function("div", (p - q) * (p - q), q) * F.col("terms")).alias("value"))
    without = one.join(two, "lang").where((F.col("source") != F.col("item")) & (F.col("terms") == 0)).select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    changes = frequencies.select("lang", "sources", "counts").mapInArrow(corrections, "lang string, source string, item string, value long")
    pairs = missing.union(without).union(changes.where("source <> item")).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    langs = groups.groupBy("lang").agg((F.sum("occurrences") + F.max("terms")).alias("lang_total"))
    used = frequencies.select(
        "lang", F.col("term").alias("item"), F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("lang_count"),
        F.explode(F.arrays_zip("sources", "counts")).alias("p"),
    )
    used = used.withColumn("source", F.col("p.sources")).join(F.broadcast(one), ["lang", "source"]).join(F.broadcast(langs), "lang")
    used = used.withColumn("a", _share(F.col("p.counts"), F.col("total"))).withColumn("b", _share(F.col("lang_count"), F.col("lang_total")))
    value = F.call_function("div", (F.col("a") - F.col("b")) * (F.col("a") - F.col("b")), F.col("b"))
    typical = used.where("a > b").select("lang", "source", "item", value.alias("value"))

    columns = ["lang", "source", "part", "item", "value", "rank"]
    by_pair = _ranked(pairs).withColumn("part", F.lit("pair")).select(*columns)
    return by_pair.union(_ranked(typical, top_terms).withColumn("part", F.lit("term")).select(*columns))
