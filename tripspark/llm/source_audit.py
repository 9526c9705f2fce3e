"""How the words of one source differ from those of the others in its language.

Terms are counted without a Python object per word. In each chunk of texts, a term of up to 8 bytes
becomes one 64-bit word and one of up to 16 bytes two; these are radix-sorted, and equal neighbours are
counted as a run. Longer terms go to buckets by length, which are sorted as bytes. Only the counts leave a task,
those of many chunks added up. They travel once, by language and term, for sums per source and per language alike.
Shares are in billionths, smoothed and computed in whole numbers, so every rerun and partitioning agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.llm.tables import number, settle
from tripspark.session import broadcast_if_small

MIN_DOCS, TOP_TERMS = 30, 50
CHUNK_BYTES = 1 << 22
MERGE_ROWS = 1 << 21
"""A task adds up the counts of its chunks once it has so many."""
BLOCK_CELLS = 1 << 16
"""Sources times terms whose shares one task compares at a time."""
GROUPS_TO_BROADCAST = 100_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_TERM = np.zeros(256, bool)  # letters and every byte of a non-ASCII character
IN_TERM[97:123] = IN_TERM[128:] = True


def pack(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The up to eight bytes at each start as one number, the first byte highest, zeros behind."""
    at_byte = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    unused = (8 - np.minimum(length, 8)).astype(np.uint64) * np.uint64(8)
    return at_byte[start].astype(np.uint64) >> unused << unused


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by their words, least significant digit first."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word[order] >> np.uint64(shift)).astype(np.uint16)
            order = order[np.argsort(digit, kind="stable")]  # a radix sort for 16-bit numbers
    return order


def _buckets(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """Per length bucket: which terms it has, their sort keys, and their order."""
    for low, high in ((0, 8), (8, 16)):
        rows = np.flatnonzero((length > low) & (length <= high))
        words = [pack(data, start[rows] + at, length[rows] - at) for at in range(0, high, 8)]
        yield rows, words, radix_order(words)
    rest = np.flatnonzero(length > 16)
    width = np.ceil(np.log2(np.maximum(length[rest], 1))).astype(int)
    for bits in np.unique(width):
        rows = rest[width == bits]
        terms = np.array([data[s:s + n].tobytes() for s, n in zip(start[rows], length[rows])], f"S{1 << bits}")
        yield rows, [terms], np.argsort(terms, kind="stable")


def _spelled(keys: list[np.ndarray]) -> pa.Array:
    if keys[0].dtype.kind == "S":
        return pa.array(keys[0].tolist(), pa.binary()).cast(pa.string())
    letters = np.ascontiguousarray(np.stack(keys, axis=1).astype(">u8")).view(f"S{8 * len(keys)}")[:, 0]
    return pa.array(letters.tolist(), pa.binary()).cast(pa.string())


def count_runs(texts: list[bytes], group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """group, term, occurrences and texts with it; ``group`` numbers the texts in ascending order."""
    data = LOWER[np.frombuffer(b" " + b" ".join(texts) + b" " * 17, np.uint8)]
    edges = np.flatnonzero(np.diff(IN_TERM[data].view(np.int8)))
    start, length = edges[::2] + 1, edges[1::2] - edges[::2]
    text = np.searchsorted(np.cumsum([1] + [len(t) + 1 for t in texts]), start, "right") - 1
    for rows, keys, order in _buckets(data, start, length):
        if not len(rows):
            continue
        keys, doc = [k[order] for k in keys], text[rows[order]]
        of = group[doc]
        new = np.ones(len(rows), bool)
        new[1:] = of[1:] != of[:-1]
        for k in keys:
            new[1:] |= k[1:] != k[:-1]
        other = new.copy()
        other[1:] |= doc[1:] != doc[:-1]
        first = np.flatnonzero(new)
        yield (of[first], _spelled([k[first] for k in keys]), np.diff(np.append(first, len(rows))),
               np.add.reduceat(other.astype(np.int64), first))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term", "n", "docs"]
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
        cuts = [0, *np.flatnonzero(np.diff(part)) + 1, len(part)]
        for low, high in zip(cuts, cuts[1:]):
            rows = batch.slice(low, high - low)
            group, groups = number(zip(rows["lang"].to_pylist(), rows["source"].to_pylist()))
            order = np.argsort(group, kind="stable")
            texts = rows["text"].cast(pa.binary()).take(pa.array(order)).to_pylist()
            lang, source = (pa.array(names, pa.string()) for names in zip(*groups))
            none = np.zeros(len(groups), np.int64)
            yield pa.RecordBatch.from_arrays([lang, source, pa.array([""] * len(groups)), pa.array(none), pa.array(none)], names)
            for of, term, n, docs in count_runs(texts, group[order]):
                of = pa.array(of)
                yield pa.RecordBatch.from_arrays([lang.take(of), source.take(of), term, pa.array(n), pa.array(docs)], names)


def merge_counts(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same counts in fewer rows, as most terms of a chunk are in others too."""
    waiting, rows = [], 0

    def merged() -> Iterator[pa.RecordBatch]:
        names = waiting[0].schema.names
        added = pa.Table.from_batches(waiting).group_by(names[:3], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
        yield from added.select([*names[:3], "n_sum", "docs_sum"]).rename_columns(names).to_batches(max_chunksize=1 << 16)

    for batch in counts:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= MERGE_ROWS:
            yield from merged()
            waiting, rows = [], 0
    if waiting:
        yield from merged()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs, dealt by lang and term; an empty term stands for the source itself."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    found = docs.select(*text).mapInArrow(lambda batches: merge_counts(_count(batches)),
                                          "lang string, source string, term string, n long, docs long")
    return found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """One more than the whole billionths that ``count`` has of ``total``, each kept term counting five more."""
    whole = [f"cast({x} as decimal(25, 0))" for x in (f"{count} + 5", f"greatest({total} + 5 * kept, 1)")]
    return F.expr(f"1 + (1000000000BD * {whole[0]}) div {whole[1]}")


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between the shares of all sources, over the terms of one block."""
    base, own = rows[rows["term"].isna()], rows[rows["term"].notna()]
    sources = pd.Index(base["source"])
    term, terms = pd.factorize(own["term"])
    share = np.repeat(base["p"].to_numpy()[:, None], len(terms), axis=1)
    share[sources.get_indexer(own["source"]), term] = own["p"]
    out = [pd.DataFrame({"lang": rows["lang"].iloc[0], "source": sources[i], "item": sources.delete(i),
                         "value": np.delete(np.abs(share - share[i]).sum(axis=1), i)}) for i in range(len(sources))]
    return pd.concat(out)


def source_divergence(docs: DataFrame) -> DataFrame:
    """How far sources of a language are apart, and which terms each uses more than its language.

    Columns: lang, source, part, item, value, rank. In part ``pair``, item is another source and
    value the summed difference of their term shares; in part ``term``, item is one of up to
    ``TOP_TERMS`` terms that the source uses more than the language, and value by how much. Only terms in
    ``MIN_DOCS`` documents of a language count. Null text, lang and source read as empty text, and each row
    is a document. A source without terms still has the shares that smoothing gives it.
    """
    everywhere = Window.partitionBy("lang", "term")
    terms = (term_counts(docs).withColumns({"lang_n": F.sum("n").over(everywhere), "lang_docs": F.sum("docs").over(everywhere)})
             .filter((F.col("term") == "") | (F.col("lang_docs") >= MIN_DOCS)).drop("docs", "lang_docs"))
    terms = settle(terms, "source-terms")
    groups = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = (terms.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"), F.count(F.lit(1)).alias("sources"))
               .groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count_if(F.col("term") != "").alias("kept"),
                                    F.max("sources").alias("sources")))
    groups = settle(groups.join(by_lang, "lang"), "source-totals")
    own = (terms.filter("term <> ''").join(broadcast_if_small(groups, GROUPS_TO_BROADCAST), ["lang", "source"])
           .withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")}))

    blocks = F.ceil(F.greatest(F.col("kept") * F.col("sources"), F.lit(1)) / BLOCK_CELLS)
    cells = own.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", "p")
    absent = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source",
                           F.lit(None).cast("string").alias("term"), _share("0", "total").alias("p"))
    pairs = (cells.union(absent).groupBy("lang", "block")
             .applyInPandas(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    over = own.filter("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    parts = [pairs.withColumn("rank", ranked).withColumn("part", F.lit("pair")),
             over.withColumn("rank", ranked).filter(F.col("rank") <= TOP_TERMS).withColumn("part", F.lit("term"))]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")
