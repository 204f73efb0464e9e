"""Passages that occur earlier in the corpus, found by parsing every document relative to the whole of it.

The reference is the corpus in the order of ids. The parse replaces the repeated
parts of a document by factors: so many words copied from an earlier place. The
index of the reference lies in blocks by hash, and each part is looked up in the
one block that can hold it. The parse takes the longest factors first:

1. Texts are cut into phrases of about 50 words, at places that depend on the
   words around them, so copies are cut alike. A phrase reaches 19 words into the
   next one, which makes every run of 20 words part of one phrase. A phrase that
   occurs earlier is a factor as a whole.
2. Only new phrases can hold the first place of a run. In these, repeats end at
   the factors' boundaries, so their runs of 20 words are looked up one by one.

Most runs occur once and are never looked up. Every run of 20 words names one of
its runs of eight words, the one with the least hash, as its anchor. Equal runs
name equal anchors, so only those whose anchor is named twice can be repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.frequent_keys import join_by_key
from faultline.llm.words import Words, sequence_hashes, stored, windows, words_of

# Equal runs come one after the other by id, then by their first word; texts with the same id and words are told apart.
PLACE = "struct(id, start, version)"
RUN = 20
ANCHOR = 8
INSIDE = RUN - ANCHOR + 1  # anchors in a run
CUT_MASK = np.uint64(7)  # one anchor in eight begins a phrase


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values, by their first position."""
    reach = 1
    while 2 * reach <= size:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - size + reach], values[size - reach:]) if reach < size else values


def anchored_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of ``RUN`` words within one text: hash, text, first word in that text, and hash of the anchor."""
    runs, at = windows(words, RUN)
    text = np.searchsorted(words.offsets, at, "right") - 1
    if not len(runs):
        return runs, text, at, runs
    short, short_at = windows(words, ANCHOR)
    hashes = np.zeros(len(words.hashes), np.uint64)
    hashes[short_at] = short
    return runs, text, at - words.offsets[text], _least(hashes, INSIDE)[at]


def phrases(runs: np.ndarray, text: np.ndarray, named: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first run of each phrase, all anchors, and where each phrase's anchors begin.

    An anchor is listed as often as it is named apart: once for neighbouring runs, twice if equal runs are among them.
    """
    new_text = np.concatenate([[True], text[1:] != text[:-1]])
    stretch = np.flatnonzero(new_text | np.concatenate([[True], named[1:] != named[:-1]]))
    equal = np.zeros(len(runs), bool)
    for lag in range(1, INSIDE):
        equal[lag:] |= runs[lag:] == runs[:-lag]
    twice = np.logical_or.reduceat(equal, stretch) | (np.diff(np.append(stretch, len(runs))) > INSIDE)
    begins = new_text[stretch] | (named[stretch] & CUT_MASK == 0)
    before = np.concatenate([[0], np.cumsum(1 + twice)])
    return stretch[begins], np.repeat(named[stretch], 1 + twice), before[:-1][begins]


def _phrases(docs: DataFrame) -> DataFrame:
    """All phrases: id, version (of the text), phrase (hash), start, length (in runs) and anchors."""
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(2)):
                runs, text, start, named = anchored_runs(words)
                if not len(runs):
                    continue
                first, anchors, cuts = phrases(runs, text, named)
                ends = np.append(first[1:], len(runs))
                lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(anchors)).astype(np.int32)),
                                                 pa.array(anchors.view(np.int64)))
                rows = pa.array(words.first + text[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array(sequence_hashes(runs, first, ends).view(np.int64)), pa.array(start[first].astype(np.int32)),
                     pa.array((ends - first).astype(np.int32)), lists],
                    names=["id", "version", "phrase", "start", "length", "anchors"])

    return docs.select("id", "version", "text").mapInArrow(
        run, f"id {kind}, version long, phrase long, start int, length int, anchors array<long>")


def _runs(docs: DataFrame) -> DataFrame:
    """The runs of new phrases whose anchor is named twice: id, version, start and run (hash).

    ``docs`` has columns id, version, text, new (start and length of each new phrase) and anchors (named twice).
    """
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(2)):
                runs, text, start, named = anchored_runs(words)
                keep = np.zeros(len(runs), bool)
                for k in range(len(words.offsets) - 1):
                    own = slice(*np.searchsorted(text, [k, k + 1]))
                    new, anchors = (batch.column(c)[words.first + k].values for c in (3, 4))
                    inside = np.zeros(own.stop - own.start + 1, np.int64)
                    np.add.at(inside, new.field(0).to_numpy(), 1)
                    np.add.at(inside, new.field(0).to_numpy() + new.field(1).to_numpy(), -1)
                    keep[own] = (np.cumsum(inside)[:-1] > 0) & np.isin(named[own], anchors.to_numpy().view(np.uint64))
                rows = pa.array(words.first + text[keep])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start[keep].astype(np.int32)),
                     pa.array(runs[keep].view(np.int64))], names=["id", "version", "start", "run"])

    return docs.select("id", "version", "text", "new", "anchors").mapInArrow(
        run, f"id {kind}, version long, start int, run long")


def factors(docs: DataFrame) -> DataFrame:
    """What is copied from earlier places: version, start, length (in runs), source (id, start, version)."""
    phrases = stored(_phrases(docs))
    index = stored(phrases.groupBy("phrase").agg(F.min(F.expr(PLACE)).alias("source"), F.count("*").alias("times"),
                                                 F.first("length").alias("length"), F.first("anchors").alias("anchors")))
    long = join_by_key(phrases.drop("anchors"), index.where("times > 1").select("phrase", "source", "times"), "phrase", "times")

    anchors = index.select(F.col("source.version").alias("version"), F.explode("anchors").alias("anchor"))
    named = stored(anchors.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1"))
    # What is gathered in a row belongs to one text.
    by_text = join_by_key(anchors, named, "anchor", "times").groupBy("version").agg(F.collect_list("anchor").alias("anchors"))
    new = index.groupBy("source.version").agg(F.collect_list(F.struct("source.start", "length")).alias("new"))
    runs = stored(_runs(docs.join(by_text.join(new, "version"), "version")))
    first = stored(runs.groupBy("run").agg(F.min(F.expr(PLACE)).alias("source"), F.count("*").alias("times")).where("times > 1"))
    short = join_by_key(runs, first, "run", "times").withColumn("length", F.lit(1))
    later = f"{PLACE} > source"
    return long.where(later).select("version", "start", "length", "source").union(
        short.where(later).select("version", "start", "length", "source"))


def longest(copied: pa.StructArray) -> list[dict]:
    """One text's factors in order, those that go on in the same source made one; lengths in words."""
    _, order = np.unique(copied.field(0).to_numpy(), return_index=True)  # a repeated row gives the same factors again
    copied = copied.take(pa.array(order))
    starts, lengths = (copied.field(k).to_numpy().astype(np.int64) for k in range(2))
    source_id, source_start, source_version = copied.field(2).flatten()
    places, versions = source_start.to_numpy(), source_version.to_numpy()
    goes_on = ((starts[1:] == starts[:-1] + lengths[:-1]) & (places[1:] == places[:-1] + lengths[:-1])
               & (versions[1:] == versions[:-1]))
    cuts = np.concatenate([[0], np.flatnonzero(~goes_on) + 1])
    last = np.append(cuts[1:], len(starts)) - 1
    columns = starts[cuts], starts[last] + lengths[last] - starts[cuts] + RUN - 1, source_id.take(pa.array(cuts)), places[cuts]
    return [dict(zip(("start", "length", "source_id", "source_start"), f)) for f in zip(*(c.tolist() for c in columns))]


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents without the passages that occur earlier: the id, n_words, n_removed, kept and factors.

    A word goes if it lies in a run of 20 words that also starts earlier: in a document with a smaller id, or before in
    the same one. Only the given texts count, not what is left of them. Words are split at ASCII white space and compared
    as they are, by 64-bit hashes of whole runs. ``kept`` is what stays, joined by single spaces. ``factors`` lists what
    went, in words: start and length, and the source_id and source_start it is copied from. Factors may overlap.

    A null text counts as empty. A null id comes before all others. Rows that repeat id and text count as one document
    and share its result. Different texts with one id count as one document, too: of equal runs the one further in goes,
    and all but one of those at the same place.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("version"), text.alias("text"))
    copied = factors(docs).groupBy("version").agg(F.collect_list(F.struct("start", "length", "source")).alias("copied"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, copied in zip(batch.column(1), batch.column(2)):
                words = text.as_py().encode().split()
                keep, parsed = np.ones(len(words), bool), []
                if copied.is_valid:
                    parsed = longest(copied.values)
                    for factor in parsed:
                        keep[factor["start"]:factor["start"] + factor["length"]] = False
                kept = b" ".join(words if keep.all() else compress(words, keep)).decode()
                rows.append((len(words), len(words) - int(keep.sum()), kept, parsed))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             names=["id", "n_words", "n_removed", "kept", "factors"])

    whole = docs.join(copied, "version", "left").select("id", "text", "copied")
    factor = pa.struct([("start", pa.int64()), ("length", pa.int64()),
                        ("source_id", docs.select("id").limit(0).toArrow().schema.field("id").type), ("source_start", pa.int64())])
    types = [pa.int64(), pa.int64(), pa.string(), pa.list_(factor)]
    kind = docs.schema["id"].dataType.simpleString()
    return whole.mapInArrow(run, f"id {kind}, n_words long, n_removed long, kept string, factors array<struct<start: long, "
                                 f"length: long, source_id: {kind}, source_start: long>>").withColumnRenamed("id", id_col)
