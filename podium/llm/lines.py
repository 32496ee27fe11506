"""Deletes passages that occurred before, in the same or another document.

Each document is a sequence of line numbers. Prefix doubling ranks the suffixes of
all sequences by their first 8, 16, 32, ... lines, which gives their order in the
suffix array. It starts with the first eight lines side by side, which rank suffixes as they are.
Suffixes with the same first lines form an interval of the array; an
interval whose common prefix is long enough is a repeated run, of which the first
copy stays.

A line of prose may be a whole paragraph, and a passage may be pasted into the middle
of one. So long lines are cut into shorter ones, of nine words on average, at words
whose hash is the least among their neighbours. A passage is then cut alike wherever
it stands, but for the few words at its ends.

Only lines that occur twice can be part of such a run. So the lines' hashes are written first; those
that occur again are found, and lines with such hashes are kept in stretches that are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.hashes import HashFilter, shared_hashes
from podium.llm.tables import discard, keyed, stored, unpacked
from podium.llm.words import Words, pieces, ranges, texts_of

PLACE = ["doc", "line"]
NEIGHBOURS = 4
# So many lines make the first ranks.
HEAD = 8
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
STEP = np.uint64(0x9E3779B97F4A7C15)


def short_lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The text, first word, number of words and hash of each line that isn't blank, long ones cut.

    Words are counted within the text, between white space.
    """
    from xxhash import xxh64_intdigest

    split = pc.split_pattern(texts, "\n")
    words = Words(split.values)
    hashes = np.fromiter(map(xxh64_intdigest, words.table), np.uint64, len(words.table))[words.codes]
    line = np.repeat(np.arange(len(words.counts)), words.counts)
    last = np.ones(len(line), bool)
    for n in range(1, NEIGHBOURS + 1):
        apart, less = line[n:] != line[:-n], hashes[:-n] < hashes[n:]
        last[:-n] &= apart | less
        last[n:] &= apart | (hashes[n:] < hashes[:-n])
    last[:-1] |= line[1:] != line[:-1]
    last[-1:] = True
    first = np.flatnonzero(np.concatenate([[True], last[:-1]])[: len(last)])
    length = np.diff(np.append(first, len(line)))
    powers = np.multiply.accumulate(np.full(length.max(initial=1), STEP))
    total = np.add.reduceat(hashes * powers[ranges(np.zeros_like(length), length)], first) if len(first) else hashes
    starts = words.starts[split.offsets.to_numpy()]
    text = np.searchsorted(starts, first, side="right") - 1
    return text, first - starts[text], length, (total ^ (total >> np.uint64(31))) * STEP


def _cut_texts(docs: DataFrame) -> DataFrame:
    """``doc``, ``doc_id`` and the lines of each text: their ``hashes`` (64 bits each) and ``lengths`` in words (32 bits each)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            text, _, length, hashes = short_lines(texts_of(batch))
            starts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            packed = [(8 * starts, hashes), (4 * starts, length.astype(np.int32))]
            packed = [pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(x.astype(np.int32)), pa.py_buffer(y)]) for x, y in packed]
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["doc_id"], *packed], ["doc", "doc_id", "hashes", "lengths"])

    kinds = f"doc long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, hashes binary, lengths binary"
    return docs.select("doc", "doc_id", F.col("text").cast("string")).mapInArrow(cut, kinds)


def _numbers(packed: pa.Array, kind: type) -> np.ndarray:
    """All numbers that an array of binary values holds, one value after the other."""
    return np.frombuffer(b"".join(packed.to_pylist()), kind)


def spans(length: np.ndarray, stretch: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line the shortest runs of ``min_words`` words that begin with it, and how far others reach over it.

    ``stretch`` tells which lines a run may join. The runs of line ``i`` have ``least[i]`` to ``most[i]`` lines, or none if
    ``least[i]`` is 0: all runs that would be too short without their first or without their last line. ``depth`` is the largest power
    of two that a run over this line reaches in lines, or 0.
    """
    n, at = len(length), np.arange(len(length))
    ends = np.cumsum(length)
    stop = np.searchsorted(stretch, stretch, side="right")
    # The first line after the shortest run.
    after = np.searchsorted(ends, ends - length + min_words) + 1
    least = np.where(after <= stop, after - at, 0)
    following = np.minimum(np.append(after[1:], n + 1), stop + 1)
    most = np.where(least > 0, np.maximum(following - 1 - at, least), 0)
    depth = np.zeros(n, np.int64)
    for i in range(int(most.max(initial=0)).bit_length()):
        reach = np.maximum.accumulate(np.where(most >= 1 << i, at + most, 0))
        depth[reach > at] = 1 << i
    return least, most, depth


def _repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines that may be part of a repeated run: ``doc``, ``doc_id``, ``line`` (its number), ``at`` (its first word), ``words``,
    ``head``, the hashes of the first lines from this one on, and what :func:`spans` tells.

    A head has as many lines as the longest run that begins with it, or ``HEAD`` if longer runs reach over it, where so many follow.
    """
    texts = stored(_cut_texts(docs), "cut-texts")
    hashes = stored(shared_hashes(texts.select("hashes"), lambda batch: _numbers(batch["hashes"], np.uint64).copy()), "repeated-hashes")
    twice = HashFilter(hashes)
    discard(hashes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "hashes", limit=1 << 20):
            hashes, length = _numbers(batch["hashes"], np.uint64), _numbers(batch["lengths"], np.int32).astype(np.int64)
            text = np.repeat(np.arange(batch.num_rows), pc.binary_length(batch["hashes"]).to_numpy() // 8)
            first = np.searchsorted(text, text)
            number, at = np.arange(len(text)) - first, np.cumsum(length) - length
            at -= at[first]
            kept = np.flatnonzero(twice(hashes))
            text, number, at, length, hashes = (x[kept] for x in (text, number, at, length, hashes))
            new = np.append(True, (text[1:] != text[:-1]) | (number[1:] != number[:-1] + 1))[: len(text)]
            stretch = np.cumsum(new)
            least, most, depth = spans(length, stretch, min_words)
            kept = np.flatnonzero(depth)
            following = np.searchsorted(stretch, stretch[kept], side="right") - kept
            size = np.minimum(np.where(depth[kept] >= HEAD, HEAD, np.minimum(most[kept], HEAD)), following)
            head = pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), hashes[ranges(kept, size)].view(np.int64))
            own = [batch[c].take(pa.array(text[kept])) for c in ("doc", "doc_id")]
            columns = [pa.array(x[kept].astype(np.int32)) for x in (number, at, length, least, most, depth)]
            yield pa.RecordBatch.from_arrays([*own, *columns, head], [*own_names, "line", "at", "words", "span", "longest", "depth", "head"])

    own_names = ["doc", "doc_id"]
    kinds = f"doc long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, line int, at int, words int, span int, longest int, depth int, head array<long>"
    lines = stored(texts.mapInArrow(cut, kinds), "repeated-lines")
    discard(texts)
    return lines


def _doubled(ranked: DataFrame, reach: int) -> DataFrame:
    """Rank suffixes by twice as many lines: by their rank, then by that of the suffix ``reach`` lines on.

    Those whose first lines don't recur go: no repeated run begins with them, and none that is longer holds them.
    """
    later = ranked.select("doc", (F.col("line") - reach).alias("line"), F.col("rank").alias("next"))
    pairs = ranked.join(later, PLACE)
    smaller = Window.partitionBy("rank").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
    counts = pairs.groupBy("rank", "next").count().where("count > 1").withColumn("more", F.coalesce(F.sum("count").over(smaller), F.lit(0)))
    better = F.struct(F.col("rank.head").alias("head"), (F.col("rank.before") + F.col("more")).alias("before"))
    return pairs.join(counts.drop("count"), ["rank", "next"]).withColumn("rank", better).drop("next", "more")


def repeated_runs(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Lines of later copies: ``doc``, ``at`` (the first word, from 0) and ``words``, their number.

    ``docs`` has ``doc`` (unique), ``doc_id`` and ``text``. The first copy is that
    in the smallest ``doc_id``, then ``doc``, then line.
    """
    lines = _repeated_lines(docs, min_words)
    longest = lines.agg(F.max("longest")).first()[0] or 0
    # Runs of fewer lines than a head are intervals of suffixes whose heads begin alike.
    short = lines.where((F.col("span") > 0) & (F.col("span") < HEAD)).withColumn("span", F.explode(F.sequence("span", F.least("longest", F.lit(HEAD - 1)))))
    short = short.select("doc", "doc_id", "line", "span", F.col("head")[0].alias("opening"), F.xxhash64("span", F.slice("head", 1, F.col("span"))).alias("rest"))
    # A rank is a head and the number of smaller recurring suffixes that begin with it.
    ranked = lines.where((F.col("depth") >= HEAD) & (F.size("head") == HEAD))
    ranked = ranked.select("doc", "doc_id", "line", "span", "longest", "depth", F.struct("head", F.lit(0).cast("long").alias("before")).alias("rank"))
    reach, found, written = HEAD, [stored(short, "suffix-intervals")], [lines]
    while reach <= longest:
        # A span of up to twice the reach is covered by two ranks that may overlap.
        last = ranked.select("doc", F.col("line").alias("end"), F.col("rank").alias("last"))
        lengths = F.sequence(F.greatest("span", F.lit(reach)), F.least("longest", F.lit(2 * reach - 1)))
        own = ranked.where((F.col("span") > 0) & (F.col("span") < 2 * reach) & (F.col("longest") >= reach)).withColumn("span", F.explode(lengths))
        own = own.withColumn("end", F.col("line") + F.col("span") - reach)
        own = own.join(last, ["doc", "end"])
        own = own.select("doc", "doc_id", "line", "span", F.col("rank.head")[0].alias("opening"), F.xxhash64("span", "rank", "last").alias("rest"))
        found.append(stored(own, "suffix-intervals"))
        if 2 * reach <= longest:
            # Only lines under longer spans need longer ranks.
            ranked = stored(_doubled(ranked.where(F.col("depth") >= 2 * reach), reach), "ranked-suffixes")
            if len(written) > 1:
                discard(written.pop())
            written.append(ranked)
        reach *= 2
    written += found
    found = reduce(DataFrame.unionByName, found)
    interval = ["opening", "rest"]
    first = found.groupBy(*interval).agg(F.min(F.struct("doc_id", "doc", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = found.join(first, interval).where(F.struct("doc_id", "doc", "line") > F.col("first"))
    # A copy that overlaps the first one begins where that ends.
    begin = F.when(F.col("doc") == F.col("first.doc"), F.greatest("line", F.col("first.line") + F.col("span"))).otherwise(F.col("line"))
    gone = copies.select("doc", begin.alias("line"), (F.col("line") + F.col("span")).alias("stop")).where("line < stop")
    stop = F.max("stop").over(Window.partitionBy("doc").orderBy("line"))
    runs = lines.select("doc", "line", "at", "words").unionByName(gone, allowMissingColumns=True).withColumn("stop", stop).where("at is not null and line < stop")
    runs = stored(runs.select("doc", "at", "words"), "repeated-runs")
    for table in written:
        discard(table)
    return runs


def _without_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """``texts`` without their lists of ``runs`` of words and the white space after them; empty if no word is left.

    White space before the first word goes as well.
    """
    texts = pc.ascii_ltrim_whitespace(texts_of(pa.record_batch([texts], ["text"])))
    _, offsets, data = texts.buffers()
    offsets, data = np.frombuffer(offsets, np.int64)[: len(texts) + 1], np.frombuffer(data or b"", np.uint8)
    data = data[: offsets[-1]]
    blank = BLANK[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    words = np.flatnonzero(begins)
    text, run = pc.list_parent_indices(runs).to_numpy(), runs.flatten()
    first, number = (pc.struct_field(run, x).to_numpy().astype(np.int64) for x in ("first_word", "n_words"))
    stay = np.ones(len(words), bool)
    stay[ranges(np.searchsorted(words, offsets)[text] + first, number)] = False
    left = np.repeat(stay, np.diff(np.append(words, len(data))))
    ends = np.append(0, np.cumsum(left))[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(data[left])]).cast(pa.string())


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        changed = pc.greater(pc.list_value_length(batch["removed"]), 0)
        new = _without_runs(batch["text"].filter(changed), batch["removed"].filter(changed))
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pc.replace_with_mask(batch["text"], changed, new))


def drop_repeated_runs(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """``docs`` without later copies of runs of lines that hold ``min_words`` words or more.

    A passage pasted into other text holds some 20 words less in whole lines than it has,
    so 30 find those of 50 words. Adds ``removed``, the deleted lines by first word and number of words, counted
    between white space (a column of that name is replaced), and keeps all rows and other columns, but ``text`` is
    shorter; it is empty if only white space is left of it. White space doesn't tell lines apart; blank lines neither count
    nor break a run. Null texts stay null. Of repeated rows, the text stays in one.
    """
    rows = keyed(docs)
    runs = repeated_runs(rows.select(F.col("row").alias("doc"), F.col("own.doc_id").alias("doc_id"), "text"), min_words)
    spans = F.sort_array(F.collect_list(F.struct(F.col("at").alias("first_word"), F.col("words").alias("n_words"))))
    none = F.array().cast("array<struct<first_word:int,n_words:int>>")
    # Spark takes the lists to be as small as the compressed table of runs, so without the hint it may send all of them to every executor.
    removed = runs.groupBy(F.col("doc").alias("row")).agg(spans.alias("removed")).hint("merge")
    joined = rows.join(removed, "row", "left")
    joined = joined.select("own", F.col("text").cast("string"), F.coalesce("removed", none).alias("removed"))
    # In Python, as a caller's filter on the text can then not be pushed below its making, which would repeat it for each word.
    return unpacked(joined.mapInArrow(_shortened, joined.schema), docs.columns, removed=F.col("removed"))
