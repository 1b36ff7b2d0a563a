"""Benchmark questions in training documents, also with other numbers and names.

Windows of words from documents and benchmark items meet in a hash join; case and punctuation are
dropped. Texts are read twice: word for word, and as templates, in which numbers, names and units
give way to typed placeholders. Where templates meet, the placeholders must be filled consistently:
wherever the item repeats a value, the document has to repeat its own. Windows that are equal word
for word count in any case. An item counts as leaked when enough of its windows appear. An item
shorter than a window is searched as a whole, word for word.

Documents have far more windows than a benchmark. A bit map of fixed size over the benchmark's
window hashes goes to every task and lets through only windows that may have a partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.hashing import small_batches, text_bytes, window_hashes, word_hashes, word_spans
from lodestar.operators.joins import materialize

WINDOW_WORDS = 8
LEAST_WORDS = 4  # of a template's window, other than placeholders
LEAST_SHARE = 0.3  # of an item's windows
COMMON_SHARE = 0.001  # of all documents; a short item in more of them is an ordinary phrase
COMMON_TEXTS = 10  # which have to differ
MAP_BITS = 24
UNITS = ("mm cm m km in ft mi miles meters metres g kg lb lbs grams pounds tons ml l liters litres gallons s sec seconds min minutes "
         "h hours days weeks months years percent dollars cents euros usd eur degrees c f mph kmh watts volts")

_NUMBER, _NAME, _UNIT = (np.uint64(i) for i in (1, 2, 3))
_WORD = np.zeros(256, bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1),
       *range(0x80, 0x100)]] = True
_BREAK = np.zeros(256, bool)
_BREAK[list(b".!?:\n")] = True
_WINDOW = "words int, rich boolean, first int, window bigint, slots array<bigint>"


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, *word_spans(data))


_UNIT_HASHES = np.sort(_hashes(UNITS))


def _letters(data: np.ndarray) -> np.ndarray:
    """Places of the bytes that make up words or part them."""
    return np.flatnonzero(_WORD[data] | (data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))


def template_words(data: np.ndarray, lowered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in lower case, and with numbers, names and units as placeholders.

    A name is a capitalised word that does not start a sentence. ``lowered`` is the same text in lower case.
    """
    kept = _letters(data)
    letters = data[kept]
    starts, ends = word_spans(letters)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    lowered = lowered[_letters(lowered)]
    words = word_hashes(lowered, *word_spans(lowered))
    breaks = np.cumsum(_BREAK[data])[kept]
    first = letters[starts]
    second = letters[np.minimum(starts + 1, len(letters) - 1)]
    capital = ((first >= ord("A")) & (first <= ord("Z"))) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    opens = np.ones(len(starts), bool)
    opens[1:] = breaks[starts[1:]] > breaks[ends[:-1] - 1]
    number = np.add.reduceat((letters >= ord("0")) & (letters <= ord("9")), starts, dtype=np.int64) > 0
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & (_UNIT_HASHES[np.searchsorted(_UNIT_HASHES,
                                                           words[1:]).clip(max=len(_UNIT_HASHES) - 1)] == words[1:])
    return words, np.select([number, unit, capital & ~opens], [_NUMBER, _UNIT, _NAME], words)


def _windows(size: int, least: int, ids: list[str], lengths: list[int] | None = None, bits=None):
    """Windows of ``size`` words, by position and hash: all word for word, and as templates those with placeholders.

    Templates need ``least`` plain words; ``rich`` says which windows have them. A benchmark item shorter than
    ``size`` is one window. Documents, for which ``bits`` is given, have windows of all ``lengths`` of items.
    """
    def of_text(data: np.ndarray, lowered: np.ndarray, wanted: np.ndarray | None) -> Iterator[tuple]:
        words, template = template_words(data, lowered)
        slot = template <= _UNIT
        for n in lengths if lengths is not None else [min(size, len(words))]:
            if not 0 < n <= len(words):
                continue
            filled = np.concatenate([[0], np.cumsum(slot)])
            slots = filled[n:] - filled[:-n]
            rich = (n - slots >= least) | (n < size)
            plain = window_hashes(words, n)
            readings = [(np.arange(len(plain)), plain, False)]
            if n == size and len(at := np.flatnonzero(rich & (slots > 0))):
                readings.append((at, window_hashes(template, n)[at], True))
            for at, hashes, as_template in readings:
                if wanted is not None:
                    low = hashes & np.uint64((1 << MAP_BITS) - 1)
                    hit = (wanted[(low >> np.uint64(3)).astype(np.int64)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    at, hashes = at[hit], hashes[hit]
                if n < size:  # a short phrase may recur; once is enough
                    hashes, once = np.unique(hashes, return_index=True)
                    at = at[once]
                yield ([n] * len(at), rich[at].tolist(), at.tolist(), hashes.view(np.int64).tolist(),
                       [words[k:k + n][slot[k:k + n]].view(np.int64) if as_template else [] for k in at])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if bits is None else bits.value
        for rows in small_batches(batches):
            source, out = [], ([], [], [], [], [])
            for i, (data, lowered) in enumerate(zip(text_bytes(rows["text"]), text_bytes(rows["lowered"]))):
                for found in of_text(data, lowered, wanted):
                    source += [i] * len(found[0])
                    for values, more in zip(out, found):
                        values += more
            kinds = (pa.int32(), pa.bool_(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
            yield pa.record_batch([*[rows[c].take(pa.array(source, pa.int64())) for c in ids],
                                   *[pa.array(v, k) for v, k in zip(out, kinds)]],
                                  [*ids, "words", "rich", "first", "window", "slots"])
    return run


def _bit_map(windows: DataFrame) -> np.ndarray:
    low = F.col("window").bitwiseAND((1 << MAP_BITS) - 1)
    parts = windows.groupBy(F.shiftright(low,
                                         5).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast((window & {(1 << MAP_BITS) - 1}) % 32 as int))")).alias("bits"))
    out = np.zeros(1 << (MAP_BITS - 5), "<u4")
    for r in parts.toLocalIterator():
        out[r["at"]] = r["bits"]
    return out.view(np.uint8)


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
               least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names and units.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``. Returns a row per document and
    item: ``doc_id``, ``text_key`` (``xxhash64`` of the text), ``item_id``, ``share`` of the item's windows found, and
    ``reworded`` (some placeholder is filled differently) and ``certain``. Null and empty texts hold nothing. An item of
    fewer than ``size`` words is found wherever all of its words follow each other; if these are fewer than
    ``LEAST_WORDS``, or are common in the documents, that proves nothing and is not ``certain``. Repeated rows give one row.
    """
    text = F.col("text").cast("string")
    items = benchmark.select("item_id", text.alias("text"), F.lower(text).alias("lowered"))
    items = materialize(items.mapInArrow(_windows(size, LEAST_WORDS, ["item_id"]),
                                         f"item_id {items.schema['item_id'].dataType.simpleString()}, {_WINDOW}")
                        .dropDuplicates(["item_id", "first", "window"]), "benchmark_windows")
    lengths = sorted(r.words for r in items.select("words").distinct().collect())
    bits = docs.sparkSession.sparkContext.broadcast(_bit_map(items))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"), F.lower(text).alias("lowered"))
    found = texts.mapInArrow(_windows(size, LEAST_WORDS, ["doc_id", "text_key"], lengths, bits),
                             f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_key bigint, {_WINDOW}")

    filled = F.arrays_zip(F.col("i.slots").alias("item"), F.col("d.slots").alias("doc"))
    place = F.struct(F.col("i.first").alias("first"), F.col("i.rich").alias("rich"))
    as_template = F.size("i.slots") > 0
    met = found.alias("d").join(items.alias("i"), "window").select(
        "doc_id", "text_key", "item_id", (F.col("d.first") - F.col("i.first")).alias("shift"),
        F.when(~as_template, place).alias("equal"), F.when(as_template, place).alias("alike"), filled.alias("filled"))
    # Windows of one quotation lie equally far from their places in the item, so a group is no longer than the item.
    quoted = met.groupBy("doc_id", "text_key", "item_id", "shift").agg(
        F.collect_set("equal").alias("equal"), F.collect_set("alike").alias("alike"),
        F.array_distinct(F.flatten(F.collect_set("filled"))).alias("filled"))
    consistent = F.size("filled") == F.size(F.array_distinct(F.col("filled.item")))
    quoted = quoted.withColumn("windows", F.when(consistent, F.array_union("equal", "alike")).otherwise(F.col("equal")))
    leaks = quoted.where(F.size("windows") > 0).groupBy("doc_id", "text_key", "item_id").agg(
        F.array_distinct(F.flatten(F.collect_set("windows"))).alias("windows"),
        F.max(F.exists("filled", lambda f: f["item"] != f["doc"])).alias("reworded"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("first").alias("of"),
                                         F.countDistinct(F.when(F.col("rich"), F.col("first"))).alias("of_rich"),
                                         F.max("words").alias("words"))
    # Windows made up of numbers and names have no template, so a reworded item is measured by the others.
    share = F.greatest(F.size("windows") / F.col("of"),
                       F.try_divide(F.size(F.filter("windows", lambda w: w["rich"])), F.col("of_rich")))
    leaks = (leaks.join(sizes, leaks["item_id"].eqNullSafe(sizes["item_id"])).withColumn("share", share)
             .where(F.col("share") >= least_share)
             .select("doc_id", "text_key", leaks["item_id"], "share", "reworded", "words"))
    if not lengths or lengths[0] >= size:
        return leaks.withColumn("certain", F.lit(True)).drop("words")
    leaks = materialize(leaks, "benchmark_leaks")
    common = (leaks.where(F.col("words") < size).groupBy(F.col("item_id").alias("phrase")).agg(F.count_distinct("text_key").alias("n"))
              .where(F.col("n") > max(COMMON_TEXTS, COMMON_SHARE * docs.count())))
    rare = (F.col("words") >= LEAST_WORDS) & F.col("n").isNull()
    return leaks.join(common, F.col("item_id").eqNullSafe(F.col("phrase")), "left").select(
        "doc_id", "text_key", "item_id", "share", "reworded", ((F.col("words") >= size) | rare).alias("certain"))
