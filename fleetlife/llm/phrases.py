"""Find phrases of two to four words that occur together more often than by chance.

Every word of a text starts a suffix: the words from there to the end of its piece.  Phrases
are counted by sorting such suffixes.

1. Words and pairs of words are counted by hash.  What remains is a filter of fixed size with
   the leading words that occur often enough; it may let others pass, never the reverse.
2. Suffixes are cut where the filter ends them and sent to tasks by their two leading words.
   The suffixes of a very common pair go to many tasks, by their third word.
3. Each task sorts its suffixes word by word with a three-way quicksort.  The suffixes that
   equal the pivot in one more word are a phrase, and their number is its count.  Parts that
   are too small for any phrase are abandoned unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.frames import pieces
from fleetlife.llm.shingles import BASE, BYTE_VALUES, INVERSE, mix
from fleetlife.session import cut_lineage

# Texts end and pieces end at these bytes; words end at spaces and tabs as well.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
TO_LINES = bytes.maketrans(PIECE_ENDS, b"\n" * len(PIECE_ENDS))
BETWEEN_WORDS = np.zeros(256, bool)
BETWEEN_WORDS[[9, 10, 32]] = True

SLAB_BYTES = 2 << 20
PART_BYTES = 32 << 20
COUNT_AT_ONCE = 4_000_000
FILTER_BITS = 26
# The suffixes of a pair that occurs more often go to many tasks.
COMMON_PAIR = 1_000_000


@dataclass
class Words:
    """The words of some text: where they lie, their hashes, and those of each pair."""

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    pairs: np.ndarray  # a word with the next one
    joined: np.ndarray  # whether the next word is in the same piece


def find_words(text: bytes, lang: str) -> Words:
    """Split ``text``, in which pieces end at line breaks, into words."""
    data = np.frombuffer(text + b"\n", np.uint8)
    between = BETWEEN_WORDS[data]
    edges = np.flatnonzero(between[1:] != between[:-1]) + 1
    if not between[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    powers = np.full(len(data), BASE)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * np.cumprod(powers))])
    powers[:] = INVERSE
    salt = np.uint64(crc32(lang.encode()) << 20)
    hashes = mix((sums[ends] - sums[starts]) * np.cumprod(powers)[starts] + (ends - starts).astype(np.uint64) + salt)
    piece = np.searchsorted(np.flatnonzero(data == 10), starts)
    joined = np.append(piece[1:] == piece[:-1], False)[:len(starts)]
    following = np.append(hashes[1:], np.zeros(1, np.uint64))[:len(hashes)]
    return Words(text, starts, ends, hashes, mix(hashes * BASE + following), joined)


def _slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of all texts by language, in stretches that end where a piece of text ends."""
    for batch in batches:
        for part in pieces(batch, 1, SLAB_BYTES):
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(*[c.to_pylist() for c in part.columns]):
                texts.setdefault(lang, []).append(text or b"")
            for lang, own in texts.items():
                data, at = b"\n".join(own).lower().translate(TO_LINES), 0
                while at < len(data):
                    end = min(at + SLAB_BYTES, len(data))
                    if end < len(data):
                        end = data.rfind(b"\n", at, end) + 1 or data.find(b"\n", end) + 1 or len(data)
                    yield lang, find_words(data[at:end], lang)
                    at = end


def _count_leading(part_bits: int):
    """Count the hashes of words and pairs; a row has those of one range of hashes."""
    low = np.uint64(32 - part_bits)
    edges = np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64((64 - part_bits) % 64)

    def deal(hashes: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(hashes), return_counts=True)
        cuts = [0, *np.searchsorted(found, edges).tolist(), len(found)]
        codes, counts = (found >> low).astype(np.uint32), counts.astype(np.uint32)
        rows = [(k, codes[a:b].tobytes(), counts[a:b].tobytes())
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "codes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, words in _slabs(batches):
            held += [words.hashes, words.pairs[words.joined]]
            size += 2 * len(words.hashes)
            if size > COUNT_AT_ONCE:
                yield deal(held)
                held, size = [], 0
        if size:
            yield deal(held)
    return count


def _frequent_bits(part_bits: int, filter_bits: int, least: int, common: int):
    """One range of the filters: hashes that occur ``least`` times, and ``common`` times."""
    def bits(table: pa.Table) -> pa.Table:
        codes, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint32) for c in ("codes", "counts"))
        order = np.argsort(codes)
        codes = codes[order]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        totals, codes = np.add.reduceat(counts[order], first, dtype=np.int64), codes[first]
        width = filter_bits - part_bits
        found = []
        for limit in (least, common):
            held = np.zeros(1 << width, bool)
            held[codes[totals >= limit] >> np.uint32(32 - width)] = True
            found.append(np.packbits(held).tobytes())
        return pa.table({"part": table.column("part")[:1], "frequent": [found[0]], "common": [found[1]]})
    return bits


def _passes(bits: np.ndarray, hashes: np.ndarray, filter_bits: int) -> np.ndarray:
    at = hashes >> np.uint64(64 - filter_bits)
    return (bits[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def _send_suffixes(filters, filter_bits: int, parts: int, longest: int):
    """The distinct suffixes of each stretch of text, with their number, dealt to parts.

    Words go along as suffixes of one word with all their occurrences.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, common = (np.frombuffer(f, np.uint8) for f in filters.value)
        for lang, words in _slabs(batches):
            total = len(words.hashes)
            goes_on = words.joined & _passes(frequent, words.pairs, filter_bits)
            single = np.flatnonzero(_passes(frequent, words.hashes, filter_bits))
            at = np.flatnonzero(goes_on)
            # How many words each suffix has, and a hash of them all.
            lengths, ids, route = np.full(len(at), 2), words.pairs[at], words.pairs[at]
            split = _passes(common, route, filter_bits)
            alive = np.arange(len(at))
            for k in range(2, longest):
                alive = alive[goes_on[at[alive] + k - 1]]
                lengths[alive] += 1
                ids[alive] = mix(ids[alive] * BASE + words.hashes[at[alive] + k])
                if k == 2:
                    route = np.where(split, ids, route)
            at, lengths = np.concatenate([single, at]), np.concatenate([np.ones(len(single), np.int64), lengths])
            ids, route = np.concatenate([words.hashes[single], ids]), np.concatenate([words.hashes[single], route])
            _, first, counts = np.unique(ids, return_index=True, return_counts=True)
            part = (route[first] % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            first, counts, part = first[order], counts[order], part[order]
            begins, ends = words.starts[at[first]].tolist(), words.ends[at[first] + lengths[first] - 1].tolist()
            suffixes = [b" ".join(words.text[a:b].split()) for a, b in zip(begins, ends)]
            lengths = lengths[first].astype(np.uint8)
            cuts = np.searchsorted(part, np.arange(parts + 1)).tolist()
            rows = [(k, lang, 0 if k else total, b"\n".join(suffixes[a:b]), lengths[a:b].tobytes(), counts[a:b].tobytes())
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a or k == 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*rows)], ["part", "lang", "total", "suffixes", "lengths", "counts"])
    return send


def sort_suffixes(keys: np.ndarray, counts: np.ndarray, least: int, whole: int = 0) -> list[tuple[int, int, int]]:
    """Multikey three-way quicksort of pointers to suffixes, down to their last word.

    ``keys`` has a row for each suffix and a column for each word, as numbers; -1 stands after
    its end.  ``counts`` tells how often each occurs.  Returns every phrase that starts
    ``least`` suffixes as a pointer to one of them, its number of words and its count.
    Phrases of up to ``whole`` words are returned whatever their count.
    """
    found, open_parts = [], [(np.arange(len(keys)), 0)] if len(keys) else []
    while open_parts:
        pointers, depth = open_parts.pop()
        words = keys[pointers, depth]
        pivot = words[len(words) // 2]
        for side in (pointers[words < pivot], pointers[words > pivot]):
            if len(side) and (depth < whole or counts[side].sum() >= least):
                open_parts.append((side, depth))
        equal = pointers[words == pivot]
        size = int(counts[equal].sum())
        if pivot >= 0 and (depth < whole or size >= least):
            found.append((int(equal[0]), depth + 1, size))
            if depth + 1 < keys.shape[1]:
                open_parts.append((equal, depth + 1))
    return found


def _count_phrases(least: int, longest: int):
    """The phrases that start the suffixes of one part."""
    def count(table: pa.Table) -> pa.Table:
        lang = table.column("lang")[0].as_py()
        blobs = [b for b in table.column("suffixes").to_pylist() if b]
        words = b"\n".join(blobs).replace(b" ", b"\n").split(b"\n") if blobs else []
        lengths, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), t)
                           for c, t in (("lengths", np.uint8), ("counts", np.int64)))
        ids = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
        begins = np.cumsum(lengths, dtype=np.int64) - lengths
        keys = np.full((len(lengths), longest), -1, np.int32)
        for k in range(longest):
            has = np.flatnonzero(lengths > k)
            keys[has, k] = ids[begins[has] + k]
        rows = [("", 0, sum(table.column("total").to_pylist()))]
        single = lengths == 1
        # Of a common pair, this part may have only some suffixes.
        for own, whole in ((np.flatnonzero(single), 0), (np.flatnonzero(~single), 2)):
            own_keys = keys[own, :1] if whole == 0 else keys[own]
            for pointer, size, n in sort_suffixes(own_keys, counts[own], least, whole):
                if whole == 0 or size > 1:
                    a = begins[own[pointer]]
                    rows.append((b" ".join(words[a:a + size]).decode(), size, n))
        phrase, size, n = zip(*rows)
        return pa.table({"lang": [lang] * len(rows), "phrase": phrase, "size": pa.array(size, pa.int32()),
                         "n": pa.array(n, pa.int64())})
    return count


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                  longest: int = 4, filter_bits: int = FILTER_BITS, common: int = COMMON_PAIR) -> DataFrame:
    """Count the words and phrases that occur at least ``least`` times in a language.

    Returns ``lang``, ``phrase`` (its words with single spaces between them), ``size`` (number
    of words, up to ``longest``) and ``n``.  The row of size 0 has the number of all words.
    ``filter_bits`` sets the size of the two filters that every task gets: 2**26 bits are 8 MB.
    When more words and pairs are frequent than the filters can tell apart, more suffixes are
    sent, and the counts stay exact.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                        F.col(f"`{text_col}`").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = min((size // PART_BYTES).bit_length(), filter_bits - 8)
    found = (texts.mapInArrow(_count_leading(part_bits), "part long, codes binary, counts binary").groupBy("part")
             .applyInArrow(_frequent_bits(part_bits, filter_bits, least, common),
                           "part long, frequent binary, common binary"))
    width = 1 << (filter_bits - part_bits - 3)
    filters = [bytearray(width << part_bits) for _ in range(2)]
    for part, *held in found.toLocalIterator():
        for whole, bits in zip(filters, held):
            whole[part * width:(part + 1) * width] = bits
    shared = docs.sparkSession.sparkContext.broadcast([bytes(f) for f in filters])
    sent = texts.mapInArrow(
        _send_suffixes(shared, filter_bits, 1 << part_bits, longest),
        "part long, lang string, total long, suffixes binary, lengths binary, counts binary")
    counted = sent.groupBy("part", "lang").applyInArrow(
        _count_phrases(least, longest), "lang string, phrase string, size int, n long")
    return (counted.groupBy("lang", "phrase").agg(F.first("size").alias("size"), F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("size") == 0)))


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                      longest: int = 4, inside_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A to Z are lower-cased.  Texts are split at ``. , ; : ! ?`` and line breaks into pieces and
    those at spaces and tabs into words; a phrase lies within one piece.  Phrases of 2 to
    ``longest`` words that occur ``least`` times are candidates.  A candidate that occurs ``a``
    times, cut in two parts that occur ``l`` and ``r`` times, scores ``2000000 * a / (l + r)``,
    rounded down; its worst cut counts, the first of equal ones.  A candidate is left out when
    a longer one holds it and has ``inside_percent`` hundredths of its occurrences.

    Returns ``lang``, ``rank`` (from 1, by score, then ``a``, then the phrase), ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``.  A null language counts as
    ``und``; null and empty texts have no words; repeated rows count each time.  Other columns
    of ``docs`` play no part.
    """
    counts = cut_lineage(count_phrases(docs, text_col, lang_col, least, longest))
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    known = counts.where("size > 0")

    def part(name: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    cuts = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("l_part", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("r_part", F.expr("substring_index(phrase, ' ', cut - size)")))
    score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0))) div cast(l + r as decimal(20,0))")
    worst = (cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
             .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")))

    words = F.split("phrase", " ")
    inside = (candidates.where("size > 2").select(
        "lang", "size", F.col("a").alias("outer_a"), words.alias("words"),
        F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("inner"))
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1)))
        .groupBy("lang", F.expr("array_join(slice(words, at, inner), ' ')").alias("phrase"))
        .agg(F.max("outer_a").alias("outer_a")))
    kept = (worst.join(inside, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("outer_a") * 100 < F.col("a") * inside_percent, F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    totals = counts.where("size = 0").select("lang", F.col("n").alias("n"))
    first = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return first.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
