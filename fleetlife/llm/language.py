"""Identify languages by compression.

Each language has a dictionary: raw text of that language, which zstandard may refer
back to.  A text is compressed with every dictionary; the language whose dictionary
gives the fewest bytes is the answer, unless the runner-up is about as good.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from fleetlife.llm.frames import add_columns

UNKNOWN = "und"
# ASCII letters stay, other ASCII characters become spaces, bytes beyond ASCII stay.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
# Long texts are compressed in blocks of this size, so that the dictionary, not the
# text's own beginning, explains each block.
BLOCK = 4096


def letters(text: str) -> bytes:
    """Lower-case letters of a text, with single spaces for everything between them."""
    return b" ".join(text.lower().encode().translate(LETTERS).split())


def _draw_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shuffle the words of each whole text and keep as many bytes as its row allows."""
    for batch in batches:
        drawn = []
        for text, room in zip(batch.column("text"), batch.column("room")):
            words = letters(text.as_py()).split()
            random.Random(0).shuffle(words)
            drawn.append(b" ".join(words)[:room.as_py()])
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("hash"), pa.array(drawn, pa.binary())],
                                         ["lang", "hash", "words"])


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       dictionary_bytes: int = 65_536, texts: int = 200) -> dict[str, bytes]:
    """A dictionary per language from about ``texts`` different labelled texts each.

    The texts are those with the lowest hashes, one at least; copies count once.  Each adds
    words from all over it, 4 KB or its part of the dictionary, so the sample is bounded by
    the number of languages.  The words are shuffled, so that a passage quoted in another
    language's texts gives it no long match.  Languages come in order of their number of
    different texts.  Rows without letters or without a language are left out.
    """
    known = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("hash", F.xxhash64("text"))
    place = F.pmod("hash", F.lit(1 << 30))
    found = (known.select("lang", "hash").distinct().groupBy("lang")
             .agg(F.count("*").alias("n"), F.min(place).alias("least")).collect())
    if not found:
        return {}

    def of_language(values: dict[str, int]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("lang"))

    # A text is taken when its hash falls in the share that its language needs.
    last = {r.lang: max(r.least, (1 << 30) * texts // r.n) for r in found}
    room = {r.lang: max(BLOCK, dictionary_bytes // min(r.n, texts)) for r in found}
    taken = (known.where(place <= of_language(last)).withColumn("room", of_language(room))
             .mapInArrow(_draw_words, "lang string, hash long, words binary").distinct())
    words: dict[str, list[bytes]] = {r.lang: [] for r in sorted(found, key=lambda r: (-r.n, r.lang))}
    for lang, _, drawn in taken.orderBy("lang", "hash").toLocalIterator():
        words[lang] += bytes(drawn).split()
    for content in words.values():
        random.Random(0).shuffle(content)
    return {lang: b" ".join(content)[:dictionary_bytes] for lang, content in words.items() if content}


def _identifier(dictionaries, min_margin: float, level: int) -> Callable:
    def start():
        coders = {}
        for lang, content in dictionaries.value.items():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=level)
            coders[lang] = zstandard.ZstdCompressor(
                level=level, dict_data=data, write_content_size=False, write_checksum=False)

        def identify(texts: list[bytes | None]) -> list[list]:
            rows = []
            for raw in texts:
                text = raw.decode() if raw else ""
                if not coders or not any(map(str.isalpha, text)):
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                body = letters(text)
                blocks = [body[i:i + BLOCK] for i in range(0, len(body), BLOCK)]
                sizes = sorted(((sum(len(coder.compress(b)) for b in blocks), lang)
                                for lang, coder in coders.items()), key=lambda x: x[0])
                best = sizes[0][0]
                # Each byte saved makes a language four times likelier.
                weight = sum(4.0 ** -min(500, size - best) for size, _ in sizes)
                margin = (sizes[1][0] - best) / best if len(sizes) > 1 else math.inf
                rows.append((sizes[0][1], 1 / weight, margin >= min_margin))
            return list(zip(*rows))
        return identify
    return start


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
                      min_margin: float = 0.01, level: int = 6) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` for whole texts.

    ``lang_pred`` is the language with the smallest compressed size (ties: the first of
    ``dictionaries``), ``score`` its likelihood from 0 to 1.  ``accepted`` is false when
    the runner-up needs less than ``min_margin`` more bytes; treat such texts as unknown.
    Texts that are null or have no letter get ``und``, 0 and false, and so does every text
    when no dictionary is given.  Columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
              StructField("accepted", BooleanType())]
    return add_columns(docs, text_col, fields, _identifier(shared, min_margin, level))
