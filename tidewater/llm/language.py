"""Language identification by compression with one dictionary per language."""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import documents

#: The labelled sample: at most so many distinct texts for each language, and of each at most so many characters.
SAMPLE_TEXTS, SAMPLE_CHARS = 300, 4000
DICTIONARY_BYTES = 110_000
#: Texts are encoded whole, in blocks of this size, so that the dictionary counts as much at their end.
BLOCK_BYTES = 4000
LEVEL = 6
#: Blocks that cannot shrink are stored as they are, so short texts would tie. This run costs few bytes and lets all be encoded.
PADDING = b" " * 100
#: A text is rejected when its second smallest size is not larger by this share.
LEAST_MARGIN = 0.001
UNDETERMINED = "und"

_OTHERS = re.compile(r"[\W\d_]+")


def _letters(text: str | None) -> str:
    """Lower-cased words of letters only."""
    return _OTHERS.sub(" ", (text or "").lower()).strip()


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """Dictionaries from ``text`` and ``lang``: the words of a bounded sample of texts, shuffled.

    Shuffling leaves no passage longer than a word, so texts that quote a
    sampled one gain nothing. Rows with a null text or language are skipped,
    and copies of a text count once.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & (F.char_length("text") > 0))
    rows = rows.select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"), F.xxhash64("text").alias("key"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = rows.select("lang", "key").distinct().withColumn("n", first).filter(F.col("n") <= SAMPLE_TEXTS).drop("n")
    words: dict[str, list[str]] = {}
    for row in sorted(rows.join(F.broadcast(chosen), ["lang", "key"], "left_semi").dropDuplicates(["lang", "key"]).collect()):
        words.setdefault(row["lang"], []).extend(_letters(row["text"]).split())
    for own in words.values():
        random.Random(0).shuffle(own)
    return {lang: " ".join(own).encode()[:DICTIONARY_BYTES] for lang, own in words.items() if own}


class Classifier:
    """Compares the sizes of a text encoded with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self._encoders = {}
        for lang, words in sorted(dictionaries.items()):
            raw = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self._encoders[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=raw, write_content_size=False, write_dict_id=False)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the margin is wide enough to accept it."""
        words = _letters(text).encode()
        if not words or not self._encoders:
            return UNDETERMINED, 0.0, False
        blocks = [words[i : i + BLOCK_BYTES] + PADDING for i in range(0, len(words), BLOCK_BYTES)]
        sizes = sorted((sum(len(e.compress(b)) for b in blocks), lang) for lang, e in self._encoders.items())
        least = sizes[0][0]
        score = 1 / sum(math.exp(least - size) for size, _ in sizes)
        return sizes[0][1], score, len(sizes) == 1 or sizes[1][0] - least > LEAST_MARGIN * least


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``accepted`` to documents, reading only their whole ``text``.

    Texts that are null or have no letter are ``und``, score 0 and are not
    accepted. Columns that already have one of these names are replaced; all
    others are kept.
    """
    kept = docs.drop("lang_pred", "score", "accepted")
    at = kept.columns.index("text")
    shared = kept.sparkSession.sparkContext.broadcast(dictionaries)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(shared.value)
        for batch in batches:
            found = [classifier.predict(t.as_py()) for t in batch.column(at)]
            new = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "lang_pred", "score", "accepted"])

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("accepted")).schema
    return kept.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones and held out from the rest."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs.select("doc_id", "text"), learn(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
