"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language's dictionary is
plain text of that language, which the compressor may refer back to.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.samples import held_out, labelled_sample
from starforge.session import table_path

UNKNOWN = "und"
#: Bytes of sample text in a language's dictionary, and documents they are drawn from.
DICTIONARY = 96 * 1024
SAMPLE = 400
#: Texts are compressed in blocks, so that a long text can't become its own dictionary.
BLOCK = 2048
LEVEL = 6
#: The best size must be smaller than the runner-up's by this share for a language to be accepted.
MARGIN = 0.003


def learn_languages(docs: DataFrame, per_language: int = SAMPLE, size: int = DICTIONARY) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, the commonest first, filled with lower-cased texts in turn.

    Texts are cut only where a dictionary ends. ``docs`` needs ``doc_id``, ``text`` and ``lang``;
    rows where one is NULL teach nothing. At most ``per_language`` texts of a language are used.
    """
    known = docs.select("doc_id", "text", "lang").where(F.length("text") > 0)
    parts: dict[str, list[bytes]] = {}
    for row in labelled_sample(known, "lang", per_language):
        parts.setdefault(row["lang"], []).append(row["text"].lower().encode())
    common = {row[0]: -row[1] for row in known.groupBy("lang").count().collect()}
    return {lang: b"\n".join(parts[lang])[:size] for lang in sorted(parts, key=lambda lang: (common[lang], lang))}


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct of ``lang`` and ``margin`` for each text.

    ``lang`` is the language whose dictionary compresses the lower-cased text to the fewest
    bytes, at a tie the first given. ``margin`` is how much smaller that is than the runner-up,
    as a share of the latter, and 1 where one language is known. A text that is NULL or has no letter gets
    ``und`` and 0, as does any text where no language is known.
    """

    @F.arrow_udf("lang string, margin double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = list(dictionaries)
        coders = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False).compress)
        for batch in batches:
            langs, margins = [], []
            for value in batch:
                text = (value.as_py() or "").lower()
                data = text.encode()
                if not names or not any(map(str.isalpha, text)):
                    langs.append(UNKNOWN)
                    margins.append(0.0)
                    continue
                blocks = [data[at : at + BLOCK] for at in range(0, len(data), BLOCK)]
                sizes = sorted((sum(map(len, map(coder, blocks))), place) for place, coder in enumerate(coders))
                langs.append(names[sizes[0][1]])
                margins.append(1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(margins, pa.float64())], names=["lang", "margin"])

    return identify(text)


def accepted(found: Column, margin: float = MARGIN) -> Column:
    """False where no language was found, or a text fits two about as well, whatever its length."""
    return (found["lang"] != UNKNOWN) & (found["margin"] >= margin)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``margin`` and ``accepted`` for each row of ``docs``.

    Whole texts are read; columns other than ``doc_id`` and ``text`` are ignored.
    """
    found = docs.select("doc_id", language_of(F.col("text"), dictionaries).alias("found"))
    return found.select(
        "doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.margin").alias("margin"),
        accepted(F.col("found"), margin).alias("accepted"),
    )


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    ``score`` is 0 for a tie between two languages and near 1 for a wide margin.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    apart = held_out(4, 2)
    found = identify_languages(docs, learn_languages(docs.where(~apart)))
    score = F.col("margin") / (F.col("margin") + MARGIN)
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", score.alias("score"), "accepted")
