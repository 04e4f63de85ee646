"""Compression-based language identification (Benedetto, Caglioti and Loreto, 2002).

Each language has a Zstandard raw-content dictionary of plain sample text. A text is compressed with
every dictionary and assigned the language that gives the smallest compressed size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import map_slices
from tallyhouse.llm.tables import with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Compress blocks independently so that long texts match against the dictionary, not themselves.
_BLOCK_BYTES = 1024
# Zstandard only compresses a block if that saves several bytes. This padding ensures it does.
_BLOCK_PADDING = bytes(32)
_LETTER = r"\p{L}"
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Lowercased sample text for each language, ordered by descending language frequency."""

    dictionaries: dict[str, bytes]


def is_held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Return whether a row is in the holdout fold. Rows with a null id are never held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(False))


def train_language_model(
    documents: DataFrame,
    text: str = "text",
    label: str = "lang",
    excerpts: int = 256,
    excerpt_chars: int = 512,
) -> LanguageModel:
    """Build each language's dictionary from a bounded sample of its documents.

    The sample is one excerpt of up to ``excerpt_chars`` characters from each of ``excerpts``
    distinct texts. Sampling is hash-based, so it does not depend on row order. Rows with no label
    or no letters are not sampled. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    rows = documents.select(
        F.col(label).cast("string").alias("lang"), F.col(text).alias("text")
    )
    labelled = rows.filter(F.col("lang").isNotNull()).withColumn(
        "draw", F.xxhash64("text")
    )
    lang_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    texts_by_lang = {
        row.lang: [] for row in lang_counts.limit(MAX_LANGUAGES + 1).collect()
    }
    if len(texts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"Column {label} holds more than {MAX_LANGUAGES} languages")

    # Spark applies the rank limit per task first, so no task receives all rows of a large language.
    with_letters = labelled.filter(F.col("text").rlike(_LETTER))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = with_letters.select("lang", "draw").distinct().withColumn("rank", rank)
    sample_keys = F.broadcast(ranked.filter(F.col("rank") <= excerpts))
    start = (
        F.pmod("draw", F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))) + 1
    )
    excerpt = F.make_valid_utf8(F.substring("text", start.cast("int"), excerpt_chars))
    sample = labelled.join(sample_keys, ["lang", "draw"]).select(
        "lang", "rank", excerpt
    )
    for lang, _, excerpt_text in sorted(sample.distinct().collect()):
        texts_by_lang[lang].append(pc.utf8_lower(excerpt_text).as_py().encode())
    return LanguageModel(
        {lang: b"\n".join(texts) for lang, texts in texts_by_lang.items() if texts}
    )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_margin: float = 0.02,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` based on each full text, without a shuffle.

    The score is a margin from 0 to 1: the fraction of bytes the best dictionary saves over the
    second best, or over no dictionary for a single-language model. Texts below ``min_margin`` are
    rejected but still get a prediction. Ties go to the more frequent language. If the text is null
    or has no letters, or the model has no languages, the result is ``und``, 0 and rejected.
    """
    predict = _Classifier(model, min_margin).decisions
    return with_struct_fields(
        documents, map_slices(predict, F.make_valid_utf8(text), _PREDICTION_TYPE)
    )


@dataclass
class _Classifier:
    model: LanguageModel
    min_margin: float

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        contents = list(self.model.dictionaries.values())
        return [
            _build_compressor(content)
            for content in contents + [b""] * (2 - len(contents))
        ]

    def decisions(self, texts: pa.Array) -> pa.Array:
        languages = np.array([*self.model.dictionaries] or [UNDETERMINED], object)
        is_scorable = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        is_scorable = is_scorable.to_numpy(zero_copy_only=False) & bool(
            self.model.dictionaries
        )
        lowercased = (
            pc.utf8_lower(texts).fill_null("").cast(pa.large_binary()).to_pylist()
        )
        sizes = np.array(
            [
                [_compressed_size(compressor, text) for text in lowercased]
                for compressor in self.compressors
            ]
        )

        rows = np.arange(len(texts))
        best_idx = sizes[: len(languages)].argmin(axis=0)
        best_sizes = sizes[best_idx, rows]
        sizes[best_idx, rows] = np.iinfo(sizes.dtype).max
        margin = np.where(
            is_scorable, 1 - best_sizes / sizes.min(axis=0).clip(min=1), 0
        ).clip(min=0)
        labels = np.where(is_scorable, languages[best_idx], UNDETERMINED)
        rejected = ~is_scorable | (margin < self.min_margin)
        return pa.StructArray.from_arrays(
            [labels, margin, rejected], fields=list(_PREDICTION_TYPE)
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with minimal frame overhead, so sizes still differ for short texts."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=2,
        min_match=4,
        write_content_size=False,
    )
    dictionary = None
    if content:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    starts = range(0, len(text), _BLOCK_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _BLOCK_BYTES] + _BLOCK_PADDING))
        for start in starts
    )
