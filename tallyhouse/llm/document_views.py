"""Content and metadata views of a document, each represented as a set of hashed features."""

import math
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col
from xxhash import xxh32_intdigest
from zstandard import ZstdCompressor

from tallyhouse.llm.frames import to_long_id, map_rows, to_utf8_bytes

VIEWS = ("content", "metadata")

_PUNCTUATION = string.punctuation.encode()
_STRIP_PUNCTUATION_TABLE = bytes(
    32 if byte in _PUNCTUATION else byte for byte in range(256)
)
_KEEP_PUNCTUATION_TABLE = bytes(
    byte if byte in _PUNCTUATION else 32 for byte in range(256)
)
_CHARACTER_CLASSES = {
    "capitals": list(string.ascii_uppercase.encode()),
    "digits": list(string.digits.encode()),
    "marks": list(_PUNCTUATION),
    "spaces": list(b" \t"),
    "line breaks": list(b"\n"),
}
_THERMOMETER_BINS = 24
# Approximate a word's stem with a byte prefix so that inflected forms share a feature.
_STEM = itemgetter(slice(4))
# Long texts contain many incidental words, so a keyword stem must repeat and reach this frequency.
_KEYWORD_SHARE = 0.01


def build_document_views(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Return ``doc_id`` and one feature array per view, built from full texts without a shuffle.

    ``content`` covers words, stems, keywords, punctuation sequences and word repetition metrics.
    ``metadata`` covers the values of ``metadata_columns`` and document statistics, such as length
    and line break density, but has no lexical features.
    """

    def featurize(rows: Iterator[tuple]) -> Iterator[tuple]:
        compressor = ZstdCompressor(level=1)
        for doc_id, text, values in rows:
            fields = [
                f"{name}={value!r}"
                for name, value in zip(metadata_columns, values, strict=True)
            ]
            compression_ratio = len(compressor.compress(text)) / max(len(text), 1)
            yield doc_id, _extract_content_features(text), _metadata(
                text, fields, compression_ratio
            )

    values = array(*(col(name).cast("string") for name in metadata_columns)).cast(
        "array<binary>"
    )
    inputs = docs.select(
        to_long_id("doc_id"), to_utf8_bytes("text"), values.alias("values")
    )
    return map_rows(
        inputs, featurize, "doc_id long, content array<int>, metadata array<int>"
    )


def _thermometer_encode(name: str, value: float) -> range:
    """Encode a value in [0, 1] as one feature per bin reached, so models can learn thresholds."""
    base_id = xxh32_intdigest(name.encode()) >> 1
    return range(base_id, base_id + int(min(value, 1) * _THERMOMETER_BINS))


def _extract_content_features(text: bytes) -> np.ndarray:
    lowered = text.decode(errors="replace").lower().encode()
    words = lowered.translate(_STRIP_PUNCTUATION_TABLE).split()
    punctuation = lowered.translate(_KEEP_PUNCTUATION_TABLE).split()
    word_counts = Counter(words)
    total = max(len(words), 1)
    stem_counts = Counter(map(_STEM, words))
    min_count = max(2, math.ceil(_KEYWORD_SHARE * total))
    keywords = [
        b"about " + stem for stem, count in stem_counts.items() if count >= min_count
    ]
    features = [
        *map(
            xxh32_intdigest,
            dict.fromkeys([*word_counts, *stem_counts, *keywords, *punctuation]),
        ),
        *_thermometer_encode("repeated words", (len(words) - len(word_counts)) / total),
        *_thermometer_encode(
            "commonest word",
            math.sqrt((max(word_counts.values(), default=1) - 1) / total),
        ),
        *_thermometer_encode(
            "stutters", math.sqrt(sum(map(bytes.__eq__, words, words[1:])) / total)
        ),
    ]
    return np.array(features, np.uint32).view(np.int32)


def _metadata(text: bytes, fields: list[str], compression_ratio: float) -> np.ndarray:
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    features = [
        *(xxh32_intdigest(field.encode()) for field in fields),
        *_thermometer_encode("length", math.log2(len(text) + 1) / _THERMOMETER_BINS),
        *_thermometer_encode("packed size", compression_ratio),
    ]
    for name, byte_values in _CHARACTER_CLASSES.items():
        features += _thermometer_encode(name, math.sqrt(byte_freqs[byte_values].sum()))
    return np.array(features, np.uint32).view(np.int32)
