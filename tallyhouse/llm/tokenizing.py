"""Encode texts as token ids using a ``tokenizers`` file, with optional per-word caching."""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = b" \x01 "
_SPACING_PROBE = "Two  words,\tthen it's 42 more.\n\nÉté end ".encode()


class TextEncoder:
    """Encodes UTF-8 texts as packed little-endian token ids of type ``id_type``.

    ``by_word`` enables an LRU word cache and requires a tokenizer that drops whitespace and never
    merges across it. A text's ids are then the concatenation of its words' ids, and only cache
    misses go through the tokenizer.
    """

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self._by_word = by_word
        self._recent = pa.record_batch(
            dict.fromkeys(["word", "ids"], pa.array([], pa.binary()))
        )
        self._separator = self._ids(_WORD_SEPARATOR)
        if self.encode([_SPACING_PROBE]) != [self._ids(_SPACING_PROBE).tobytes()]:
            raise ValueError(
                "This tokenizer encodes white space, so it cannot work word by word"
            )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each text. Batches of a few megabytes perform best."""
        if not self._by_word:
            return [self._ids(text).tobytes() for text in texts]
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of distinct words and move the words to the front of the cache."""
        indices = pc.index_in(self._recent["word"], words)
        hits = indices.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        cached_ids = self._recent["ids"].filter(indices.is_valid())
        new_ids = pa.array(self._encode_words(words.take(misses)), pa.binary())
        ids = pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

        entries = pa.record_batch({"word": words, "ids": ids})
        cache = pa.concat_batches([entries, self._recent.filter(indices.is_null())])
        self._recent = cache.slice(0, len(cache) * _CACHE_BYTES // max(cache.nbytes, 1))
        return ids

    def _encode_words(self, words: pa.BinaryArray) -> Iterator[bytes]:
        """Encode words in batches, or individually if the separator id cannot delimit them."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            ids = self._ids(_WORD_SEPARATOR.join(batch))
            split_points = (
                np.flatnonzero(ids == self._separator)
                if len(self._separator) == 1
                else ()
            )
            if len(split_points) == len(batch) - 1:
                bounds = pairwise([-1, *split_points, len(ids)])
                yield from (ids[left + 1 : right].tobytes() for left, right in bounds)
            else:
                yield from (self._ids(word).tobytes() for word in batch)

    def _ids(self, text: bytes) -> np.ndarray:
        decoded = text.decode(errors="replace")
        (encoding,) = self._tokenizer.encode_batch_fast(
            [decoded], add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)


@lru_cache(maxsize=1)
def get_encoder(definition: str, by_word: bool) -> TextEncoder:
    """Return this worker process's shared encoder, so its word cache is reused across tasks."""
    return TextEncoder(definition, by_word)
