"""Split and dictionary-encode texts within a task, so expensive operations run once per distinct piece (e.g. word)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from setsearch.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets


@dataclass(frozen=True)
class DictionaryEncodedTexts:
    """A batch of texts split into pieces, where text i is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, piece_lists: pa.ListArray) -> DictionaryEncodedTexts:
        """Build from one list of strings per text, dropping empty strings."""
        encoded = pc.dictionary_encode(piece_lists.flatten())
        dictionary = encoded.dictionary
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(piece_lists.value_lengths().to_numpy())
        empty_code = pc.index(dictionary, "").as_py()
        if empty_code >= 0:
            is_empty = codes == empty_code
            offsets = offsets - np.searchsorted(np.flatnonzero(is_empty), offsets)
            codes = codes[~is_empty]
            codes -= codes > empty_code
            dictionary = pa.concat_arrays(
                [dictionary[:empty_code], dictionary[empty_code + 1 :]]
            )
        return cls(dictionary, codes, offsets)

    @classmethod
    def cut(
        cls, offsets: np.ndarray, data: np.ndarray, start_mask: np.ndarray
    ) -> DictionaryEncodedTexts:
        """Build from UTF-8 ``data``, splitting at each text offset and at each byte flagged in ``start_mask``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(start_mask)] = start_mask
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls.of(
            to_list_array(
                np.searchsorted(boundaries, offsets),
                to_binary_array(boundaries, data).view(pa.string()),
            )
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct piece."""
        return hash_strings(self.distinct)

    def expand(self, replacements: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each piece with ``replacements[code]``, a list of numbers, and return per-text offsets and flat values."""
        expanded = replacements.take(self.codes)
        return (
            expanded.offsets.to_numpy()[self.offsets].astype(np.int64),
            expanded.values.to_numpy(),
        )

    def refine(self, subpieces: pa.ListArray) -> DictionaryEncodedTexts:
        """Split the texts further, given the ``subpieces`` of each distinct piece."""
        encoded = DictionaryEncodedTexts.of(subpieces)
        offsets, codes = self.expand(to_list_array(encoded.offsets, encoded.codes))
        return DictionaryEncodedTexts(encoded.distinct, codes, offsets)


def split_words(texts: pa.Array) -> DictionaryEncodedTexts:
    """Split each text on ASCII whitespace."""
    return DictionaryEncodedTexts.of(pc.ascii_split_whitespace(texts))


def to_python_strings(strings: pa.Array) -> list:
    """Convert an Arrow array to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = to_python_strings(strings.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
