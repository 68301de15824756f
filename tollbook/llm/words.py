"""Batch tokenization, word hashing and rolling hashes of word n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tollbook.llm.arrays import lengths_to_offsets, parent_indices

# The rolling hash base must be invertible modulo 2**64, which holds for any odd number.
_HASH_BASE = 0x9E3779B97F4A7C13
# Lowercases A-Z, preserves digits, a-z and non-ASCII bytes, and maps everything else to a space.
_ALPHANUMERIC_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
# Non-ASCII punctuation, symbols and whitespace.
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]+"
# Invisible format characters, such as soft hyphens and joiners.
_FORMAT_CHAR_PATTERN = r"\p{Cf}+"
# One character from a script written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts. The words of text ``i`` are ``flat[offsets[i]:offsets[i + 1]]``."""

    flat: pa.Array
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace without normalizing. Null text yields no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_nonempty),
            lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()],
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
        raw = texts.fill_null("").cast(pa.binary()).to_pylist()
        normalized = pa.array(
            [text.translate(_ALPHANUMERIC_TABLE) for text in raw], pa.binary()
        )
        return cls.between_spaces(normalized.view(pa.string()))

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into runs of letters and digits in any script, with case folding and Unicode normalization.

        Invisible characters are ignored. In scripts without spaces, such as Chinese, each character is a word.
        """
        normalized = pa.array(
            map(_fold, texts.fill_null("").cast(pa.binary()).to_pylist()), pa.string()
        )
        for pattern, replacement in (
            (_FORMAT_CHAR_PATTERN, ""),
            (_NON_ASCII_SEPARATOR_PATTERN, " "),
            (_UNSPACED_SCRIPT_PATTERN, r" \0 "),
        ):
            normalized = pc.replace_substring_regex(normalized, pattern, replacement)
        return cls.alphanumeric(normalized)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.flat.cast(pa.binary()).dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position within that text for each sliding window of ``width`` words."""
        offsets = lengths_to_offsets(np.maximum(self.counts - width + 1, 0))
        text_index = parent_indices(offsets)
        return text_index, np.arange(offsets[-1]) - offsets[text_index]


class RollingHash:
    """Computes the Rabin-Karp hash, modulo 2**64, of any window of word hashes in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._prefixes = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=self._prefixes[1:])
        self._rewind = _powers(pow(_HASH_BASE, -1, 2**64), len(hashes) + 1)

    def of(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return position-independent hashes of the windows of ``widths`` words beginning at ``starts``."""
        return (
            self._prefixes[starts + widths] - self._prefixes[starts]
        ) * self._rewind[starts]

    def everywhere(self, width: int) -> np.ndarray:
        """Return the hashes of all windows of ``width`` words, indexed by start position."""
        return (self._prefixes[width:] - self._prefixes[:-width]) * self._rewind[
            :-width
        ]


def _fold(raw: bytes) -> str:
    """Apply NFKC, case-fold, and reapply NFKC since folding can denormalize. Invalid bytes decode to U+FFFD."""
    return normalize("NFKC", normalize("NFKC", raw.decode(errors="replace")).casefold())


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
