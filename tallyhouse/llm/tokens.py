"""Tokenize a batch of texts. Tokens are dictionary-encoded, so string operations run once per distinct token."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges

# A term is a run of letters, a number with its separators, or a currency, percent or degree sign.
TERM_PATTERN = r"\pL[\pL\pM]*|\p{Nd}+(?:[.,]\p{Nd}+)*|[\p{Sc}%°]"


class Tokens(NamedTuple):
    """The flattened tokens of all texts as ``codes`` into a vocabulary, with the token count of each text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def only(self, wanted: pa.BooleanArray) -> "Tokens":
        """Filter tokens with a boolean mask over the vocabulary."""
        token_mask = wanted.to_numpy(zero_copy_only=False)[self.codes]
        return Tokens(
            self.vocabulary,
            self.codes[token_mask],
            np.diff(lengths_to_offsets(token_mask)[lengths_to_offsets(self.counts)]),
        )


def words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = token_lists.flatten().dictionary_encode()
    tokens = Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        token_lists.value_lengths().to_numpy(),
    )
    return tokens.only(pc.not_equal(tokens.vocabulary, ""))


def terms(texts: pa.Array) -> Tokens:
    """Extract the tokens matching ``TERM_PATTERN``, dropping punctuation."""
    word_tokens = words(texts)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(word_tokens.vocabulary))
    spaced_terms = pc.replace_substring_regex(
        word_tokens.vocabulary.filter(has_non_alpha), f"({TERM_PATTERN})|.", r"\1 "
    )
    vocab_terms = words(
        pc.replace_with_mask(word_tokens.vocabulary, has_non_alpha, spaced_terms)
    )
    terms_per_word = vocab_terms.counts[word_tokens.codes]
    codes = vocab_terms.codes[
        concat_ranges(
            lengths_to_offsets(vocab_terms.counts)[word_tokens.codes], terms_per_word
        )
    ]
    return Tokens(
        vocab_terms.vocabulary,
        codes,
        np.diff(
            lengths_to_offsets(terms_per_word)[lengths_to_offsets(word_tokens.counts)]
        ),
    )


def hash_vocabulary(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each vocabulary entry."""
    entries = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries))
