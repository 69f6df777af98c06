"""Detect passages written in a different language from the text that contains them."""

import numpy as np

from placemart.llm.arrays import RaggedArray, run_start_mask

PASSAGE_WORDS = 8
# Bounds on the fraction of foreign words. A lower fraction is noise; a higher one means the language is mislabelled.
MIN_QUOTED_SHARE, MAX_QUOTED_SHARE = 0.05, 0.8


def assign_word_languages(
    dominant_langs: np.ndarray, words: RaggedArray, text_langs: np.ndarray
) -> np.ndarray:
    """Assign each word the language of its text, or of the quoted passage that contains it.

    Word and language IDs are zero-based. ``dominant_langs`` maps each word to the language that uses it most, or -1.
    Each word in a passage votes for its dominant language, so the cost is independent of the number of languages.
    Words mapped to -1 do not vote. On a tie or a single foreign vote, the passage keeps the text's language.
    """
    passage_indices = RaggedArray.ranges(
        np.zeros_like(words.starts), -(-words.sizes // PASSAGE_WORDS)
    )
    starts = (
        passage_indices.spread(words.starts) + passage_indices.values * PASSAGE_WORDS
    )
    passages = RaggedArray(words.values, np.append(starts, len(words.values)))
    base_langs = words.spread(text_langs)
    votes = dominant_langs.take(words.values)
    is_foreign = (votes >= 0) & (votes != base_langs)
    is_quoted = passages.sums(is_foreign) > np.maximum(
        passages.sums(votes == base_langs), 1
    )

    vote_indices = np.flatnonzero(is_foreign & passages.spread(is_quoted))
    word_langs = base_langs.copy()
    passage_langs = _mode_by_group(passages.owners(vote_indices), votes[vote_indices])
    word_langs[passages.spread(is_quoted)] = np.repeat(
        passage_langs, passages.sizes[is_quoted]
    )
    ratios = words.sums(word_langs != base_langs) / np.maximum(words.sizes, 1)
    return np.where(
        words.spread((ratios >= MIN_QUOTED_SHARE) & (ratios <= MAX_QUOTED_SHARE)),
        word_langs,
        base_langs,
    )


def _mode_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the most frequent value per group, in group order. Ties go to the smallest value."""
    radix = int(values.max(initial=0)) + 1
    pairs, counts = np.unique(groups * radix + values, return_counts=True)
    ranked = pairs[np.lexsort((-counts, pairs // radix))]
    return ranked[run_start_mask(ranked // radix)] % radix
