"""Test word ID and primary language assignment against counts computed in plain Python."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from placemart.llm.arrays import RaggedArray
from placemart.llm.blocks import Block, serialize_block
from placemart.llm.routing import ShuffleHop
from placemart.llm.word_names import FIRST_WORD_ID, assign_word_ids, decode_word_ids


@pytest.mark.parametrize(
    "hops", [[ShuffleHop(3, 1)], [ShuffleHop(1, 2), ShuffleHop(3, 1)]]
)
def test_repeated_words_have_same_id_and_primary_language_across_blocks(spark, hops):
    # Synthetic blocks of four texts each, with random hashes as words. The first block contains no words.
    rng = np.random.default_rng(1)
    languages = [-7, 0, 5, 9]
    is_training = [True, True, True, False]
    vocabulary = rng.integers(0, 2**64, 200, np.uint64)
    texts = [rng.choice(vocabulary, (4, size)) for size in (0, 1, 60, 70, 80)]
    rows = pa.record_batch(
        {"language": languages, "learned": is_training}
    ).to_struct_array()
    batches = [
        serialize_block(
            [Block(rows, RaggedArray.of_sizes(hashes.ravel(), [*map(len, hashes)]))],
            hashes.size,
        )
        for hashes in texts
    ]
    blocks = pa.Table.from_batches(batches).append_column(
        "block", pa.array(range(len(texts)))
    )
    responses = pa.concat_tables(
        batch_df.toArrow()
        for batch_df in assign_word_ids(spark.createDataFrame(blocks), hops, 2)
    )

    assignments = set()
    for block, hashes in enumerate(texts):
        columns = np.unique(hashes), *decode_word_ids(
            responses.filter(pc.field("sender") == block)
        )
        assignments.update(zip(*(column.tolist() for column in columns), strict=True))
    counts = Counter(
        (word, languages[text])
        for hashes in texts
        for text in range(3)
        for word in hashes[text].tolist()
    )
    ranked = sorted(
        (n, language, word) for (word, language), n in counts.items() if n > 1
    )
    word_ids = [word_id for _, word_id, _ in assignments if word_id]
    expected_languages = {word: language % 2**64 for _, language, word in ranked}
    assert {
        word: language for word, word_id, language in assignments if word_id
    } == expected_languages
    assert len(assignments) == len({word for word, _, _ in assignments})
    assert len(word_ids) == len(set(word_ids)) and min(word_ids) >= FIRST_WORD_ID
