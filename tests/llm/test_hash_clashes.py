"""Texts built so that they clash under every hash modulo a power of two are told apart."""

import numpy as np
import pytest
import tiktoken

from skytrack.llm.bpe import SPLIT_PATTERN, codec, read_ranks
from skytrack.llm.hashing import slice_hashes
from skytrack.llm.jaccard_join import similar_groups
from skytrack.llm.line_runs import drop_repeated_runs
from skytrack.llm.queries import ranks_file
from skytrack.llm.token_spans import count_section_tokens


@pytest.fixture(scope="module")
def patterns():
    """A sequence of 1,024 zeros and ones in which the second half always negates the first, and its negation."""
    bits = [0]
    while len(bits) < 1024:
        bits += [1 - b for b in bits]
    return bits, [1 - b for b in bits]


def test_hashes_differ(patterns):
    values = np.array(patterns[0] + patterns[1], np.uint8)
    one, two = slice_hashes(values, np.array([0, 1024]), np.array([1024, 2048]))
    assert one != two


def test_equal_slices_hash_alike_anywhere():
    pick = np.random.default_rng(3)
    for high in (256, 0x110000, 1 << 31):
        part = pick.integers(0, high, 500)
        values = np.concatenate([pick.integers(0, high, 70), part, pick.integers(0, high, 9000), part])
        one, two = slice_hashes(values, np.array([70, 9570]), np.array([570, 10070]))
        assert one == two


def test_words_keep_their_own_tokens(spark, patterns):
    one, two = ("".join("ab"[b] for b in bits) for bits in patterns)
    bpe = codec(read_ranks(ranks_file()))
    plain = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for text, ids in zip([one, two], bpe.encode([one, two])):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
    docs = spark.createDataFrame([(1, one), (2, two)], "doc_id long, text string")
    counts = {r.doc_id: r.n_tokens for r in count_section_tokens(docs, ranks_file()).collect()}
    assert counts == {1: len(plain.encode_ordinary(one)), 2: len(plain.encode_ordinary(two))}


def test_lines_and_documents_stay_apart(spark, patterns):
    lines = [" ".join(("ba", "du")[b] for b in bits) for bits in patterns]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in drop_repeated_runs(docs).collect()) == list(enumerate(lines))
    long_words = spark.createDataFrame([(i, "".join("ab"[b] for b in bits)) for i, bits in enumerate(patterns)], docs.schema)
    assert sorted(r.component_id for r in similar_groups(long_words).collect()) == [0, 1]
