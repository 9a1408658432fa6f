import itertools

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus_rows import ODD, documents, with_clashes
from vitrine.llm import byte_bpe
from vitrine.llm.text_batches import offsets_of, tokenizer_path

FILE = tokenizer_path("byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(FILE), special_tokens={})


def may_follow(a, b):
    """Some symbols say what comes next."""
    if a in (byte_bpe.SHORT, byte_bpe.LONG):
        return b == byte_bpe.LETTER
    return (b >= byte_bpe.LAST_BLANK) == (a == byte_bpe.SPACE) or a < byte_bpe.SHORT


def test_four_transitions_forget_the_state():
    for symbols in itertools.product(range(8), repeat=byte_bpe.REACH):
        if not all(itertools.starmap(may_follow, itertools.pairwise(symbols))) or any(
                a == byte_bpe.LONG and b for a, b in zip(symbols, symbols[2:], strict=False)):
            continue
        ends = set()
        for state in range(8):
            letters = {byte_bpe.ONE_MORE: 1, byte_bpe.TWO_MORE: 2}.get(state, 0)
            if any(symbols[:letters]):  # this state stands before letters only
                continue
            for symbol in symbols:
                state = byte_bpe.AFTER[16 * state + symbol]
            ends.add(int(state))
        assert len(ends) == 1


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from(" '  \n\tstmdrevelLA01٣é!?　\x1cß漢\U0001f600́."), max_size=30), min_size=1, max_size=8))
def test_same_ids_as_the_library(texts):
    slices, counts = byte_bpe.pre_tokens(pa.array(texts, pa.large_string()))
    data, at = byte_bpe._slice_ids(FILE).ids(slices)
    ends = at[offsets_of(counts)]
    assert [np.frombuffer(data[a:b], "<u4").tolist() for a, b in itertools.pairwise(ends)] == [LIBRARY.encode_ordinary(x) for x in texts]


def test_round_trip(spark):
    coded = byte_bpe.encode_texts(with_clashes(documents(spark), "ids", "decoded"), FILE)
    rows = byte_bpe.decode_ids(coded, FILE).collect()
    assert sorted((repr(x.doc_id), bytes(x.decoded).decode()) for x in rows) == sorted((repr(r[0]), r[1] or "") for r in ODD)
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, []), FILE), FILE).count() == 0
