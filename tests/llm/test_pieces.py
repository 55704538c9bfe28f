"""Encoding against the tokenizer library itself."""

import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from paysift.llm.pieces import PieceEncoder, encode_texts
from tests.llm.made import as_docs, made_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no tokenizer files")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as file:
        return PieceEncoder(file.read())


@settings(max_examples=500, deadline=None)
@given(text=st.one_of(st.text(), st.text(alphabet="ab e1 \n▁<s>/é日\x00", max_size=60)))
def test_any_text_encodes_as_the_library_does(encoder, library, text):
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_table_round_trip(spark, library):
    rows = made_texts(seed=8)
    got = encode_texts(as_docs(spark, rows), MODEL).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert (r.n_tokens, r.ids, r.decoded) == (len(ids), ids, library.decode(ids))
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
    assert encode_texts(as_docs(spark, []), MODEL).collect() == []
