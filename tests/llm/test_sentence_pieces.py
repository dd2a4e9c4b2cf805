"""Pieces, their places and decoded texts against the library."""

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from kpiforge.llm import encoding
from kpiforge.llm.encoding import model_file
from kpiforge.llm.sentence_pieces import SentencePieces, Normaliser, character_map, encode_with_spans

TEXTS = ["", " ", "   ", "a  b", " a", "a ", "\t x\n\n    indented y \n", "It's O'REILLY's <s> x</s><unk> <0x41>", "naïve café, déjà vu", "你好!!! 123 ①", "▁x ▁▁ y", "\0a\x1c b\x85",
         "🙂🙂‍👩 \x00\x07", "x" * 5000, " " * 40 + "x" + " " * 17, "é ﬁ ガ", "Two lines\nof plain text.\nEnd"]


@pytest.fixture(scope="module")
def model():
    return model_file("piece_bpe_32k.model")


def random_texts(seed, n):
    random = np.random.default_rng(seed)
    letters = list("ab cdeTh  \n\té.,ß你好①▁🙂'0️é")
    return ["".join(random.choice(letters, size)) for size in random.integers(0, 60, n)]


@pytest.mark.parametrize("length", [1 << 20, 7])
def test_pieces_equal_the_library(model, length, monkeypatch):
    monkeypatch.setattr(encoding, "STRETCH", length)
    encoder, library = SentencePieces(model), SentencePieceProcessor(model_proto=model)
    for text in TEXTS + random_texts(3, 3000):
        ids, ends = encoder(text)
        assert ids.tolist() == library.encode(text) and encoder.decode(ids) == library.decode(ids.tolist())
        letters = [len(text.encode()[:end].decode()) for end in ends]
        assert letters == [end for _, end in library.encode(text, return_type="offset_mapping")["offsets"]]


def test_normaliser_equals_the_library():
    rule = SentencePieceNormalizer(rule_name="nfkc", add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=False)
    compiled = rule.serialized_normalizer_spec()
    normaliser = Normaliser(character_map(compiled[compiled.index(b"\x12") + 4:]))
    for text in TEXTS + random_texts(4, 2000):
        expected, places = rule.Normalize(text, with_offsets=True)
        found, sources = normaliser(text)
        starts = np.cumsum([0, *(len(x.encode()) for x in found)])
        assert found == expected and [len(text.encode()[:sources[i]].decode()) for i in starts] == places


def test_table_of_texts(spark, model):
    texts = [None, *TEXTS, TEXTS[3]]
    frame = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, ids int")
    library = SentencePieceProcessor(model_proto=model)
    for r in encode_with_spans(frame, model).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.ids, r.decoded) == (ids, library.decode(ids)) and r.ends[-1:] == ([len(texts[r.doc_id].encode())] if ids else [])
    assert encode_with_spans(frame.limit(0), model).count() == 0
