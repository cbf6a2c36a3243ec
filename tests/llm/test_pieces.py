import os
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from fleetlens.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_same_ids_as_the_library_and_spans_of_the_source(odd_docs, odd_rows, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    text_of = {row[0]: row[1] or "" for row in odd_rows}
    rows = pieces.encode_documents(odd_docs, model_file).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        text = text_of[row.doc_id]
        assert row.ids == library.encode(text)
        assert row.decoded == library.decode(row.ids)
        source = text.encode()
        assert b"".join(source[a:b] for a, b in zip(row.starts, row.ends)) == source
        for i, a, b in zip(row.ids[1:], row.starts[1:], row.ends[1:]):
            if not library.is_byte(i):
                assert source[a:b].decode() == library.id_to_piece(i).replace("▁", " ")


@pytest.mark.parametrize("text", [" a", "a ", "a  b", "   ", "▁a ▁", "\n\n x", "a\0b", "", "x y"])
def test_spaces_in_all_places(text, model_file):
    with open(model_file, "rb") as file:
        encoder = pieces.Encoder(file.read())
    assert encoder.encode(pa.array([text, "x y"]))[0].tolist() == encoder.processor.encode(text)


def test_longest_prefix_of_a_character_map():
    # A map of "a" to "x" and "ab" to "yz": each unit has its byte, a leaf flag and the way on.
    units, pool = [0] * 1024, b"x\0yz\0"
    units[0] = 256 << 10
    a = 256 ^ ord("a")
    units[a] = ord("a") | 256 | 512 << 10
    leaf_a = a ^ 512
    units[leaf_a] = 1 << 31 | 0
    b = leaf_a ^ ord("b")
    units[b] = ord("b") | 256 | 256 << 10
    units[b ^ 256] = 1 << 31 | 2
    found = pieces.CharacterMap(struct.pack("<I", 4 * len(units)) + struct.pack(f"<{len(units)}I", *units) + pool)
    assert found.longest_prefix(b"ab", 0) == (2, b"yz")
    assert found.longest_prefix(b"ca", 1) == (1, b"x")
    assert found.longest_prefix(b"b", 0) is None


def test_no_documents(no_docs, model_file):
    assert pieces.encode_documents(no_docs, model_file).count() == 0
