import os
import random
from pathlib import Path

import pytest
import sentencepiece

from cabcarbon.frames import create_small_dataframe
from cabcarbon.llm.piece_model import parse_piece_model
from cabcarbon.llm.queries import PIECE_MODEL, load_piece_codec
from tests.llm.corpus import documents, build_edge_case_rows


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


def test_encode_and_decode_match_sentencepiece(spark, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(i) for i in range(len(library))]
    texts = [text for _, text in build_edge_case_rows()] + [
        "▁a ▁",
        "<s> <0x41>",
        "a\r\n\r\rb",
        "ﬁ 語\U000e0001",
    ]
    texts += [" " * n + suffix for n in range(70) for suffix in ("", "x", "the", "\n")]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(1_500)]
    texts += ["".join(rng.choices("aabe  =-.*", k=60)) for _ in range(1_500)]
    codec = load_piece_codec(spark)
    encoded_df = documents(spark, enumerate(texts)).select(codec.encode().alias("ids"))
    actual = (
        encoded_df.select("ids", codec.decode("ids").alias("text"))
        .toArrow()
        .to_pydict()
    )
    expected = library.encode(
        [text or "" for text in texts], add_bos=True, add_eos=True
    )
    assert actual["ids"] == expected
    assert actual["text"] == library.decode(expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(1)
    edge_case_ids = [
        0,
        1,
        2,
        259,
        264,
        28705,
        28706,
        *(3 + byte for byte in b" A\xe2\x96\x81\xc3\xff"),
    ]
    rows = [rng.choices(edge_case_ids, k=rng.randint(1, 6)) for _ in range(3_000)]
    ids_df = create_small_dataframe(
        spark, [(row,) for row in [*rows, [], None, [None, 264]]], "ids array<int>"
    )
    actual = [
        text
        for (text,) in ids_df.select(load_piece_codec(spark).decode("ids")).collect()
    ]
    assert actual == [*library.decode(rows), "", "", "a"]


def test_rejects_non_bpe_model(model_file):
    # Simulate an unsupported model by changing the file's model type to unigram.
    unigram_model = model_file.read_bytes().replace(
        b"\x18\x02\x20\x80\xfa", b"\x18\x01\x20\x80\xfa"
    )
    with pytest.raises(ValueError, match="other than merges"):
        parse_piece_model(unigram_model)
