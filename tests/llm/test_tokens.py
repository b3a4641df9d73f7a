"""Test token counting, encoding and decoding against the reference tokenizer libraries."""

import random

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer, models

from dipscope.llm.byte_bpe import decode_documents, encode_documents
from dipscope.llm.token_counts import count_tokens, find_single_token_strings
from dipscope.llm.vocabulary import (
    BYTE_LEVEL_PATTERN,
    read_ranks,
    read_tokenizer,
    tokenizer_file,
)
from dipscope.sources.literals import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)

_RNG = random.Random(0)
_FRAGMENTS = [
    *"''''llrestvmd  \n\t!7é語😀́\x1c\xa0",
    "'ll",
    "'re",
    "    ",
    "the",
    "aaaaaaaaaaaa",
]
_FRAGMENTS += ["<|endoftext|>", "\u3000"]
TEXTS = (
    EDGE_CASE_TEXTS
    + [generate_text(0, 300, lang) for lang in ("aa", "bb", "cc")]
    + [generate_text(1, 200).replace(" ", "")]
    + ["".join(_RNG.choices(_FRAGMENTS, k=size)) for size in range(200)]
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_and_ids_match_reference_tokenizer(spark, name):
    path = tokenizer_file(name)
    texts = [text or "" for text in TEXTS]
    reference_tokenizer = Tokenizer.from_file(str(path))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in read_tokenizer(path).encode(pa.array(texts))
    ] == expected
    assert collect_sorted_by_id(
        count_tokens(create_documents_df(spark, TEXTS), path), "n_bytes", "n_tokens"
    ) == [(len(text.encode()), len(ids)) for text, ids in zip(texts, expected)]


def test_unicode_tokenization_matches_reference_tokenizer():
    path = tokenizer_file("word_bpe_49k.json")
    code_points = range(0, 0x33500, 17)
    texts = [
        f"a{chr(cp)}'s {chr(cp)}1" for cp in code_points if not 0xD800 <= cp < 0xE000
    ]
    expected = [
        encoding.ids for encoding in Tokenizer.from_file(str(path)).encode_batch(texts)
    ]
    assert [
        ids.tolist() for ids in read_tokenizer(path).encode(pa.array(texts))
    ] == expected


def test_single_token_strings_match_reference_tokenizer():
    path = tokenizer_file("word_bpe_49k.json")
    vocabulary = read_tokenizer(path)
    model = Tokenizer.from_file(str(path)).model
    words = {token for token in vocabulary.tokens.values() if token.isalpha()}
    single_token_words = words & set(find_single_token_strings(vocabulary).to_pylist())
    assert single_token_words == {
        word for word in words if len(model.tokenize(word.decode())) == 1
    }
    assert 30_000 < len(single_token_words) < len(words)


def test_rejects_non_bpe_tokenizer(tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="byte-pair"):
        read_tokenizer(tmp_path / "words.json")


@pytest.mark.parametrize(
    ("chunk", "overlap"), [(32_768, 256), (64, 16), (7, 5), (3, 3)]
)
def test_chunked_encoding_matches_full_text_encoding_and_round_trips(
    spark, ranks, chunk, overlap
):
    reference_tokenizer = tiktoken.Encoding(
        "own",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks.direct,
        special_tokens={},
    )
    encoded_df = encode_documents(
        create_documents_df(spark, TEXTS), ranks, chunk, overlap
    )
    assert collect_sorted_by_id(
        decode_documents(encoded_df, ranks), "ids", "decoded"
    ) == [
        (reference_tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for text in TEXTS
    ]


def test_decoding_preserves_partial_utf8_and_returns_null_for_unknown_ids(spark, ranks):
    id_lists = [[ranks.direct[b"\xc3"]], None, [], [0, None], [0, 10**6], [-1]]
    encoded_df = literal_frame(
        spark, enumerate(id_lists), "doc_id bigint, ids array<int>"
    ).coalesce(1)
    decoded = collect_sorted_by_id(decode_documents(encoded_df, ranks), "decoded")
    assert decoded == [b"\xc3", None, b"", None, None, None]


def test_decodes_batch_spanning_multiple_slices(spark, ranks):
    encoded_df = spark.range(3, numPartitions=1).selectExpr(
        "array_repeat(int(id), 400000) as ids"
    )
    decoded = decode_documents(encoded_df, ranks).select("decoded").collect()
    assert [row.decoded for row in decoded] == [
        ranks.tokens[id_] * 400_000 for id_ in range(3)
    ]
