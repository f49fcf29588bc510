import base64
import random
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import make_df, collect_sorted_tuples, values
from tidydesk.llm import bpe, direct_codes, queries, token_files, token_ids
from tidydesk.llm.token_ids import resolve_tokenizer_path
from tidydesk.session import default_settings

DOCS_SCHEMA = "doc_id long, text string"


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate short random strings that exercise the boundaries of the pre-tokenizer split pattern."""
    rng = random.Random(0)
    fragments = [*"   \n\t'stA1.-é日\xa0 \x1f", "ll", "re", "ab"]
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(resolve_tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def by_tiktoken():
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(queries.RANK_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("as_bytes", [False, True])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, by_tiktoken, as_bytes
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[3:6], *generate_fuzz_texts(5_000)]
    docs = make_df(spark, "text string", texts).withColumns(
        {"token_ids": F.lit("old"), "decoded": F.lit(1)}
    )
    actual = (
        bpe.decode(bpe.encode(docs, vocabulary, packed=as_bytes), vocabulary)
        .toArrow()
        .to_pydict()
    )
    assert actual["token_ids"] == [
        (packed if as_bytes else list)(by_tiktoken(text or "")) for text in texts
    ]
    assert actual["decoded"] == [(text or "").encode() for text in texts]
    assert bpe.encode(docs.limit(0), vocabulary).isEmpty()


def test_unicode_splitting_matches_tiktoken(vocabulary, by_tiktoken):
    # The contraction is one pre-token after a letter or digit; after a symbol, the apostrophe joins the symbol.
    probes = [
        f" {chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(probes[start : start + 4_096]) for start in range(0, len(probes), 4_096)
    ]
    actual = vocabulary.encoder(packed=False)(pa.array(texts, pa.binary())).to_pylist()
    assert [i for i, text in enumerate(texts) if actual[i] != by_tiktoken(text)] == []


def test_full_word_cache_does_not_change_token_ids(
    vocabulary, by_tiktoken, monkeypatch
):
    monkeypatch.setattr(token_ids, "_CACHE_BYTES", 500)
    encode = vocabulary.encoder(packed=False)
    texts = generate_fuzz_texts(900)
    actual = [
        ids
        for start in range(0, 900, 100)
        for ids in encode(pa.array(texts[start : start + 100], pa.binary())).to_pylist()
    ]
    assert actual == [by_tiktoken(text) for text in texts]


def test_uncached_words_are_encoded_in_bounded_batches():
    batch_sizes = []

    def encode_as_ints(words):
        batch_sizes.append(len(words))
        return token_ids.flatten_id_lists([[int(word)] for word in words])

    ids, _ = token_ids.WordCache(encode_as_ints)(
        pa.array([" ".join(map(str, range(20_000)))], pa.binary())
    )
    assert ids.tolist() == list(range(20_000)) and max(batch_sizes) < 5_000


def test_decoding_null_and_unknown_ids(spark, vocabulary):
    ids = make_df(spark, "token_ids array<int>", [None, [64, None, 99_999, -5], []])
    assert values(bpe.decode(ids, vocabulary), "decoded") == [b"", "a���".encode(), b""]


def test_lower_ranks_merge_first_and_exact_pre_token_match_skips_merging():
    ranks = {bytes([byte]): byte for byte in range(256)}
    encode = bpe.Vocabulary.from_ranks(
        ranks | {b"bc": 300, b"ab": 301, b"xyz": 400}
    ).encoder(packed=False)
    assert encode(pa.array([b"abc", b"xyz", b"xyzx"])).to_pylist() == [
        [97, 300],
        [400],
        [120, 121, 122, 120],
    ]
    with pytest.raises(ValueError):
        bpe.Vocabulary.from_ranks({b"a": 0})


@pytest.mark.parametrize("count", [0, 1, 63, 64, 512, 513, 5_000])
def test_direct_codes_round_trip_by_element_and_in_bulk(count):
    rng = np.random.default_rng(count)
    numbers = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    data = direct_codes.encode(numbers)
    codes = direct_codes.DirectCodes(
        lambda length, offset: data[offset : offset + length]
    )
    assert codes.to_numpy().tolist() == list(codes) == numbers.tolist()


def test_direct_codes_are_compact_and_random_access_reads_few_bytes():
    numbers = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 50_000).astype(
        np.uint32
    )
    data = direct_codes.encode(numbers)
    read_sizes = []
    codes = direct_codes.DirectCodes(
        lambda length, offset: read_sizes.append(length)
        or data[offset : offset + length]
    )
    assert codes[int(np.flatnonzero(numbers == 50_000)[-1])] == 50_000
    assert len(data) < len(numbers) and sum(read_sizes) < 1_000
    with pytest.raises(ValueError):
        direct_codes.DirectCodes(lambda length, offset: bytes(length))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_files_store_ids_in_order_and_support_random_access(
    spark, tmp_path, name
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    output_dir = str(tmp_path / "a corpus")
    tokenizer.encode_special_tokens = True
    rows = list(enumerate([*EDGE_CASE_TEXTS, *generate_fuzz_texts(3_000)], -5))
    rows += [rows[-1], (None, "no id")]
    docs = make_df(spark, DOCS_SCHEMA, rows[::-1]).withColumns(
        {"id": F.lit(0), "part": F.lit(0)}
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write_token_files(
            docs, output_dir, resolve_tokenizer_path(name), end_id=7
        )
    assert len(list(Path(output_dir).glob("tokens/*.dac"))) > 1

    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for _, text in rows
    ]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    expected = [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, _), start, tokens in zip(rows, starts, ids)
    ]
    assert (
        token_files.read_token_files(spark, output_dir).orderBy("start").collect()
        == expected
    )

    sequence = np.concatenate(ids).tolist()
    valid_positions = sorted({0, len(sequence) - 1, *range(3, len(sequence), 997)})
    positions = make_df(
        spark, "position long", [*valid_positions, -1, len(sequence), None]
    )
    assert collect_sorted_tuples(token_files.tokens_at(positions, output_dir)) == [
        (i, sequence[i]) for i in valid_positions
    ]


def test_token_files_handle_empty_input(spark, tmp_path):
    token_files.write_token_files(
        make_df(spark, DOCS_SCHEMA, []),
        str(tmp_path),
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        0,
    )
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()


def test_round_trip_checksums_on_sample_documents(spark, samples, by_tiktoken):
    data_dir = samples / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    ids = [by_tiktoken(doc["text"]) for doc in docs]
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, str(data_dir))) == [
        (
            doc["doc_id"],
            len(tokens),
            sha256(packed(tokens)).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )
        for doc, tokens in zip(docs, ids)
    ]
    starts = np.cumsum([0, *(len(tokens) + 1 for tokens in ids)])
    assert collect_sorted_tuples(
        queries.token_file_round_trip(spark, str(data_dir))
    ) == [
        (doc["doc_id"], start, len(tokens) + 1, zlib.crc32(packed([*tokens, 0])))
        for doc, start, tokens in zip(docs, starts, ids)
    ]
