"""Test token counts and byte-level BPE against reference tokenizer libraries run on unsplit texts."""

import base64
import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.errors import PythonException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    random_fragment_texts,
    random_text,
)
from vulnlake.errors import InputError
from vulnlake.llm import jobs, pieces
from vulnlake.llm.byte_pairs import PRE_TOKEN_PATTERN, BytePairCodec, BytePairMerger
from vulnlake.llm.pieces import resolve_vocabulary_path
from vulnlake.llm.token_counts import token_count

SEPARATORS = [
    " ",
    " ",
    "  ",
    "\r\n",
    *"\n\t\x1c\x85\xa0\u1680\u2003\u2028\u3000\u2581\u0301",
]
FRAGMENTS = [
    *SEPARATORS,
    *"the É Σ 's ' ll 12 ! ; 。 漢字 😀 <|endoftext|> <|startoftext|> <s>".split(),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *random_fragment_texts(FRAGMENTS, 1500, 25),
    random_text(0, 20_000),
    "same text",
    "same text",
]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    path = str(resolve_vocabulary_path(name))
    texts = [text or "" for text in TEXTS]
    if name.endswith(".json"):
        encoded = tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        encoded = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert evaluate_on_texts(
        spark, TEXTS, lambda text: token_count(spark, text, path)
    ) == list(map(len, encoded))


def test_text_is_not_split_or_truncated_when_tokenizer_merges_across_spaces(
    spark, tmp_path
):
    model = {"type": "BPE", "vocab": {"a": 0, " ": 1, "a ": 2}, "merges": [["a", " "]]}
    tokenizer = tokenizers.Tokenizer.from_str(json.dumps({"model": model}))
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "own.json"))
    assert evaluate_on_texts(
        spark, ["a a a "], lambda text: token_count(spark, text, tmp_path / "own.json")
    ) == [3]
    with pytest.raises(InputError):
        resolve_vocabulary_path("missing.json", tmp_path)


def test_text_exceeding_block_size_is_processed_in_batches(monkeypatch):
    monkeypatch.setattr(pieces, "PIECE_BLOCK_BYTES", 100)
    text, batch_sizes = random_text(1, 500), []

    def record_batch_size(distinct_pieces):
        batch_sizes.append(len("".join(distinct_pieces.to_pylist())))
        return distinct_pieces

    assert (
        "".join(
            pieces.map_distinct(
                pieces.cut(pa.array([text]))[0], record_batch_size
            ).to_pylist()
        )
        == text
    )
    assert max(batch_sizes) <= 100


def test_only_documents_above_token_limit_are_flagged(lake):
    documents_df = lake.spark.createDataFrame(
        [(1, "é " * 2048), (2, "a " * 2049), (3, None)], "doc_id bigint, text string"
    )
    documents_df.write.parquet(str(lake.data / "documents.parquet"))
    actual = sorted(tuple(row.values()) for row in lake.rows(jobs.token_counts))
    assert actual == [(1, 6144, 2048, False), (2, 4098, 2049, True), (3, 0, 0, False)]


def load_tiktoken_encoding(name):
    lines = map(bytes.split, resolve_vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    codec = BytePairCodec(spark, resolve_vocabulary_path(name))
    texts = [*TEXTS, random_text(2, 6000).replace(" ", "")]
    expected = load_tiktoken_encoding(name).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert evaluate_on_texts(spark, texts, codec.encode) == expected
    assert evaluate_on_texts(
        spark, texts, lambda text: codec.decode(codec.encode(text))
    ) == [(t or "").encode() for t in texts]


def test_priority_queue_merge_matches_naive_merge_with_random_ranks():
    def naive_merge(data):
        parts = [data] if data in ranks else [bytes([byte]) for byte in data]
        while pairs := [
            (ranks[a + b], idx)
            for idx, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            idx = min(pairs)[1]
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return [ranks[part] for part in parts]

    rng = random.Random(3)
    tokens = sorted(
        {
            b"a",
            b"b",
            *(bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)),
        }
    )
    ranks = dict(zip(tokens, rng.sample(range(100_000), len(tokens))))
    merger = BytePairMerger(ranks)
    for data in (bytes(rng.choices(b"ab", k=rng.randint(1, 60))) for _ in range(500)):
        assert merger.merge(data) == naive_merge(data)


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_ids(spark):
    codec = BytePairCodec(spark, resolve_vocabulary_path(jobs.BYTE_PAIR_RANKS_FILE))
    assert (
        spark.sql("SELECT cast(NULL AS array<int>) AS ids")
        .select(codec.decode("ids"))
        .first()[0]
        == b""
    )
    with pytest.raises(PythonException):
        spark.sql("SELECT array(99999) AS ids").select(codec.decode("ids")).collect()


def test_round_trip_digests_match_reference_on_supplied_documents(supplied):
    encode = load_tiktoken_encoding(jobs.BYTE_PAIR_RANKS_FILE).encode_ordinary
    actual = {
        row.pop("doc_id"): tuple(row.values())
        for row in supplied.rows(jobs.byte_pair_round_trip)
    }
    for doc in supplied.table("documents"):
        ids = np.array(encode(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        assert actual[doc["doc_id"]] == (len(ids), *digests)
