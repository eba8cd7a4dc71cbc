import base64
import hashlib
import os
import struct
from itertools import batched
from pathlib import Path

import pytest
import tiktoken

from minutebook.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from minutebook.llm.plans import VOCABULARY, token_round_trip
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    generate_text,
    with_edge_case_rows,
)
from tests.support.frames import assert_same_rows, read_input_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, sample_dir, tmp_path):
    entries = map(
        bytes.split,
        (Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY).read_bytes().splitlines(),
    )
    encoding = build_reference_encoding(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )
    texts = [row["text"] for row in read_input_rows(sample_dir, "documents")]
    texts += [
        "it's we'LL  \n\n  x\t \r\n ",
        "<|endoftext|> <unk> <s> ▁a ⁇",
        "日本語のテキスト, العربية ١٢٣ ½ é",
    ]
    texts += [
        "".join(map(chr, range(0x500))),
        "a" * 20_000,
        " " * 5000,
        generate_text(1, 50_000),
    ]
    rows = with_edge_case_rows(texts)
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text):
        ids = encoding.encode_ordinary(text)
        hash_inputs = {
            "ids_sha256": struct.pack(f"<{len(ids)}I", *ids),
            "decoded_sha256": text.encode(),
        }
        return {"doc_id": doc_id, "n_tokens": len(ids)} | {
            k: hashlib.sha256(v).hexdigest() for k, v in hash_inputs.items()
        }

    assert_same_rows(
        token_round_trip(spark, str(tmp_path)),
        [build_expected_row(doc_id, text or "") for doc_id, text in rows],
    )


def test_handles_rank_gaps_merge_ties_and_unreachable_tokens(spark):
    ranks = BYTE_RANKS | {b"aa": 256, b"bc": 258, b"ab": 259, b"xyz": 300}
    tokenizer = ByteBpe(ranks)
    docs_df = documents(spark, with_edge_case_rows(["aaa", "abc ab", "xyz", "xyzz"]))
    for row in collect_and_check_passthrough(
        tokenizer.tokenize(
            docs_df.withColumns({"original": docs_df.text, "n_tokens": docs_df.text})
        )
    ):
        assert row["token_ids"] == build_reference_encoding(ranks).encode_ordinary(
            row["original"] or ""
        )
        assert row["n_tokens"] == len(row["token_ids"])
    id_lists = [[300, 255], [], None, [257], [-1], [301], [999]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        b"xyz\xff",
        b"",
        *[None] * 5,
    ]


def test_unicode_character_classes_match_tiktoken(spark):
    # A character merges with the preceding one only if both are in the same character class.
    prefixes = "a1!"
    merges = (
        prefix.encode() + bytes([byte]) for prefix in prefixes for byte in range(256)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(merges, 256)}
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]
    texts = [
        "".join(
            f"{prefix}{code_point:c}\n" for code_point in chunk for prefix in prefixes
        )
        for chunk in batched(code_points, 4096)
    ]
    tokenized_df = ByteBpe(ranks).tokenize(documents(spark, list(enumerate(texts))))
    expected = build_reference_encoding(ranks).encode_ordinary_batch(texts)
    assert (
        tokenized_df.orderBy("doc_id")
        .select("token_ids")
        .toArrow()["token_ids"]
        .to_pylist()
        == expected
    )


def test_rejects_invalid_vocabularies_and_patterns():
    with pytest.raises(ValueError, match="256"):
        ByteBpe({b"a": 0})
    with pytest.raises(ValueError, match="groups"):
        ByteBpe(BYTE_RANKS, r"(\w)+")
