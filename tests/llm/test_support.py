import os
import random
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelwright.llm.support.batches import Texts
from funnelwright.llm.support.components import (
    connected_components,
    local_connected_components,
)
from funnelwright.llm.support.tiles import compare_in_tiles
from funnelwright.llm.support.tokenizer import Encoder
from funnelwright.storage.scratch import ScratchDir
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_connected_components

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*" \n\t\r\x0b\x1c\x85\xa0  　'sal1.é€日🙂", "  ", "'ll", "<|endoftext|>"]
    )
    | st.characters(codec="utf-8"),
    max_size=25,
).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_segmented_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    encoded = encoder.encode(Texts.of(pa.array(texts)))
    assert [
        encoded.ids[start:end].tolist() for start, end in pairwise(encoded.text_tokens)
    ] == [*map(plain_ids, texts)]


def test_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_batch_splitting_respects_size_limit_and_preserves_all_texts():
    parts = list(Texts.of(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:]).parts(100))
    assert [text for part in parts for text in part] == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    assert all(len(part.data) <= 100 or len(part) == 1 for part in parts)


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40)
)
def test_local_connected_components_match_reference(edges):
    edge_batches = [
        (batch[:, 0], batch[:, 1]) for batch in np.array_split(np.array(edges), 3)
    ]
    assert dict(
        enumerate(local_connected_components(31, edge_batches))
    ) == reference_connected_components(range(31), edges)


def test_connected_components_on_long_chain_and_star_with_max_id_hub(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *[(5000, leaf) for leaf in range(1000, 4000)],
        (7, 7),
        (200, 201),
        (201, 200),
    ]
    with ScratchDir(spark, "test") as scratch:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "id long, parent long"), scratch
            ).collect()
        )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(1001, 4000), 5000], 1000
    ) | {201: 200}


def test_tiles_cover_each_pair_once_and_split_skewed_groups(spark):
    def list_pairs(tile: pa.RecordBatch) -> pa.RecordBatch:
        rows = tile.to_pylist()
        is_cross_slice = rows[0]["low_slice"] != rows[0]["high_slice"]
        pairs = [
            (a["id"], b["id"])
            for a, b in combinations(rows, 2)
            if not is_cross_slice or a["slice"] != b["slice"]
        ]
        return pa.record_batch(
            {
                "pair": pa.array(pairs, pa.list_(pa.int64())),
                "rows": np.full(len(pairs), len(rows)),
            }
        )

    members_df = spark.range(300).selectExpr(
        "if(id < 200, -1, id div 2) AS group", "id"
    )
    with ScratchDir(spark, "test") as scratch:
        actual = compare_in_tiles(
            members_df, list_pairs, "pair array<long>, rows long", 40, scratch
        ).collect()
    expected = [
        *combinations(range(200), 2),
        *[(left_id, left_id + 1) for left_id in range(200, 300, 2)],
    ]
    assert Counter(tuple(row.pair) for row in actual) == Counter(expected)
    assert max(row.rows for row in actual) <= 70
