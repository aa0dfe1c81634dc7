"""Incremental token counts, using a segment tree per document so that only edited regions are re-encoded.

Each leaf covers a short run of pre-tokens, and each node stores the character and token counts of its subtree. The
character counts map an edit's offsets to the affected leaves. Those leaves are re-encoded and their ancestors are
updated, so the root holds exactly the count that encoding the whole edited text would give.

Leaves start at tokenizer segment boundaries: a space followed by a word. A boundary stays valid as long as those two
characters are unchanged, so an edit that touches them also re-encodes the preceding leaf as context.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from funnelwright.functions.columns import unique_column_name
from funnelwright.llm.support.batches import BATCH_BYTES, Texts, map_texts
from funnelwright.llm.support.tokenizer import ENCODING_BATCH_BYTES, Encoder
from funnelwright.operators.skew import HotKeys, lookup

SEGMENTS_PER_LEAF = 16
# Insertions may grow leaves by this factor before the tree is rebuilt.
_SLACK = 4
_BOUNDARY_CHARS = 2
_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


@dataclass
class _EditRegion:
    """A range of leaves (``first`` to ``last``), its character span (``start`` to ``end``), and the edits in it."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


@dataclass
class TokenTree:
    """Segment tree of character (row 0) and token (row 1) counts. The root is node 1; n has children 2n and 2n + 1."""

    sums: np.ndarray

    @classmethod
    def over(cls, leaves: np.ndarray) -> "TokenTree":
        """Build a tree from ``leaves``, padded with empty leaves to a power of two."""
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        tree = cls(np.zeros((2, 2 * width), np.int32))
        tree.set_leaves(0, leaves)
        return tree

    @property
    def width(self) -> int:
        return self.sums.shape[1] // 2

    def set_leaves(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite a range of leaves and recompute only their ancestors."""
        low = self.width + first_leaf
        high = self.width + first_leaf + leaves.shape[1]
        self.sums[:, low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.sums[:, low:high] = (
                self.sums[:, 2 * low : 2 * high : 2]
                + self.sums[:, 2 * low + 1 : 2 * high : 2]
            )

    def leaf_at(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing a character offset, clamped to the text."""
        chars, node, start = self.sums[0], 1, 0
        offset = min(max(offset, 0), chars.item(1) - 1)
        for _ in range(self.width.bit_length() - 1):
            node *= 2
            if offset >= start + chars.item(node):
                node, start = node + 1, start + chars.item(node)
        return node - self.width, start, start + chars.item(node)

    def regions(self, edits: list[Edit]) -> list[_EditRegion]:
        """Return the leaf ranges affected by the sorted ``edits``, including their context."""
        regions: list[_EditRegion] = []
        for edit in edits:
            (first, start, _), (last, _, end) = self.leaf_at(
                edit.start - _BOUNDARY_CHARS
            ), self.leaf_at(edit.end - 1)
            if not regions or first > regions[-1].last:
                regions.append(_EditRegion(first, last, start, end, []))
            regions[-1].last, regions[-1].end = last, end
            regions[-1].edits.append(edit)
        return regions

    def replace(self, region: _EditRegion, prefix_sums: np.ndarray) -> None:
        """Distribute a region's new segments across its leaves, rebuilding with more leaves if they overflow."""
        num_leaves = region.last - region.first + 1
        if prefix_sums.shape[1] <= _SLACK * SEGMENTS_PER_LEAF * num_leaves:
            self.set_leaves(region.first, _build_leaves(prefix_sums, num_leaves))
        else:
            old_leaves = self.sums[:, self.width :]
            suffix = old_leaves[:, region.last + 1 :]
            self.sums = self.over(
                np.hstack(
                    [
                        old_leaves[:, : region.first],
                        _build_leaves(prefix_sums),
                        suffix[:, suffix[0] > 0],
                    ]
                )
            ).sums


def _segment_prefix_sums(texts: Texts, encoder: Encoder) -> list[np.ndarray]:
    """Return the character and token prefix sums at each text's segment boundaries."""
    encoded = encoder.encode(texts)
    continuation_bytes = np.flatnonzero(texts.data & 0xC0 == 0x80)
    char_offsets = encoded.segment_bytes - np.searchsorted(
        continuation_bytes, encoded.segment_bytes
    )
    prefix_sums = np.stack([char_offsets, encoded.segment_tokens])
    return [
        prefix_sums[:, first : last + 1]
        for first, last in pairwise(encoded.text_segments.tolist())
    ]


def _build_leaves(prefix_sums: np.ndarray, num_leaves: int | None = None) -> np.ndarray:
    """Split the segments evenly across ``num_leaves`` leaves and return their character and token counts."""
    num_segments = prefix_sums.shape[1] - 1
    num_leaves = (
        num_leaves or 1 << (num_segments // (2 * SEGMENTS_PER_LEAF)).bit_length()
    )
    bounds = prefix_sums[:, np.arange(num_leaves + 1) * num_segments // num_leaves]
    return bounds[:, 1:] - bounds[:, :-1]


def _to_arrow(trees: list[TokenTree]) -> pa.Array:
    arrays = [
        pa.array([tree.sums[row] for tree in trees], pa.list_(pa.int32()))
        for row in (0, 1)
    ]
    return pa.StructArray.from_arrays(arrays, ["chars", "tokens"])


def _from_arrow(column: pa.StructArray) -> list[TokenTree]:
    chars = column.field("chars")
    tokens = column.field("tokens")
    sums = np.stack([chars.flatten().to_numpy(), tokens.flatten().to_numpy()])
    offsets = chars.offsets.to_numpy()
    return [
        TokenTree(sums[:, start:end])
        for start, end in pairwise((offsets - offsets[0]).tolist())
    ]


def _build_token_trees(texts: Texts, encoder: Encoder) -> pa.Array:
    return _to_arrow(
        [
            TokenTree.over(_build_leaves(sums))
            for sums in _segment_prefix_sums(texts, encoder)
        ]
    )


def count_tokens(
    documents: DataFrame, encoder: Encoder, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens`` and the ``token_tree`` that ``apply_edits`` needs. Both can be stored as Parquet.

    Null and empty texts have zero tokens, and long texts are not truncated. All rows are preserved, and empty input
    gives empty output.
    """
    tree = map_texts(
        make_valid_utf8(text_column),
        partial(_build_token_trees, encoder=encoder),
        _TREE_SCHEMA,
        ENCODING_BATCH_BYTES,
    )
    return documents.withColumn("token_tree", tree).withColumn(
        "n_tokens", col("token_tree.tokens")[1].cast("long")
    )


def _clip_edits(edits: list[dict], text_length: int) -> list[Edit]:
    """Clip sorted edits so that they stay within the text and do not overlap earlier edits."""
    clipped_edits, last_end = [], 0
    for edit in edits:
        start = min(max(edit["start"], last_end), text_length)
        last_end = min(max(edit["end"], start), text_length)
        clipped_edits.append(Edit(start, last_end, edit["replacement"]))
    return clipped_edits


def _apply_text_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit in edits:
        parts += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join([*parts, text[start:end]])


def _apply_batch_edits(
    texts: list[str | None],
    trees: list[TokenTree],
    edits: list[list | None],
    encoder: Encoder,
) -> pa.Array:
    edited_regions = []
    region_texts = []
    reencoded_chars = np.zeros(len(texts), np.int64)
    for row in (row for row, row_edits in enumerate(edits) if row_edits):
        text = texts[row] or ""
        if len(text) != trees[row].sums[0, 1]:
            raise ValueError("A text has changed since its token tree was built")
        clipped_edits = _clip_edits(edits[row], len(text))
        texts[row] = _apply_text_edits(text, 0, len(text), clipped_edits)
        # Process right to left so that adding leaves to a region does not shift the remaining regions.
        for region in reversed(trees[row].regions(clipped_edits)):
            edited_regions.append((trees[row], region))
            region_texts.append(
                _apply_text_edits(text, region.start, region.end, region.edits)
            )
            reencoded_chars[row] += len(region_texts[-1])
    region_sums = (
        _segment_prefix_sums(
            Texts.of(pa.array(region_texts, pa.large_string())), encoder
        )
        if region_texts
        else []
    )
    for (tree, region), prefix_sums in zip(edited_regions, region_sums, strict=True):
        tree.replace(region, prefix_sums)
    columns = [pa.array(texts, pa.string()), _to_arrow(trees), reencoded_chars]
    return pa.StructArray.from_arrays(columns, ["text", "tree", "reencoded"])


def apply_edits(
    documents: DataFrame,
    edits: DataFrame,
    encoder: Encoder,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply edits to the output of ``count_tokens`` or ``apply_edits``, and update its token counts and trees.

    Each row of ``edits`` has a document id and replaces the characters from ``start`` (inclusive) to ``end``
    (exclusive) with ``replacement``. Offsets are zero-based and refer to the text before the call. The columns
    ``n_edits`` and ``reencoded_chars`` are added or replaced.

    Edits are applied in order of start, end and replacement. Offsets outside the text or inside an earlier edit are
    clamped to the nearest valid position. A null text or replacement is treated as empty. Edits are deduplicated, and
    those with a null offset or an unmatched or null id are ignored. Edits apply to every row with a matching id, and
    rows without edits are preserved.
    """
    edit_struct = struct(
        col("start").cast("long").alias("start"),
        col("end").cast("long").alias("end"),
        make_valid_utf8(coalesce("replacement", lit(""))).alias("replacement"),
    )
    edits_column = unique_column_name(documents, "edits")
    result_column = unique_column_name(documents, "result")
    valid_edits = edits.dropna(subset=[id_column, "start", "end"])
    edits_by_document = valid_edits.groupBy(id_column).agg(
        sort_array(collect_set(edit_struct)).alias(edits_column)
    )

    @arrow_udf(f"text string, tree {_TREE_SCHEMA}, reencoded long")
    def edit_and_count(
        texts: pa.Array, trees: pa.Array, edit_lists: pa.Array
    ) -> pa.Array:
        results, offset = [], 0
        for batch in Texts.of(texts).parts(4 * BATCH_BYTES):
            row_slice = slice(offset, offset + len(batch))
            offset = offset + len(batch)
            batch_args = (
                texts[row_slice].to_pylist(),
                _from_arrow(trees[row_slice]),
                edit_lists[row_slice].to_pylist(),
            )
            results.append(_apply_batch_edits(*batch_args, encoder))
        return pa.concat_arrays(results)

    joined = lookup(
        documents,
        edits_by_document,
        HotKeys.find(documents, id_column),
        spread_by=[text_column],
    )
    edited = joined.withColumn(
        result_column,
        edit_and_count(make_valid_utf8(text_column), "token_tree", edits_column),
    )
    updates = {
        text_column: col(result_column)["text"],
        "token_tree": col(result_column)["tree"],
        "n_tokens": col(result_column)["tree"]["tokens"][1].cast("long"),
        "n_edits": coalesce(array_size(edits_column), lit(0)).cast("long"),
        "reencoded_chars": col(result_column)["reencoded"],
    }
    return edited.withColumns(updates).drop(edits_column, result_column)
