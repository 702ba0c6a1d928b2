"""Fill-in-the-middle (FIM) transform (Bavarian et al., 2022): split a text in three and move the middle to the end.

Split points and format are derived from a hash of the seed and the id, so task retries are deterministic. Python only
computes byte offsets, without decoding or splitting the text; Spark slices and concatenates the bytes. No shuffle is
needed.
"""

from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import select_id_and_text, slice_by_bytes
from riskloom.llm.byte_marks import (
    RankSelectIndex,
    to_uint64_words,
    character_ends,
    line_ends,
)

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
UNIT_SPLITTERS = {"line": line_ends, "character": character_ends}

_SPLIT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def are_unambiguous(self) -> bool:
        """Return whether no sentinel contains another and none can be formed across a sentinel/text boundary."""
        nested = any(inner in outer for inner, outer in permutations(self, 2))
        pairs = product(self, repeat=2)
        return not nested and not any(
            left.endswith(right[:n])
            for left, right in pairs
            for n in range(1, len(right))
        )


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for the FIM transform.

    Texts are split on ``unit`` boundaries. ``percent`` of the texts are transformed, and ``suffix_first_percent`` of
    those use the suffix-first format.
    """

    unit: str = "line"
    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 7
    sentinels: Sentinels = Sentinels()

    def __post_init__(self):
        if self.unit not in UNIT_SPLITTERS:
            raise ValueError(
                f"The unit must be one of {sorted(UNIT_SPLITTERS)}, got {self.unit!r}"
            )
        if not self.sentinels.are_unambiguous():
            raise ValueError(
                f"Texts marked with {self.sentinels} could not be restored, because these overlap"
            )


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    rules: InfillingConfig = InfillingConfig(),
) -> DataFrame:
    """Apply the FIM transform and return ``doc_id, n_units, form, prefix_chars, middle_chars, text`` per input row.

    ``text`` is the training text. Its ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain`` (unchanged, with null lengths). A line ends at its line feed or at the end of the text. Lengths are in
    code points.

    Null text is treated as empty. Empty texts and texts containing a sentinel stay plain. Long texts are not chunked,
    and equal split points produce an empty middle. Duplicate rows produce duplicate results, and all rows with a null
    id share the same random values. Empty input returns no rows, and other columns are ignored.
    """
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{rules.seed}:"), F.col("doc_id").cast("string")), 256
    )
    first_rand, second_rand, apply_rand, order_rand = (
        F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(4)
    )
    text, sentinels = F.col("text"), rules.sentinels
    has_sentinel = (
        text.contains(sentinels.prefix)
        | text.contains(sentinels.suffix)
        | text.contains(sentinels.middle)
    )
    form = (
        F.when((text == "") | has_sentinel | (apply_rand % 100 >= rules.percent), PLAIN)
        .when(order_rand % 100 < rules.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    hashed_df = select_id_and_text(docs, id_col, text_col).withColumn("digest", digest)
    split_df = hashed_df.withColumns(
        {"form": form, "cuts": _split_points(text, first_rand, second_rand, rules.unit)}
    )

    text_bytes = text.cast("binary")
    start = F.col("cuts.prefix_bytes")
    length = F.col("cuts.middle_bytes")
    prefix = F.lit(sentinels.prefix), F.substr(text_bytes, F.lit(1), start).cast(
        "string"
    )
    middle = F.lit(sentinels.middle), F.substr(text_bytes, start + 1, length).cast(
        "string"
    )
    suffix = F.lit(sentinels.suffix), F.substr(text_bytes, start + length + 1).cast(
        "string"
    )
    fim_text = (
        F.when(F.col("form") == PREFIX_FIRST, F.concat(*prefix, *suffix, *middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    length_cols = (
        F.when(F.col("form") != PLAIN, F.col(f"cuts.{name}")).alias(name)
        for name in _SPLIT_FIELDS[-2:]
    )
    return split_df.select(
        "doc_id", "cuts.n_units", "form", *length_cols, fim_text.alias("text")
    )


def restore_original_text(
    text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from a training text and its form."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return F.substring_index(F.substring_index(text, start_token, -1), end_token, 1)

    prefix, suffix, middle = sentinels
    middle_text = F.substring_index(text, middle, -1)
    return (
        F.when(
            form == PREFIX_FIRST,
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == SUFFIX_FIRST,
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(text)
    )


def _split_points(
    text: Column, first_rand: Column, second_rand: Column, unit: str
) -> Column:
    def compute_splits(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        rands = np.stack([first.to_numpy(), second.to_numpy()])
        splits = np.hstack(
            [
                _compute_split_points(texts[rows], rands[:, rows], unit)
                for rows in slice_by_bytes(texts)
            ]
        )
        return pa.StructArray.from_arrays(list(splits), _SPLIT_FIELDS)

    schema = ", ".join(f"{name} long" for name in _SPLIT_FIELDS)
    return F.arrow_udf(compute_splits, schema)(text, first_rand, second_rand)


def _compute_split_points(texts: pa.Array, rands: np.ndarray, unit: str) -> np.ndarray:
    """Compute ``_SPLIT_FIELDS`` per text, splitting after ``rand % (n_units + 1)`` units for both random values."""
    _, offsets_buffer, data_buffer = pa.concat_arrays(
        [texts.cast(pa.large_binary())]
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    words = to_uint64_words(np.frombuffer(data_buffer, np.uint8, offsets[-1]))
    starts = offsets[:-1]
    ends = offsets[1:]
    unit_index = RankSelectIndex(UNIT_SPLITTERS[unit](words))
    char_index = RankSelectIndex(character_ends(words))

    # The last byte of a text always ends a unit, even if it is not marked as a boundary.
    units_before = unit_index.rank(starts)
    unit_counts = (
        unit_index.rank(np.maximum(ends - 1, starts)) - units_before + (ends > starts)
    )
    split_units = np.sort(rands % (unit_counts + 1), axis=0)
    split_offsets = np.where(split_units == 0, starts, ends)
    is_interior = (split_units > 0) & (split_units < unit_counts)
    split_offsets[is_interior] = (
        unit_index.select((units_before + split_units)[is_interior]) + 1
    )

    boundaries = np.vstack([starts, split_offsets])
    return np.vstack(
        [
            unit_counts,
            np.diff(boundaries, axis=0),
            np.diff(char_index.rank(boundaries), axis=0),
        ]
    )
