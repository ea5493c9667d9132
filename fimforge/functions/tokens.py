"""Token-id array expressions for training data.

``standin_ids`` is a deterministic stand-in tokenizer (each code point c becomes id c + 3,
with BOS 1 and EOS 2 and no pad id, so pad falls back to EOS). It keeps encoding inside the
JVM and lets tests state exact ids; a real vocabulary is applied by
``fimforge.operators.training.tokenize_with_vocabulary``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fimforge.functions.text import code_points

BOS_ID = 1
EOS_ID = 2
PAD_ID = EOS_ID
IGNORE_INDEX = -100
SPECIAL_OFFSET = 3
MAX_LENGTH = 256


def standin_ids(text: Column) -> Column:
    return F.transform(code_points(F.coalesce(text, F.lit(""))), lambda c: c + F.lit(SPECIAL_OFFSET))


def int_array(*values: int) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<int>")


def left_pad(arr: Column, value: int, n: int) -> Column:
    """Prepend ``value`` up to length n, then keep the first n entries."""
    padded = F.concat(F.array_repeat(F.lit(value), F.greatest(F.lit(0), F.lit(n) - F.size(arr))), arr)
    return F.slice(padded.cast("array<int>"), 1, n)


def decode_standin(ids: Column) -> Column:
    """Text of stand-in ids, skipping special ids (below 3)."""
    kept = F.filter(ids, lambda i: i >= F.lit(SPECIAL_OFFSET))
    hexes = F.transform(kept, lambda i: F.lpad(F.hex(i - F.lit(SPECIAL_OFFSET)), 8, "0"))
    return F.decode(F.unhex(F.array_join(hexes, "")), "UTF-32")


def argmax_ids(logits: Column) -> Column:
    """0-based position of the highest score at each position (first one on ties)."""
    return F.transform(logits, lambda x: (F.array_position(x, F.array_max(x)) - F.lit(1)).cast("int"))
