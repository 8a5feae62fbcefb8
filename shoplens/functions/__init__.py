"""Column-expression helpers built only from Spark built-ins (they stay inside code generation)."""

from shoplens.functions.columns import (
    bitmap_bit,
    epoch_seconds_to_ts,
    epoch_millis_to_ts,
    floor_to,
    jvm_split,
    java_string_hash,
    letter_digit_tokens,
    share_remark,
)
