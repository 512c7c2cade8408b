"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from fundtrail.functions import literals
from fundtrail.operators.grouping import aggregate
from fundtrail.settings import SEED
from fundtrail.sources.scratch import checkpoint

# Broadcast tables that grow only with the date range up to this size, even when automatic
# broadcast joins are disabled, because the alternative is to shuffle every transfer.
CALENDAR_TABLE_BYTES = 32 << 20

KEY_FILTER_BITS = 1 << 25

_BYTES_PER_VALUE = 8
_KEY_SAMPLE_FRACTION = 0.05


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame in bytes."""
    size_exprs = [
        f"{_BYTES_PER_VALUE}L",
        *(_size_expr(field.name, field.dataType) for field in df.schema),
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _size_expr(expr: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        payload_size = f"octet_length({expr})"
    elif isinstance(kind, StructType):
        payload_size = " + ".join(
            _size_expr(f"{expr}.{field.name}", field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_size = f"array_size({expr}) * {_BYTES_PER_VALUE}L"
    elif isinstance(kind, ArrayType):
        payload_size = f"aggregate({expr}, 0L, (total, element) -> total + {_size_expr('element', kind.elementType)})"
    else:
        return f"{_BYTES_PER_VALUE}L"
    return f"{_BYTES_PER_VALUE}L + coalesce({payload_size}, 0)"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes (negative if disabled)."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return (
        broadcast(df)
        if size_in_bytes(df) <= get_broadcast_threshold(df.sparkSession)
        else df
    )


class Lookup:
    """A lookup table with one row per key, for many-to-one joins with potentially skewed data.

    The table's size is estimated once. It is broadcast if it fits within the session's broadcast
    threshold or ``min_broadcast_threshold`` bytes. Otherwise both sides are shuffled, and hot keys
    are salted across several tasks.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], min_broadcast_threshold: int = 0
    ):
        self.table = table
        self.keys = list(keys)
        self.size = size_in_bytes(table)
        self.is_small = self.size <= max(
            get_broadcast_threshold(table.sparkSession), min_broadcast_threshold
        )

    def attach(
        self,
        df: DataFrame,
        salt_by: str,
        on: Sequence[str] | None = None,
        prefix: str = "",
        how: str = "left",
    ) -> DataFrame:
        """Join the lookup table to ``df`` using the ``on`` columns, prefixing its non-key columns with ``prefix``.

        ``salt_by`` lists columns that distinguish rows with the same key. Salting by their hash
        rather than at random keeps task retries deterministic.
        """
        return self._joiner(df, salt_by, list(on or self.keys), prefix, how)(df)

    def attach_to_both_ends(self, transfers: DataFrame) -> DataFrame:
        """Join a per-account table twice: as ``from_*`` for the payer and ``to_*`` for the payee."""
        join_payer = self._joiner(transfers, "txn_id", ["from_acct"], "from_", "left")
        join_payee = self._joiner(transfers, "txn_id", ["to_acct"], "to_", "left")
        return join_payee(join_payer(transfers))

    def _joiner(
        self,
        reference_df: DataFrame,
        salt_by: str,
        on: list[str],
        prefix: str,
        how: str,
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a join function for DataFrames with the same key distribution as ``reference_df``."""
        lookup_df = self.table.selectExpr(
            *(f"{key} AS {name}" for key, name in zip(self.keys, on)),
            *(
                f"{name} AS {prefix}{name}"
                for name in self.table.columns
                if name not in self.keys
            ),
        )
        if self.is_small:
            return lambda df: df.join(broadcast(lookup_df), on, how)
        return _make_salted_joiner(reference_df, lookup_df, salt_by, on, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, salt_by: str, on: Sequence[str]
) -> DataFrame:
    """Inner join with hot keys salted. Skips ``Lookup``'s size estimate, for tables too expensive to compute twice."""
    return _make_salted_joiner(df, lookup_df, salt_by, list(on), "inner")(df)


def _make_salted_joiner(
    reference_df: DataFrame, lookup_df: DataFrame, salt_by: str, on: list[str], how: str
) -> Callable[[DataFrame], DataFrame]:
    key_hash = f"hash({', '.join(on)})"
    salt_counts = _estimate_hot_key_salts(reference_df, key_hash)
    if not salt_counts:
        return lambda df: df.join(lookup_df, on, how)
    is_hot = f"{key_hash} IN ({', '.join(map(str, salt_counts))})"
    num_salts = f"if({is_hot}, {literals.int_map(salt_counts)}[{key_hash}], 1L)"
    salted_lookup = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {num_salts} - 1)) AS _salt"
    )
    salt_expr = f"pmod(xxhash64({salt_by}), {num_salts}) AS _salt"
    return (
        lambda df: df.selectExpr("*", salt_expr)
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )


def _estimate_hot_key_salts(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets, each about a quarter of a shuffle partition.

    A key is hot if it fills at least half a partition, so there are at most two per partition.
    Counts are estimated by sampling: errors can cause skew, but never data loss.
    """
    num_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = df.selectExpr(f"{key_hash} AS key_hash").sample(
        _KEY_SAMPLE_FRACTION, seed=SEED
    )
    counts = checkpoint(aggregate(sampled, ["key_hash"], n="count(*)"))
    (sample_size,) = counts.selectExpr("coalesce(sum(n), 0)").first()
    rows_per_bucket = sample_size // num_buckets + 1
    return dict(
        counts.selectExpr("key_hash", f"n DIV {rows_per_bucket} AS share")
        .filter("share >= 2")
        .collect()
    )


class KeyFilter:
    """A broadcast, single-hash Bloom filter that prunes wide rows before an exact join shuffles them.

    Its size is bounded regardless of the number of keys. False positives are possible, but false negatives are not.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys.columns
        word, bit = self._address(self.keys)
        self._words = broadcast(
            aggregate(keys, [f"{word} AS _word"], _bits=f"bit_or(shiftleft(1L, {bit}))")
        )

    def passing(self, df: DataFrame) -> DataFrame:
        return self._join(df, self.keys, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        return self._join(df, self.keys, "left_anti")

    def passing_at_either_end(self, transfers: DataFrame) -> DataFrame:
        """Return transfers whose payer or payee passes the filter, which must be keyed by account."""
        with_payer = self._join(transfers, ["from_acct"], "left").selectExpr(
            *transfers.columns, "_word AS _payer"
        )
        with_both = self._join(with_payer, ["to_acct"], "left")
        return with_both.filter("_payer IS NOT NULL OR _word IS NOT NULL").select(
            *transfers.columns
        )

    def _join(self, df: DataFrame, on: Sequence[str], how: str) -> DataFrame:
        word, bit = self._address(on)
        return df.join(
            self._words, F.expr(f"{word} = _word AND getbit(_bits, {bit}) = 1"), how
        )

    @staticmethod
    def _address(on: Sequence[str]) -> tuple[str, str]:
        bit_index = f"pmod(xxhash64({', '.join(on)}), {KEY_FILTER_BITS})"
        return f"{bit_index} DIV 64", f"int({bit_index} % 64)"


def distinct_flagged_accounts(account_list: DataFrame, flag: str) -> DataFrame:
    """Return the distinct non-null ids in an account list, with the ``flag`` column set to true."""
    return (
        account_list.filter("acct IS NOT NULL")
        .select("acct")
        .distinct()
        .selectExpr("acct", f"true AS {flag}")
    )


def with_list_flags(accounts: DataFrame, **account_lists: DataFrame) -> DataFrame:
    """Add a non-null membership flag per list. Use ``Lookup`` instead if accounts can have many rows."""
    input_columns = accounts.columns
    for flag, account_list in account_lists.items():
        accounts = accounts.join(
            distinct_flagged_accounts(account_list, flag), "acct", "left"
        )
    return accounts.selectExpr(
        *input_columns, *(f"{flag} IS NOT NULL AS {flag}" for flag in account_lists)
    )


def with_list_flag_prefiltered(
    accounts: DataFrame, flag: str, account_list: DataFrame
) -> DataFrame:
    """Apply ``with_list_flags`` to a wide, materialized table. Scans it twice, but shuffles only possible matches."""
    key_filter = KeyFilter(account_list.select("acct"))
    unlisted = key_filter.failing(accounts).selectExpr("*", f"false AS {flag}")
    return with_list_flags(key_filter.passing(accounts), **{flag: account_list}).union(
        unlisted
    )
