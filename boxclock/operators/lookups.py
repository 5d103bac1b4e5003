"""Many-to-one lookup joins with skew handling and key prefiltering."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from boxclock.operators.rows import union_by_name
from boxclock.session import shuffle_partitions
from boxclock.sources.folders import materialize

# Session config: lookup tables whose inputs total at most this many stored bytes are always broadcast.
SMALL_INPUT_BYTES_CONF = "spark.boxclock.smallInputBytes"

# Session config: DataFrames whose inputs exceed this many stored bytes are scanned twice if that avoids a shuffle.
LARGE_INPUT_BYTES_CONF = "spark.boxclock.largeInputBytes"

_DEFAULT_SMALL_INPUT_BYTES = 1 << 20
_DEFAULT_LARGE_INPUT_BYTES = 4 << 20

_SALT_COLUMN = "lookup_salt"
_SAMPLE_FRACTION = 0.02
_HOT_KEY_FRACTION = 0.01
_MAX_SALTS = 4096

_MIN_HOT_ROWS = 50
_MAX_HOT_KEYS = 10_000

_PREFIX_LENGTHS = (2, 4, 6, 7, 8, 9, 10, 12)
_MAX_PREFIXES = 64
_PREFIX_ERROR = 0.15
_BLOOM_FILTER_WORDS = 1 << 20
# Above this many keys, the false positive rate is too high for a Bloom filter to be worth building.
_MAX_FILTER_KEYS = 16 * _BLOOM_FILTER_WORDS


@dataclass(frozen=True)
class Salting:
    """Configuration for salting hot join keys.

    ``sample_from`` is a cheap-to-scan DataFrame with the same key distribution as the join input.
    ``spread_by`` is a SQL expression whose value varies within a key.

    The first lookup that needs a sample takes it for all ``keys`` at once. Copies share the cached results.
    """

    sample_from: DataFrame
    spread_by: str
    keys: Sequence[str] = ()
    _found: dict[str, list] = field(default_factory=dict, repr=False)

    def hot_values(self, key: str) -> list:
        """Return the frequent values of a column or SQL expression."""
        if key not in self._found:
            aliases = {
                expr: f"key_{index}"
                for index, expr in enumerate({key, *self.keys} - self._found.keys())
            }
            keys_df = self.sample_from.selectExpr(
                *(f"{expr} AS {alias}" for expr, alias in aliases.items())
            )
            sample_df = keys_df.sample(_SAMPLE_FRACTION, seed=0)
            self._found.update(
                zip(
                    aliases,
                    sample_df.freqItems(sample_df.columns, _HOT_KEY_FRACTION).first(),
                )
            )
        return self._found[key]

    def is_hot(self, first: str, *other_keys: str) -> Column:
        """Return a predicate for null or frequent keys, using all key columns present in the sample.

        Salting on a frequent first column alone would replicate the entries of every composite key sharing it.
        """
        string_exprs = [
            f"string({name})" for name in other_keys if name in self.sample_from.columns
        ]
        key_expr = (
            f"xxhash64(string({first}), {', '.join(string_exprs)})"
            if string_exprs
            else first
        )
        return F.expr(key_expr).isNull() | F.expr(key_expr).isin(
            self.hot_values(key_expr)
        )


def lookup(
    rows: DataFrame,
    entries: DataFrame,
    on: str | Sequence[str],
    *,
    where: str = "true",
    how: str = "left",
    nulls_match: bool = False,
    salting: Salting | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``entries`` on the join key ``on`` and the SQL condition ``where``.

    A lookup table known to be small is broadcast. Otherwise, if ``salting`` is given, hot keys found
    by sampling are salted. Any remaining skew is left to adaptive query execution (AQE), which splits
    a partition only if both sides come directly from a shuffle and no downstream operator reuses the
    join's partitioning. Joining on a copy of the key guarantees both, even if ``entries`` was just
    grouped by the key or the result is grouped by it next.
    """
    first_key, *other_keys = [on] if isinstance(on, str) else on
    should_broadcast = _is_small_input(entries)
    if salting and not should_broadcast:
        rows, entries = _salt_hot_keys(
            rows,
            entries,
            salting.is_hot(first_key, *other_keys),
            F.expr(salting.spread_by),
        )
        other_keys.append(_SALT_COLUMN)
    key_aliases = {name: f"entry_{name}" for name in (first_key, *other_keys)}
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"concat({first_key}, '') {equality_op} concat({key_aliases[first_key]}, '')",
        *(f"{name} {equality_op} {key_aliases[name]}" for name in other_keys),
        f"({where})",
    ]
    entries = entries.withColumnsRenamed(key_aliases)
    joined_df = rows.join(
        broadcast(entries) if should_broadcast else entries,
        F.expr(" AND ".join(conditions)),
        how,
    )
    return joined_df.drop(_SALT_COLUMN, *key_aliases.values())


def lookup_as_of(
    rows: DataFrame,
    versions: DataFrame,
    on: str,
    day: str,
    *,
    how: str = "left",
    salting: Salting | None = None,
) -> DataFrame:
    """Join each row to the version of its key with ``valid_from <= day < valid_to`` (a point-in-time join).

    A null ``valid_to`` is open-ended. Each row is compared only with the versions of its own key,
    of which there is at most one per day.
    """
    return lookup(
        rows, versions, on, where=_valid_as_of_sql(day), how=how, salting=salting
    )


def lookup_with_version(
    rows: DataFrame,
    entries: DataFrame,
    on: str,
    versions: DataFrame,
    version_on: str,
    day: str,
    salting: Salting,
) -> DataFrame:
    """Combine a left `lookup` and a left `lookup_as_of`, shuffling ``rows`` only once.

    ``entries`` must have unique keys. It is joined to the distinct pairs of the two join keys, and the
    result is unioned with ``rows`` for the version join. A window then copies each entry to its rows.
    ``rows`` is scanned twice, so it should be a materialized table.
    """
    if _is_small_input(entries) or _is_small_input(versions):
        return lookup_as_of(
            lookup(rows, entries, on, salting=salting),
            versions,
            version_on,
            day,
            salting=salting,
        )
    if input_bytes(rows) < input_bytes(entries):
        entries = _apply_bloom_filter(entries, rows.select(on))
    # Rows with the same key pair share a partition, and so need only one entry, unless both keys are hot.
    salt_source = struct(on, when(salting.is_hot(on), F.expr(salting.spread_by)))
    salted_df, salted_versions = _salt_hot_keys(
        rows, versions, salting.is_hot(version_on), salt_source
    )
    salted_df = salted_df.withColumnRenamed(_SALT_COLUMN, "place_salt")
    partition_cols = [version_on, "place_salt", on]
    packed_df = entries.selectExpr(on, f"struct(* EXCEPT ({on})) AS entry")
    matched_entries = lookup(
        salted_df.select(*partition_cols).distinct(),
        packed_df,
        on,
        how="inner",
        salting=replace(salting, spread_by=version_on),
    )
    join_condition = F.expr(
        f"{version_on} = version_key AND place_salt = {_SALT_COLUMN} AND {_valid_as_of_sql(day)}"
    )
    return (
        union_by_name(salted_df, matched_entries)
        .join(
            salted_versions.withColumnRenamed(version_on, "version_key").hint(
                "shuffle_hash"
            ),
            join_condition,
            "left",
        )
        .withColumn(
            "found",
            F.first("entry", ignorenulls=True).over(
                Window.partitionBy(*partition_cols)
            ),
        )
        .filter("entry IS NULL")
        .select(*rows.columns, "found.*", *versions.drop(version_on).columns)
    )


def lookup_counted(
    rows: DataFrame, entries: DataFrame, key: Sequence[str], count: str, spread_by: str
) -> DataFrame:
    """Run a left `lookup` against entries whose ``count`` column holds the row count of each key.

    The counts identify hot keys without sampling. A bounded number of hot entries is broadcast, and
    their rows, like rows with a null key, are partitioned by ``spread_by`` instead. ``entries`` should
    be small relative to ``rows``: it is the build side of a shuffle hash join, which avoids sorting ``rows``.
    """
    if _is_small_input(entries):
        return lookup(rows, entries, key)
    first_key, *other_keys = key
    packed_df = entries.selectExpr(
        *key, f"struct(* EXCEPT ({', '.join(key)})) AS entry"
    )
    row_count = col(f"entry.{count}")
    hot_df = (
        packed_df.filter(row_count >= _MIN_HOT_ROWS)
        .orderBy(row_count.desc(), *key)
        .limit(_MAX_HOT_KEYS)
    )
    probe_df = rows.join(
        broadcast(hot_df.withColumnRenamed("entry", "hot_entry")), list(key), "left"
    ).selectExpr(
        "*",
        f"IF(hot_entry IS NULL AND {first_key} IS NOT NULL, {first_key}, string({spread_by})) AS route",
    )
    build_df = packed_df.withColumnRenamed(first_key, "route").hint("shuffle_hash")
    joined_df = lookup(
        probe_df, build_df, ["route", *other_keys], where=f"route = {first_key}"
    )
    return joined_df.withColumn("entry", coalesce("hot_entry", "entry")).select(
        *rows.columns, "entry.*"
    )


def join_sparse_matches(
    rows: DataFrame,
    entries: DataFrame,
    key: Sequence[str],
    join: Callable[..., DataFrame] = lookup,
    **options: object,
) -> DataFrame:
    """Run a left or anti ``join(rows, entries, key, **options)`` in which only a few rows have a match.

    ``entries`` is materialized, and rows ruled out by a Bloom filter of its keys bypass the
    shuffle. ``rows`` is scanned twice, so it should be a materialized table.
    """
    if not is_large_input(rows):
        return join(rows, entries, key, **options)
    entries = materialize(entries)
    if _is_small_input(entries):
        return join(rows, entries, key, **options)
    flagged_df = flag_candidate_rows(rows, entries.select(*key), "may_match")
    candidates_df, unmatched_df = (
        flagged_df.filter(cond).drop("may_match")
        for cond in ("may_match", "NOT may_match")
    )
    return union_by_name(join(candidates_df, entries, key, **options), unmatched_df)


def flag_candidate_rows(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` marking rows that pass a Bloom filter of ``keys``.

    False positives are possible, but false negatives are not. ``rows`` is not shuffled.
    """
    bloom_df, word_match, bits_match = _build_bloom_filter(keys)
    return (
        rows.join(bloom_df, word_match, "left")
        .withColumn(name, coalesce(bits_match, lit(False)))
        .drop(*bloom_df.columns)
    )


def is_large_input(rows: DataFrame) -> bool:
    """Return whether the inputs of ``rows`` are large enough to justify extra jobs that avoid a shuffle."""
    return input_bytes(rows) > int(
        rows.sparkSession.conf.get(
            LARGE_INPUT_BYTES_CONF, str(_DEFAULT_LARGE_INPUT_BYTES)
        )
    )


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose key occurs in ``other`` (null-safe), without shuffling ``rows``.

    Used to find a batch's rows in a large history table. Key prefixes are pushed down to the scan,
    which skips Parquet row groups outside those ranges. A Bloom filter then removes nearly all
    remaining non-matches. If the keys are small enough to broadcast, the result is exact.
    """
    if _is_small_input(rows):
        return rows
    keys = other.select(*key)
    rows = rows.filter(_build_prefix_predicate(keys, key[0]))
    if _is_small_input(keys):
        return lookup(rows, keys.distinct(), key, how="left_semi", nulls_match=True)
    return _apply_bloom_filter(rows, keys)


def shared_keys(history: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the non-null keys common to two materialized tables with unique keys.

    Each side is first pruned to the key ranges of the other. Only the smaller result is shuffled, to
    build a Bloom filter. The few candidates from the larger side are then verified with a semi join.
    """
    history = history.select(*key).filter(_build_prefix_predicate(batch, key[0]))
    batch = batch.select(*key).filter(_build_prefix_predicate(history, key[0]))
    (count, smaller_df), (_, larger_df) = sorted(
        ((df.count(), df) for df in (history, batch)), key=itemgetter(0)
    )
    if not count:
        return smaller_df.limit(0)
    if count > _MAX_FILTER_KEYS:
        return lookup(larger_df, smaller_df, key, how="left_semi")
    candidates_df = materialize(_apply_bloom_filter(larger_df, smaller_df))
    return lookup(
        _apply_bloom_filter(smaller_df, candidates_df),
        candidates_df,
        key,
        how="left_semi",
    )


def with_keys_in(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    salting: Salting | None = None,
) -> DataFrame:
    """Semi-join ``rows`` to ``other`` on ``key`` (null-safe), prefiltering the larger side before the shuffle."""
    keys = other.select(*key)
    if _keys_outnumber_rows(keys, rows):
        keys = _apply_bloom_filter(keys, rows.select(*key))
        return lookup(
            rows,
            keys.distinct(),
            key,
            how="left_semi",
            nulls_match=True,
            salting=salting,
        )
    candidates_df = prefilter_by_keys(rows, other, key)
    if _is_small_input(keys) and not _is_small_input(rows):
        return candidates_df
    return lookup(
        candidates_df,
        keys.distinct(),
        key,
        how="left_semi",
        nulls_match=True,
        salting=salting,
    )


def without_keys_in(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` to ``other`` on ``key`` (null-safe)."""
    keys = other.select(*key)
    if _keys_outnumber_rows(keys, rows):
        keys = _apply_bloom_filter(keys, rows.select(*key))
    return lookup(rows, keys.distinct(), key, how="left_anti", nulls_match=True)


def _keys_outnumber_rows(keys: DataFrame, rows: DataFrame) -> bool:
    """Return whether ``keys`` is so much larger than ``rows``, by input size, that most keys will not match."""
    return is_large_input(keys) and input_bytes(keys) > 4 * input_bytes(rows)


def _valid_as_of_sql(day: str) -> str:
    return f"valid_from <= {day} AND (valid_to IS NULL OR {day} < valid_to)"


def _build_prefix_predicate(keys: DataFrame, name: str) -> Column:
    """Build a predicate matching all keys, using the longest prefix length with few distinct values.

    Approximate counts select the length to avoid shuffling the keys. The prefixes themselves are exact.
    """
    prefix_exprs = [f"left({name}, {length})" for length in _PREFIX_LENGTHS]
    estimates = keys.selectExpr(
        *(f"approx_count_distinct({expr}, {_PREFIX_ERROR})" for expr in prefix_exprs)
    ).first()
    for expr in reversed(
        [
            expr
            for expr, estimate in zip(prefix_exprs, estimates)
            if estimate <= _MAX_PREFIXES
        ]
    ):
        prefixes = (
            keys.selectExpr(f"{expr} AS prefix")
            .distinct()
            .limit(_MAX_PREFIXES + 1)
            .collect()
        )
        if len(prefixes) <= _MAX_PREFIXES:
            matches = (
                isnull(name) if prefix is None else col(name).startswith(prefix)
                for (prefix,) in prefixes
            )
            return reduce(or_, matches, lit(False))
    return lit(True)


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that pass a Bloom filter of ``keys``, including any false positives."""
    bloom_df, word_match, bits_match = _build_bloom_filter(keys)
    return rows.join(bloom_df, word_match & bits_match, "left_semi")


def _build_bloom_filter(keys: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Return a broadcast Bloom filter, a join condition selecting a row's word, and a predicate testing its bits.

    Each key sets four bits in one of a fixed number of 64-bit words.
    """
    hash_expr = f"xxhash64({', '.join(keys.columns)})"
    word_index = F.expr(f"pmod({hash_expr} >> 24, {_BLOOM_FILTER_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({hash_expr} >> {shift} & 63))"
            for shift in range(0, 24, 6)
        )
    )
    bloom_df = keys.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    return (
        broadcast(bloom_df),
        word_index == col("filter_word"),
        mask.bitwiseAND(col("filter_bits")) == mask,
    )


def _is_small_input(entries: DataFrame) -> bool:
    """Return whether the total input size of ``entries`` is small enough to broadcast.

    Spark estimates a join's size as the product of its inputs. Two small tables joined on a key would
    therefore look huge, and the large side would be shuffled before runtime statistics are available.
    """
    max_bytes = int(
        entries.sparkSession.conf.get(
            SMALL_INPUT_BYTES_CONF, str(_DEFAULT_SMALL_INPUT_BYTES)
        )
    )
    return input_bytes(entries) <= max_bytes


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the leaf relations in the DataFrame's analyzed plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def _salt_hot_keys(
    rows: DataFrame, entries: DataFrame, is_hot: Column, salt_source: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides: distribute rows with a hot or null key across salts and replicate their entries per salt."""
    hot_salt_count = min(4 * shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    salt_count = when(is_hot, hot_salt_count).otherwise(1)
    return (
        rows.withColumn(_SALT_COLUMN, pmod(F.hash(salt_source), salt_count)),
        entries.withColumn(_SALT_COLUMN, explode(sequence(lit(0), salt_count - 1))),
    )
