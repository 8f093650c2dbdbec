"""Point-in-time joins that match rows to the versions valid at their timestamps, such as facts to a dimension."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    reverse,
    sequence,
    size,
    struct,
    when,
)

from rowtrail.functions.times import epoch_micros
from rowtrail.functions.validity import has_nonempty_interval, interval_end
from rowtrail.operators.ordering import Ordering, lead, last_non_null
from rowtrail.operators.screening import has_null
from rowtrail.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    fits_broadcast,
    join_lookup,
    key_hash,
)
from rowtrail.sources.scratch import materialize, materialize_with_count
from rowtrail.specs import select_fields

_MAX_LISTED_KEYS = 4096
# Any interval between the years 1 and 10000 can be decomposed into blocks of 2 ** 0 to 2 ** 58 microseconds.
_MAX_BLOCK_LEVEL = 58


class VersionLookup:
    """A history prepared for point-in-time joins. Its versions may have overlaps and gaps.

    Each key uses one of two exact join strategies, so no row is compared with every version of a long history:

    - A key with at most ``max_direct_versions`` versions is joined directly, which bounds the comparisons per row.
    - Longer histories use an as-of join: rows and versions are sorted together, in slices, and each row is matched
      to the most recently started version. An earlier version can also be valid only where versions overlap.
      Overlaps are split into aligned time blocks, as in a segment tree, and matched with an equi-join.

    Matches are returned in the struct column ``version``, with ``scd_id``, ``valid_from`` and ``columns``.
    """

    def __init__(
        self,
        history: DataFrame,
        key: Sequence[str],
        columns: Sequence[str],
        max_direct_versions: int = 256,
    ) -> None:
        self._key = list(key)
        version_cols = dict.fromkeys(["valid_from", "scd_id", *columns])
        self._versions = history.filter(
            ~has_null(key) & has_nonempty_interval()
        ).select(
            *key, struct(*version_cols, interval_end().alias("_end")).alias("version")
        )
        self._is_long = _build_long_history_filter(
            self._versions, key, max_direct_versions
        )

    def latest_at(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return each distinct row with the latest-starting version valid at ``time_col``, or null if there is none."""
        result_df = self._in_short_histories(df, time_col, only_latest=True).distinct()
        if self._is_long is None:
            return result_df

        candidates_df, blocks_df = self._possible_winners
        joined_df = _join_as_of(
            df.filter(self._is_long), time_col, candidates_df, self._key, distinct=True
        )
        if blocks_df is not None:
            materialized_df = materialize(joined_df, "lookup")
            unmatched_df = materialized_df.filter(isnull("version"))
            overlap_matches_df = _join_overlap_blocks(
                unmatched_df.drop("version"), time_col, blocks_df, self._key
            )
            resolved_df = (
                unmatched_df.unionByName(overlap_matches_df)
                .groupBy(*df.columns)
                .agg(_latest())
            )
            joined_df = materialized_df.filter(isnotnull("version")).unionByName(
                resolved_df
            )
        return result_df.unionByName(_drop_end_sentinel(joined_df))

    def all_at(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return each row once for every version valid at ``time_col``."""
        result_df = self._in_short_histories(df, time_col, only_latest=False)
        if self._is_long is None:
            return result_df

        long_history_rows_df = df.filter(self._is_long)
        versions_df = self._versions.filter(self._is_long)
        joined_df = _join_as_of(
            long_history_rows_df, time_col, versions_df, self._key
        ).filter(isnotnull("version"))
        blocks_df = _build_overlap_blocks(versions_df, self._key)
        if blocks_df is not None:
            joined_df = joined_df.unionByName(
                _join_overlap_blocks(
                    long_history_rows_df,
                    time_col,
                    materialize(blocks_df, "blocks"),
                    self._key,
                    NO_HOT_KEYS,
                )
            )
        return result_df.unionByName(_drop_end_sentinel(joined_df))

    def _in_short_histories(
        self, df: DataFrame, time_col: str, only_latest: bool
    ) -> DataFrame:
        versions_df = self._versions
        if self._is_long is not None:
            df = df.filter(~self._is_long)
            versions_df = versions_df.filter(~self._is_long)
        if not fits_broadcast(versions_df) and fits_broadcast(df):
            # For a small input, such as a micro-batch, prefilter with a semi-join to avoid shuffling the full history.
            versions_df = versions_df.join(df, self._key, "left_semi")
        start = col("_start")
        end = col("_end")
        timestamp = col(time_col)
        intervals_df = _drop_end_sentinel(
            versions_df.withColumns(
                {"_start": col("version.valid_from"), "_end": col("version._end")}
            )
        )
        intervals_df, how = (
            (_resolve_overlaps(intervals_df, self._key), "left")
            if only_latest
            else (intervals_df, "inner")
        )
        joined_df = join_lookup(
            df,
            intervals_df,
            self._key,
            how,
            condition=(start <= timestamp) & (timestamp < end),
        )
        return joined_df.drop("_start", "_end")

    @cached_property
    def _possible_winners(self) -> tuple[DataFrame, DataFrame | None]:
        """The latest version per validity interval and per overlap block, for keys with long histories."""
        by_interval = self._versions.filter(self._is_long).groupBy(
            *self._key, "version.valid_from", "version._end"
        )
        candidates_df = materialize(
            by_interval.agg(_latest()).select(*self._key, "version"), "versions"
        )
        blocks_df = _build_overlap_blocks(candidates_df, self._key)
        if blocks_df is None:
            return candidates_df, None
        return candidates_df, materialize(
            blocks_df.groupBy(*self._key, "_level", "_block").agg(_latest()), "blocks"
        )


def _build_long_history_filter(
    versions: DataFrame, key: Sequence[str], max_direct_versions: int
) -> Column | None:
    """Build a predicate for keys with long histories, or return ``None`` if there are none.

    If there are too many such keys to list, the predicate matches every row.
    """
    key_fields = select_fields(versions.schema, key)
    counts_df = versions.groupBy(key_hash(key_fields)).count()
    hashes = [
        hash_value
        for hash_value, _ in counts_df.filter(col("count") > max_direct_versions).take(
            _MAX_LISTED_KEYS + 1
        )
    ]
    if len(hashes) > _MAX_LISTED_KEYS:
        return lit(True)
    return HotKeys(key_fields, hashes).contain_row() if hashes else None


def _resolve_overlaps(intervals: DataFrame, key: list[str]) -> DataFrame:
    """Subtract later-starting intervals from each version's interval, so that a row matches at most one version."""
    latest_first = Window.partitionBy(*key).orderBy(
        desc("_start"), desc("version.scd_id")
    )
    later_intervals = collect_list(struct("_start", "_end")).over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = reverse(F.filter("_later", lambda other: other["_start"] < col("_end")))

    def make_interval_array(start: Column, end: Column) -> Column:
        return array(struct(start.alias("_start"), end.alias("_end")))

    def subtract_overlap(segments: Column, overlap: Column) -> Column:
        """Subtract ``overlap`` from the last segment. Overlaps are sorted by start, so no other segment is affected."""
        last = element_at(segments, -1)
        before = make_interval_array(last["_start"], overlap["_start"])
        after = make_interval_array(
            greatest(last["_start"], overlap["_end"]), last["_end"]
        )
        return concat(F.slice(segments, 1, size(segments) - 1), before, after)

    full_interval = make_interval_array(col("_start"), col("_end")).cast(
        "ARRAY<STRUCT<_start: TIMESTAMP_NTZ, _end: TIMESTAMP_NTZ>>"
    )
    remaining_segments = inline(aggregate(overlaps, full_interval, subtract_overlap))
    segments_df = intervals.withColumn("_later", later_intervals).select(
        *key, "version", remaining_segments
    )
    return segments_df.filter(col("_start") < col("_end"))


def _join_as_of(
    df: DataFrame,
    time_col: str,
    versions: DataFrame,
    key: list[str],
    distinct: bool = False,
) -> DataFrame:
    """Left join each row to the latest version starting at or before ``time_col``, if that version is still valid."""
    starts_df = versions.select(
        *key,
        "version",
        *_sort_columns(col("version.valid_from"), 0, col("version.scd_id")),
    )

    def union_with_starts(input_df: DataFrame) -> DataFrame:
        # Break ties by hash so that rows with the same timestamp can spread across slices.
        sort_cols = _sort_columns(col(time_col), 1, F.hash("*").cast("string"))
        return starts_df.unionByName(
            input_df.select(*key, struct("*").alias("row"), *sort_cols),
            allowMissingColumns=True,
        )

    latest_version = col("_started")
    return (
        Ordering(union_with_starts(df), key, ["_time", "_side", "_tie"])
        .annotate(
            union_with_starts(df.distinct() if distinct else df),
            _started=last_non_null("version"),
        )
        .filter(isnotnull("row"))
        .select(
            "row.*",
            when(_is_valid_at(latest_version, col("_time")), latest_version).alias(
                "version"
            ),
        )
    )


def _build_overlap_blocks(versions: DataFrame, key: list[str]) -> DataFrame | None:
    """Split overlaps into aligned time blocks, or return ``None`` if there are no overlaps.

    An overlap is the part of a version that extends past the next version's start. A block at level ``n`` spans
    ``2 ** n`` microseconds. An overlap needs at most one block per level at each end.
    """
    flattened_df = versions.select("*", "version.valid_from", "version.scd_id")
    end = col("version._end")
    next_start = col("_next_start")
    overlaps_df, overlap_count = materialize_with_count(
        Ordering.of_versions(flattened_df, key)
        .annotate(flattened_df, _next_start=lead("valid_from"))
        .filter(end > next_start)
        .select(
            *key,
            "version",
            epoch_micros(next_start).alias("_first"),
            epoch_micros(end).alias("_after"),
        ),
        "overlaps",
    )
    if not overlap_count:
        return None
    start_block = expr("shiftright(_first - 1, _level) + 1")
    end_block = expr("shiftright(_after, _level)")
    boundary_blocks = array(
        when(start_block % 2 != 0, start_block), when(end_block % 2 != 0, end_block - 1)
    )
    return (
        overlaps_df.withColumn("_level", _explode_levels())
        .filter(start_block < end_block)
        .select(*key, "version", "_level", explode(boundary_blocks).alias("_block"))
        .filter(isnotnull("_block"))
    )


def _join_overlap_blocks(
    df: DataFrame,
    time_col: str,
    blocks: DataFrame,
    key: list[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each row to the version of every block that contains its timestamp.

    Pass ``NO_HOT_KEYS`` if a block may contain many versions. This disables the hot-key broadcast and leaves
    a plain inner join, whose skew is handled by adaptive query execution.
    """
    probes_df = df.withColumn("_micros", epoch_micros(col(time_col))).withColumn(
        "_level", _explode_levels()
    )
    probes_df = probes_df.withColumn("_block", expr("shiftright(_micros, _level)"))
    # Spark's size estimate ignores the explode, so use a join hint to stop it from broadcasting the probe side.
    hinted_blocks_df = blocks.hint("broadcast" if fits_broadcast(blocks) else "merge")
    return join_lookup(
        probes_df, hinted_blocks_df, [*key, "_level", "_block"], "inner", hot_keys
    ).select(*df.columns, "version")


def _drop_end_sentinel(df: DataFrame) -> DataFrame:
    """Drop ``version._end``, whose sentinel for a null ``valid_to`` is not a real timestamp."""
    return df.withColumn("version", col("version").dropFields("_end"))


def _is_valid_at(version: Column, timestamp: Column) -> Column:
    return (version["valid_from"] <= timestamp) & (timestamp < version["_end"])


def _latest() -> Column:
    version = col("version")
    return max_by(version, struct(version["valid_from"], version["scd_id"])).alias(
        "version"
    )


def _sort_columns(timestamp: Column, side: int, tie_breaker: Column) -> list[Column]:
    return [
        timestamp.alias("_time"),
        lit(side).alias("_side"),
        tie_breaker.alias("_tie"),
    ]


def _explode_levels() -> Column:
    return explode(sequence(lit(0), lit(_MAX_BLOCK_LEVEL)))
