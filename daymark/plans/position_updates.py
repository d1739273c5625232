"""Incrementally update live trades and daily positions from new raw rows and new trading days.

A back-dated trade, an amendment or a cancellation changes a position's history, so no fixed
lookback window is safe. Instead, positions whose stored days are affected by the new rows are
recomputed, and all others are carried forward to the new trading days.

Only the raw table folders appended since the last update are read. `trade_precedence` stores the
rank of each trade's winning version, including cancelled trades, and determines whether a new row
supersedes it. Trades are partitioned by first-seen date, and positions by month and bucket, so
that an update rewrites only the partitions it changes.
"""

from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.times import utc_clock
from daymark.models.positions import (
    POSITION_KEY,
    daily_positions,
    net_trades_daily,
    position_balances,
)
from daymark.models.trades import (
    ARRIVAL_ORDER,
    select_winning_versions,
    is_live,
    live_trade_columns,
    precedence_order,
    typed_trades,
)
from daymark.operators.days import Days
from daymark.operators.diff import differing_rows
from daymark.operators.frames import join_null_safe, union_all
from daymark.session import JobPool
from daymark.sources.partitions import REMOVED, day_partition, stage_merge, stored_rows
from daymark.sources.storage import COMPACT_WRITE_OPTIONS, materialize
from daymark.sources.tables import PARTITION_COLUMN, Table, Version, partition_of
from daymark.sources.warehouse import Warehouse

POSITION_BUCKETS = 16

_TRADE_KEY = ["trade_id"]


def update_positions(warehouse: Warehouse, trading_days: Days) -> None:
    """Apply the rows appended to the raw table since the last update, and the new trading days.

    Runs a full refresh the first time, and whenever historical inputs have changed in a way that
    new rows don't capture: a purge, or a trading day that was added late or removed.

    Publishing the positions is the commit point. Their metadata records the matching versions of
    the other tables, so after an interruption the next update only has to sync those tables.
    """
    raw_table, ranks_table, trades_table, positions_table = map(
        warehouse.table,
        ("raw_trades", "trade_precedence", "trades_current", "daily_positions"),
    )
    raw_version, processed = raw_table.version(), positions_table.note("raw")
    processed = set(raw_table.version(processed).folders) if processed else set()
    watermark, calendar_metadata = _get_calendar_watermark(
        trading_days, positions_table.note("days", {})
    )
    is_in_sync = _recover_interrupted_update(ranks_table, trades_table, positions_table)

    with JobPool(warehouse.spark) as pool:
        if (
            is_in_sync
            and watermark is not None
            and processed <= set(raw_version.folders)
        ):
            new_rows = raw_table.read_folders(
                [folder for folder in raw_version.folders if folder not in processed]
            )
            superseding_versions = materialize(
                _filter_superseding_versions(
                    _get_latest_versions(new_rows), ranks_table.read()
                ),
                **COMPACT_WRITE_OPTIONS,
            )
            changes = _build_trade_changes(superseding_versions)
            ranks = pool.submit(
                stage_merge,
                ranks_table,
                _build_rank_updates(superseding_versions),
                _TRADE_KEY,
            )
            trades = pool.submit(stage_merge, trades_table, changes, _TRADE_KEY)
            existing_trades = stored_rows(trades_table, changes, _TRADE_KEY)
            changed_trades = differing_rows(
                existing_trades, _live(changes), names=("old", "new")
            )
            live_trades = trades_table.read(trades.result())
            positions = _stage_positions(
                positions_table, live_trades, changed_trades, trading_days, watermark
            )
        else:
            latest_versions = _get_latest_versions(raw_table.read(raw_version))
            live_trades = _live(_build_trade_changes(latest_versions))
            ranks = pool.submit(ranks_table.stage, _build_rank_updates(latest_versions))
            trades = pool.submit(trades_table.stage, live_trades)
            all_positions = _compute_positions(
                net_trades_daily(live_trades), trading_days
            )
            positions = positions_table.stage(_with_partition_column(all_positions))
    ranks, trades = ranks.result(), trades.result()

    notes = {
        "raw": raw_version.number,
        "days": calendar_metadata,
        "ranks": ranks.number,
        "trades": asdict(trades),
    }
    ranks_table.publish(ranks)
    positions_table.publish(replace(positions, notes=notes))
    trades_table.publish(trades)


def _recover_interrupted_update(
    ranks_table: Table, trades_table: Table, positions_table: Table
) -> bool:
    """Roll back or complete an interrupted update. Return whether positions and trades are in sync."""
    trades_metadata = positions_table.note("trades")
    ranks_version = positions_table.note("ranks")
    if trades_metadata is None or ranks_version is None:
        return False
    if ranks_table.version().folders != ranks_table.version(ranks_version).folders:
        ranks_table.restore(ranks_version)
    if trades_metadata["number"] == trades_table.current_number() + 1:
        trades_table.publish(Version(**trades_metadata))
    return trades_table.exists() and trades_table.version() == Version(
        **trades_metadata
    )


def _get_calendar_watermark(
    trading_days: Days, metadata: dict
) -> tuple[int | None, dict]:
    """Return the last processed day in epoch days, or None if the calendar up to it has changed.

    Also returns the new metadata: the last day and a checksum of all days, used to detect changes.
    """
    watermark = metadata.get("through")
    epoch_day = F.unix_date("day")
    day_hash = F.hash(epoch_day).cast("bigint")
    max_day, full_checksum, history_checksum = trading_days.numbered.agg(
        F.max(epoch_day),
        F.sum(day_hash),
        F.sum(F.when(epoch_day <= watermark, day_hash)),
    ).first()
    is_unchanged = metadata.get("checksum") == history_checksum
    return watermark if is_unchanged else None, {
        "through": max_day,
        "checksum": full_checksum,
    }


def _get_latest_versions(raw_trades: DataFrame) -> DataFrame:
    """Deduplicate to the winning version of each trade, adding its `rank` and load date."""
    load_day = day_partition(utc_clock(F.col("_loaded_at")).cast("date"))
    versions = select_winning_versions(typed_trades(raw_trades))
    ranked = versions.withColumns(
        {"rank": F.struct(*precedence_order()), "first_seen": load_day}
    )
    projected = ranked.drop(*ARRIVAL_ORDER, "_load_run_id")
    return materialize(
        projected.hint("rebalance", "first_seen"), **COMPACT_WRITE_OPTIONS
    )


def _filter_superseding_versions(incoming: DataFrame, ranks: DataFrame) -> DataFrame:
    """Keep new trades and rows that outrank the stored version, dropping replays and stale rows."""
    matched_ranks = join_null_safe(
        ranks, incoming.select(_TRADE_KEY), _TRADE_KEY, "semi"
    )
    existing_ranks = matched_ranks.toDF("trade_id", "known_rank", "known_since")
    return (
        join_null_safe(incoming, existing_ranks, _TRADE_KEY, "left")
        .where(F.isnull("known_rank") | (F.col("rank") < F.col("known_rank")))
        .withColumn("first_seen", F.coalesce("known_since", "first_seen"))
        .select(incoming.columns)
    )


def _build_rank_updates(latest_versions: DataFrame) -> DataFrame:
    return latest_versions.select(
        "trade_id", "rank", "first_seen", F.col("first_seen").alias(PARTITION_COLUMN)
    )


def _build_trade_changes(latest_versions: DataFrame) -> DataFrame:
    partition = F.col("first_seen").alias(PARTITION_COLUMN)
    return latest_versions.select(
        *live_trade_columns(), partition, (~is_live()).alias(REMOVED)
    )


def _live(changes: DataFrame) -> DataFrame:
    return changes.where(~F.col(REMOVED)).drop(REMOVED)


def _compute_positions(
    net_trades: DataFrame, trading_days: Days, on: Days | None = None
) -> DataFrame:
    return daily_positions(position_balances(net_trades, trading_days, on))


def _position_bucket() -> Column:
    return F.pmod(F.hash(*POSITION_KEY), F.lit(POSITION_BUCKETS))


def _partition_id(day: Column | str) -> Column:
    """Encode month and bucket as a partition ID that increases with the month within each bucket."""
    return (F.year(day) * 100 + F.month(day)) * POSITION_BUCKETS + _position_bucket()


def _with_partition_column(positions: DataFrame) -> DataFrame:
    return positions.withColumn(PARTITION_COLUMN, _partition_id("position_date"))


def _stage_positions(
    table: Table,
    trades: DataFrame,
    changed_trades: DataFrame,
    trading_days: Days,
    watermark: int,
) -> Version:
    """Rewrite each bucket from the month of its earliest changed trade, and append the new days."""
    key_columns = list(POSITION_KEY)
    watermark_date = F.date_from_unix_date(F.lit(watermark))
    affected_positions = materialize(
        changed_trades.where(F.col("trade_date") <= watermark_date)
        .groupBy(key_columns)
        .agg(F.min(_partition_id("trade_date")).alias("since"))
    )
    start_by_bucket = dict(
        affected_positions.groupBy(_position_bucket()).agg(F.min("since")).collect()
    )
    partition_ids = {folder: partition_of(folder) for folder in table.version().folders}
    stale_folders = [
        folder
        for folder, n in partition_ids.items()
        if n >= start_by_bucket.get(n % POSITION_BUCKETS, n + 1)
    ]
    last_month = max(partition_ids.values(), default=0) // POSITION_BUCKETS
    latest_folders = [
        folder
        for folder, n in partition_ids.items()
        if n // POSITION_BUCKETS == last_month
    ]

    def join_affected(df: DataFrame, how: str) -> DataFrame:
        """Keep ("semi") or drop ("anti") affected positions from their first changed month onward."""
        key_conditions = [
            F.col(f"own.{name}") == F.col(f"touched.{name}") for name in key_columns
        ]
        in_rewrite_range = F.col(PARTITION_COLUMN) >= F.col("since")
        return (
            _with_partition_column(df)
            .alias("own")
            .join(
                affected_positions.alias("touched"),
                [*key_conditions, in_rewrite_range],
                how,
            )
        )

    recomputed = _compute_positions(
        net_trades_daily(trades.join(affected_positions, key_columns, "semi")),
        trading_days,
    )
    # Unaffected positions open with their last stored balance, which covers all trades to that day.
    opening_balances = (
        table.read_folders(latest_folders)
        .where(F.col("position_date") == watermark_date)
        .selectExpr(
            *key_columns,
            "position_date AS trade_date",
            "shares_held AS traded_quantity",
        )
    )
    later_trades = net_trades_daily(trades.where(F.col("trade_date") > watermark_date))
    carried_forward = _compute_positions(
        later_trades.unionByName(opening_balances, allowMissingColumns=True).join(
            affected_positions, key_columns, "anti"
        ),
        trading_days,
        on=trading_days.where(F.col("day") > watermark_date),
    )
    inserts = [
        join_affected(recomputed, "semi"),
        _with_partition_column(carried_forward),
    ]
    return table.stage_rewrite(
        stale_folders,
        lambda existing: union_all([join_affected(existing, "anti"), *inserts]),
    )
