"""Incremental maintenance of the stored match tables."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from firmlink.defaults import FIRST_MONTH, FIRST_SNAPSHOT, LOAD_CUTOFF, RUN_TIME
from firmlink.functions.times import (
    is_loaded_since,
    timestamp_literal,
    truncate_to_month,
)
from firmlink.operators.dedup import keep_greatest
from firmlink.operators.incremental import IncrementalInput, incremental_join
from firmlink.operators.skew import skew_join
from firmlink.plans.maintenance.stages import deliveries, get_register_stage, web_stage
from firmlink.plans.models.dimensions import (
    BUSINESS_COLUMNS,
    PAGE_COLUMNS,
    PAIR_COLUMNS,
    exact_pairs,
    likely_pairs,
)
from firmlink.plans.models.staging import (
    NAME,
    REGISTER_KEY,
    WEB_KEY,
    Stages,
    clean_register,
    clean_web,
    filter_valid_register,
    filter_valid_web,
)
from firmlink.session import run_concurrently
from firmlink.sinks.scratch import materialize, scratch_scope
from firmlink.sinks.tables import Table, Warehouse
from firmlink.sources.tables import read_table

_LINK_KEY = ["abn", "url_normalized"]


def apply_month(
    warehouse: Warehouse, label: str, month: date, register: DataFrame, web: DataFrame
) -> None:
    """Append the keys that are new as of ``month``, and the exact matches they produce.

    ``register`` and ``web`` must hold distinct keys. All three writes are idempotent per ``label``,
    so an interrupted month can be retried.
    """

    def append_new_keys(
        table: Table, keys: DataFrame, since_column: str
    ) -> IncrementalInput:
        if table.exists():
            existing = table.read().filter(col(since_column) <= _date_literal(month))
            keys = keys.join(
                skew_join(existing, keys, keys.columns, "left_semi"),
                keys.columns,
                "left_anti",
            )
        new_keys = table.append(
            keys.withColumn(since_column, _date_literal(month)), label
        )
        return IncrementalInput(table.read_before(label), new_keys)

    join_inputs = run_concurrently(
        warehouse.spark,
        partial(
            append_new_keys, warehouse["register_keys"], register, "registered_since"
        ),
        partial(append_new_keys, warehouse["web_keys"], web, "online_since"),
    )
    added_month = greatest("registered_since", "online_since").alias("added_month")
    pairs = incremental_join(exact_pairs, *join_inputs).select(
        "abn", NAME, "url_normalized", added_month
    )
    warehouse["presence"].append(pairs, label)


def presence_incremental(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Append exact matches from unprocessed raw rows to ``presence``, one month at a time.

    Rows whose load time is null or before ``first_month`` are assigned to ``first_month``.
    Late-arriving rows are applied to their own month. If that backdates an existing pair, the pair
    is appended again and the result reports its earliest month.
    """
    warehouse = Warehouse(spark, destination)
    load_month = greatest(truncate_to_month("ingested_at"), _date_literal(first_month))

    def partition_by_first_month(
        valid_rows: DataFrame, key: tuple[str, ...]
    ) -> DataFrame:
        return materialize(
            valid_rows.groupBy(*key).agg(F.min(load_month).alias("month")),
            partition_by=["month"],
        )

    for batch in deliveries(warehouse, "presence", data_dir, run_time):
        register, web = run_concurrently(
            spark,
            partial(partition_by_first_month, batch.register, REGISTER_KEY),
            partial(partition_by_first_month, batch.web, WEB_KEY),
        )
        month_rows = (
            register.select("month").union(web.select("month")).distinct().collect()
        )
        committed_labels = warehouse["presence"].labels()
        for month in sorted(
            {row.month for row in month_rows}
            | (set() if committed_labels else {first_month})
        ):
            if (label := f"{batch.label}.{month}") not in committed_labels:
                pending = (
                    keys.filter(col("month") == _date_literal(month)).drop("month")
                    for keys in (register, web)
                )
                with scratch_scope(spark):
                    apply_month(warehouse, label, month, *pending)
    grouped_pairs = warehouse["presence"].read().groupBy("abn", NAME, "url_normalized")
    return grouped_pairs.agg(F.min("added_month").alias("added_month"))


def find_new_likely_pairs(stages: Stages, cutoff: datetime) -> DataFrame:
    """Return likely pairs with a row first loaded at or after ``cutoff``; ``new_side`` indicates which."""

    def split_at_cutoff(df: DataFrame, flag_column: str) -> IncrementalInput:
        flagged = df.withColumn(flag_column, is_loaded_since(cutoff)).drop(
            "ingested_at"
        )
        return IncrementalInput(
            flagged.filter(~col(flag_column)), flagged.filter(flag_column)
        )

    # Staging keeps the earliest row per key, so its load time determines whether the key is new.
    register, web = stages.select(
        [*BUSINESS_COLUMNS, "ingested_at"], [*PAGE_COLUMNS, "ingested_at"]
    ).stored()
    pairs = incremental_join(
        likely_pairs,
        split_at_cutoff(register, "new_business"),
        split_at_cutoff(web, "new_page"),
    )
    new_side = (
        when(~col("new_page"), "register")
        .when(~col("new_business"), "web")
        .otherwise("both")
    )
    return pairs.select(*PAIR_COLUMNS, "name_distance", new_side.alias("new_side"))


def likely_matches_incremental(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    cutoff: datetime = LOAD_CUTOFF,
) -> DataFrame:
    """Return the likely pairs added by loads since ``cutoff``, appending missing ones to ``likely_matches``.

    The staging tables persist between runs, so a run reads only new raw files and skips matching
    when there are none.
    """
    warehouse = Warehouse(spark, destination)
    register = get_register_stage(warehouse["likely_register"])
    web = web_stage(warehouse["likely_web"])
    for label, businesses, pages in deliveries(warehouse, "likely", data_dir, run_time):
        run_concurrently(
            spark,
            partial(register.upsert, businesses, label),
            partial(web.upsert, pages, label),
        )

    latest_matches = warehouse["latest_likely_matches"]
    all_matches = warehouse["likely_matches"]
    label = f"pairs-{web.table.labels()[-1]}.{cutoff:%Y%m%d%H%M%S%f}"
    if label not in latest_matches.labels()[-1:]:
        stages = Stages(clean_register(register.read()), clean_web(web.read()))
        warehouse.publish(
            "latest_likely_matches",
            lambda: find_new_likely_pairs(stages, cutoff),
            label,
        )
    all_matches.append(
        all_matches.missing(latest_matches.read(), PAIR_COLUMNS, "pairs"), label
    )
    return latest_matches.read()


def build_presence_snapshot(
    register: DataFrame, web: DataFrame, cutoff: datetime
) -> DataFrame:
    """Link ABNs and URLs whose latest names loaded before ``cutoff`` match exactly."""

    def get_latest_names(valid_rows: DataFrame, key: str) -> DataFrame:
        before_cutoff = valid_rows.filter(
            col("ingested_at") < timestamp_literal(cutoff)
        )
        return keep_greatest(before_cutoff, [key], ["ingested_at", NAME]).select(
            key, NAME
        )

    links = exact_pairs(
        get_latest_names(register, "abn"), get_latest_names(web, "url_normalized")
    )
    return links.select(*_LINK_KEY, NAME)


def sync_presence(table: Table, snapshot: DataFrame) -> DataFrame:
    """Sync ``table`` to ``snapshot`` and return every link with the ``action`` applied to it."""
    old_name, new_name = col("old"), col("new")
    action = (
        when(old_name.isNull(), "inserted")
        .when(new_name.isNull(), "deleted")
        .when(old_name != new_name, "updated")
        .otherwise("unchanged")
    )
    existing = table.read().withColumnRenamed(NAME, "old")
    joined = existing.join(snapshot.withColumnRenamed(NAME, "new"), _LINK_KEY, "full")
    changes = materialize(
        joined.select(
            *_LINK_KEY, coalesce(new_name, old_name).alias(NAME), action.alias("action")
        )
    )
    table.replace(changes.filter(col("action") != "deleted").drop("action"))
    return changes


def current_presence_sync(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    first_snapshot: datetime = FIRST_SNAPSHOT,
) -> DataFrame:
    """Sync ``current_presence`` as of ``run_time``, deleting links invalidated by a name change.

    If the table does not exist, it is initialized with the links as of ``first_snapshot``.
    """
    table = Warehouse(spark, destination)["current_presence"]
    valid_inputs = _read_valid_rows(spark, data_dir, run_time)
    if not table.exists():
        table.replace(build_presence_snapshot(*valid_inputs, first_snapshot))
    return sync_presence(table, build_presence_snapshot(*valid_inputs, run_time))


def _read_valid_rows(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    register = filter_valid_register(
        read_table(spark, data_dir, "register_entities"), run_time
    )
    return register, filter_valid_web(read_table(spark, data_dir, "web_companies"))


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")
