"""Manifest entries: validation and the load each one resolves to.

A manifest is a small table of entries (one per table a job loads), so entries
are read to the driver to drive the loads; table rows never are.

How an entry loads:

=============  ===========  ==============  ========  =========
force-full     load_type    lookback_days   key       load
=============  ===========  ==============  ========  =========
'Y'            anything     ignored         ignored   full
other          'full'       ignored         ignored   full
other          'append'     nonzero         none      lookback, append
other          'append'     nonzero         set       lookback, upsert
other          'append'     0 or NULL       none      since, append
other          'append'     0 or NULL       set       since, upsert
other          other        ignored         ignored   skipped
=============  ===========  ==============  ========  =========

``load_type`` compares exactly: 'Full' and 'append ' are other types.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloader.functions.keys import split_key, split_key_col
from lakeloader.functions.names import render_target_db, target_name_col
from lakeloader.functions.time import lookback_cutoff, to_datetime, ts_literal

FULL = "full"
APPEND = "append"
FORCE_FULL_FLAG = "Y"

SPEC_COLUMNS = [
    "spec_id",
    "manifest",
    "position",
    "source_db",
    "source_schema",
    "source_tname",
    "target_db",
    "target_schema",
    "target_tname",
    "load_type",
    "cdc_column",
    "lookback_days",
    "primary_key",
]


@dataclass(frozen=True)
class TableSpec:
    """One manifest entry."""

    spec_id: int
    manifest: str
    position: int
    source_db: str
    source_schema: str
    source_tname: str
    target_db: str
    target_schema: str
    target_tname: str
    load_type: str | None
    cdc_column: str | None = None
    lookback_days: int | None = None
    primary_key: str | None = None

    @property
    def source(self) -> str:
        return f"{self.source_db}.{self.source_schema}.{self.source_tname}"

    def target(self, environment: str) -> str:
        return f"{render_target_db(self.target_db, environment)}.{self.target_schema}.{self.target_tname}"

    @property
    def key_columns(self) -> list[str]:
        return split_key(self.primary_key)


@dataclass(frozen=True)
class LoadPlan:
    """What a run does for one entry."""

    spec: TableSpec
    target: str
    extract: str  # 'everything', 'lookback', 'since' or 'none'
    write: str  # 'truncate', 'append', 'upsert' or 'none'
    cutoff: datetime | None

    @property
    def mode(self) -> str:
        """The audit's name for the load: full, append, upsert or skipped."""
        return {"truncate": "full", "append": "append", "upsert": "upsert"}.get(self.write, "skipped")


def specs_from_frame(frame: DataFrame) -> list[TableSpec]:
    """Read manifest entries, ordered by manifest and position."""
    rows = frame.select(*SPEC_COLUMNS).orderBy("manifest", "position", "spec_id").collect()
    return [TableSpec(**row.asDict()) for row in rows]


def load_as(load_type: str | None) -> str:
    if load_type == FULL:
        return FULL
    if load_type == APPEND:
        return APPEND
    return "skip"


def spec_problem(spec: TableSpec) -> str | None:
    """The first problem of an entry, or None.

    'unknown_load_type' for a skipped entry; for an append, 'missing_cdc_column'
    when the change column is NULL or blank, then 'empty_key' when a key is given
    but has no parts. Full loads ignore change column and key.
    """
    kind = load_as(spec.load_type)
    if kind == "skip":
        return "unknown_load_type"
    if kind == APPEND:
        if spec.cdc_column is None or not spec.cdc_column.strip():
            return "missing_cdc_column"
        if spec.primary_key is not None and not split_key(spec.primary_key):
            return "empty_key"
    return None


def validate_specs_frame(specs: DataFrame) -> DataFrame:
    """Per entry: spec_id, load_as, key_columns (normalised) and problem, as one Spark plan."""
    kind = F.when(F.col("load_type") == FULL, FULL).when(F.col("load_type") == APPEND, APPEND).otherwise("skip")
    keys = split_key_col("primary_key")
    blank_cdc = F.col("cdc_column").isNull() | (F.trim(F.col("cdc_column")) == "")
    problem = (
        F.when(kind == "skip", "unknown_load_type")
        .when((kind == APPEND) & blank_cdc, "missing_cdc_column")
        .when((kind == APPEND) & F.col("primary_key").isNotNull() & (F.size(keys) == 0), "empty_key")
    )
    return specs.select(
        "spec_id", kind.alias("load_as"), keys.alias("key_columns"), problem.cast("string").alias("problem")
    )


class InvalidSpecs(ValueError):
    """Entries a job would run have problems; raised before the job's first write."""


def check_runnable(specs: list[TableSpec], force_full: str | None) -> None:
    """Fail when an entry the job runs has a problem other than an unknown load type."""
    bad = []
    for spec in specs:
        if force_full == FORCE_FULL_FLAG:
            continue
        problem = spec_problem(spec)
        if problem not in (None, "unknown_load_type"):
            bad.append((spec.spec_id, problem))
    if bad:
        raise InvalidSpecs(f"manifest entries with problems: {bad}")


def plan_load(
    spec: TableSpec,
    environment: str,
    force_full: str | None,
    as_of: datetime | date | str,
    begin_time: datetime | str,
) -> LoadPlan:
    target = spec.target(environment)
    if force_full == FORCE_FULL_FLAG or spec.load_type == FULL:
        return LoadPlan(spec, target, "everything", "truncate", None)
    if spec.load_type == APPEND:
        write = "upsert" if spec.primary_key is not None else "append"
        if spec.lookback_days:
            return LoadPlan(spec, target, "lookback", write, lookback_cutoff(as_of, spec.lookback_days))
        return LoadPlan(spec, target, "since", write, to_datetime(begin_time))
    return LoadPlan(spec, target, "none", "none", None)


def load_plan_frame(
    specs: DataFrame,
    environment: str,
    force_full: str | None,
    as_of: datetime | date | str,
    begin_time: datetime | str,
) -> DataFrame:
    """Per entry: spec_id, target, extract, write and cutoff, as one Spark plan."""
    forced = F.lit(force_full == FORCE_FULL_FLAG)
    is_full = forced | (F.col("load_type") == FULL)
    is_append = ~is_full & (F.col("load_type") == APPEND)
    has_lookback = F.coalesce(F.col("lookback_days"), F.lit(0)) != 0
    as_of_midnight = ts_literal(to_datetime(as_of).date())
    lookback_from: Column = F.timestamp_add("DAY", -F.col("lookback_days"), as_of_midnight)
    extract = (
        F.when(is_full, "everything")
        .when(is_append & has_lookback, "lookback")
        .when(is_append, "since")
        .otherwise("none")
    )
    write = (
        F.when(is_full, "truncate")
        .when(is_append & F.col("primary_key").isNotNull(), "upsert")
        .when(is_append, "append")
        .otherwise("none")
    )
    cutoff = F.when(is_append & has_lookback, lookback_from).when(is_append, ts_literal(begin_time))
    return specs.select(
        "spec_id",
        target_name_col(environment).alias("target"),
        extract.alias("extract"),
        write.alias("write"),
        cutoff.alias("cutoff"),
    )


def target_collisions_frame(specs: DataFrame) -> DataFrame:
    """Targets (trimmed, lower-cased 'db.schema.table') shared by two or more entries."""
    name = F.concat_ws(
        ".",
        F.lower(F.trim(F.col("target_db"))),
        F.lower(F.trim(F.col("target_schema"))),
        F.lower(F.trim(F.col("target_tname"))),
    )
    return (
        specs.groupBy(name.alias("target"))
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.sort_array(F.collect_list("spec_id")).alias("spec_ids"),
            F.sort_array(F.collect_set("manifest")).alias("manifests"),
        )
        .where(F.col("n_entries") >= 2)
    )
