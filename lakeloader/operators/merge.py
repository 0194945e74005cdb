"""Applying a batch to a target: schema alignment, delete by key and bag union.

The upsert is delete-then-insert, not MERGE: every target row whose key parts all
equal those of some batch row goes, then every batch row is added. A NULL key part
never matches, so such rows pile up on replays; batch rows sharing a key all stay;
nothing is deduplicated and no version is compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions.keys import all_present, split_key


class SchemaMismatch(ValueError):
    """A batch whose columns differ from its target's, refused before any write."""


def normalise_keys(primary_key: str | Sequence[str]) -> list[str]:
    """Key columns from a comma-separated string or a list; an empty key is an error."""
    if isinstance(primary_key, str):
        keys = split_key(primary_key)
    else:
        keys = split_key(",".join(primary_key))
    if not keys:
        raise ValueError(f"empty key: {primary_key!r}")
    return keys


def _checked_cast(source: Column, name: str, source_type: T.DataType, target_type: T.DataType) -> Column:
    """Cast that fails the query on a value that does not fit, whatever the ANSI setting.

    Numbers and times are cast back and must be unchanged: a lost fraction or time of
    day does not fit. Rounding to a narrower binary fraction is no change.
    """
    if source_type == target_type:
        return source
    cast = source.try_cast(target_type)
    exact = (T.NumericType, T.DatetimeType)
    if isinstance(source_type, exact) and isinstance(target_type, exact) and not isinstance(target_type, (T.FloatType, T.DoubleType)):
        cast = F.when(cast.try_cast(source_type) == source, cast)
    message = F.concat(
        F.lit(f"value of {name} does not fit {target_type.simpleString()}: "),
        source.cast("string"),
    )
    return F.when(source.isNotNull() & cast.isNull(), F.raise_error(message)).otherwise(cast)


def schema_problems(batch_schema: T.StructType, target_schema: T.StructType) -> tuple[list[str], list[str]]:
    """Target columns the batch lacks and batch columns the target lacks, matched ignoring case."""
    batch_names = {f.name.lower() for f in batch_schema.fields}
    target_names = {f.name.lower() for f in target_schema.fields}
    missing = [f.name for f in target_schema.fields if f.name.lower() not in batch_names]
    extra = [f.name for f in batch_schema.fields if f.name.lower() not in target_names]
    return missing, extra


def align_batch_schema(batch: DataFrame, target_schema: T.StructType) -> DataFrame:
    """The batch with the target's column names, order and types.

    Names match ignoring case. A batch lacking a target column or carrying an
    extra one raises :class:`SchemaMismatch` at once, before anything is written.
    A value that does not fit its target type fails the load rather than being
    cut or nulled.
    """
    missing, extra = schema_problems(batch.schema, target_schema)
    if missing or extra:
        raise SchemaMismatch(f"batch does not match target: missing {missing}, extra {extra}")
    by_name = {f.name.lower(): f for f in batch.schema.fields}
    columns = []
    for field in target_schema.fields:
        src = by_name[field.name.lower()]
        columns.append(_checked_cast(F.col(src.name), field.name, src.dataType, field.dataType).alias(field.name))
    return batch.select(*columns)


def delete_by_key(
    target: DataFrame, batch: DataFrame, keys: str | Sequence[str], broadcast_keys: bool = False
) -> DataFrame:
    """Target rows for which no batch row has every key part equal.

    A NULL part, on either side, never matches and a partial match is no match.
    The batch side is reduced to its distinct non-NULL keys first, which a
    map-side aggregate does cheaply even when one key is hot; the anti-join then
    reuses that partitioning, or becomes a broadcast when adaptive execution sees
    a small key set at run time. Pass ``broadcast_keys`` only when the batch's
    size is known to be small (for instance from its observed row count): the
    target is then filtered where it is read and never shuffled.
    """
    key_list = normalise_keys(keys)
    batch_keys = batch.select(*key_list).where(all_present(key_list)).dropDuplicates(key_list)
    if broadcast_keys:
        batch_keys = F.broadcast(batch_keys)
    kept = target.join(batch_keys, on=key_list, how="left_anti")
    return kept.select(*target.columns)


def insert_all(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union of target and batch in the target's column order and types."""
    return target.unionByName(align_batch_schema(batch, target.schema))


def upsert_frames(target: DataFrame, batch: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Delete-then-insert of a batch into a target, as one lazy plan."""
    aligned = align_batch_schema(batch, target.schema)
    return delete_by_key(target, aligned, keys).unionByName(aligned)
