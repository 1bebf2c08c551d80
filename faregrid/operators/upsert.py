"""Keyed upsert of a summary into a stored table, without a transactional table format.

The semantics are those of SQL ``MERGE ... WHEN MATCHED UPDATE WHEN NOT
MATCHED INSERT``: a stored row whose key equals a source key takes the
source's measures (a NULL measure included), source keys matching no stored
row are inserted once, and nothing is deleted. Keys compare with ``=`` by
default, so a NULL key never matches and every rerun inserts its NULL-key
rows again; ``null_safe=True`` compares with ``<=>`` instead.

The plan avoids a full outer join, whose hot keys cannot be split:

* stored rows that cannot match (a NULL key under ``=``, or outside a caller's
  ``candidates`` predicate, such as hours before the refreshed window) pass
  through without any shuffle;
* the remaining stored rows are left-joined to the source, which holds one row
  per key, so adaptive execution can split a hot stored key across tasks;
* source rows are anti-joined to the *distinct* stored keys, which partial
  aggregation shrinks before the shuffle, so both sides of that join are unique.

The source is read by two branches; a caller whose source is costly should
materialize it first (see :func:`faregrid.session.materialize`), otherwise it
is computed twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.operators.summaries import key_match, renamed_keys

_HIT = "_source_row"


class DuplicateSourceKeyError(ValueError):
    """Several source rows share one key, so a stored row would match more than one."""


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str] | tuple[str, ...],
    measures: list[str] | tuple[str, ...] | None = None,
    null_safe: bool = False,
    candidates: Column | None = None,
    validate: bool = True,
) -> DataFrame:
    """Return ``target`` after upserting ``source`` on ``keys``; columns in ``target``'s order.

    ``candidates`` is an optional predicate over ``target`` that is true for
    every stored row that could match a source row; rows where it is false or
    NULL are passed through untouched. ``validate`` runs one aggregation over
    the source and raises :class:`DuplicateSourceKeyError` when a key repeats;
    callers whose source is a ``groupBy`` on ``keys`` can skip it.
    """
    keys = list(keys)
    columns = target.columns
    measures = list(measures) if measures is not None else [c for c in columns if c not in keys]
    if validate:
        _check_unique(source, keys, null_safe)

    conditions = [] if null_safe else [F.col(k).isNotNull() for k in keys]
    if candidates is not None:
        conditions.append(candidates)
    if conditions:
        matchable = reduce(lambda acc, c: acc & c, conditions)
        stored = target.where(matchable)
        stored_fixed = target.where(~F.coalesce(matchable, F.lit(False)))
    else:
        stored, stored_fixed = target, None

    src = source.select(*keys, *measures).withColumn(_HIT, F.lit(True))
    src_renamed = src.select(
        *[F.col(k).alias(f"_src_key_{i}") for i, k in enumerate(keys)],
        *[F.col(m).alias(f"_src_val_{i}") for i, m in enumerate(measures)],
        F.col(_HIT),
    )
    src_keys = [f"_src_key_{i}" for i in range(len(keys))]
    joined = stored.join(src_renamed, key_match(stored, src_renamed, keys, src_keys, null_safe), "left")
    updated = joined.select(*[
        F.when(F.col(_HIT), F.col(f"_src_val_{measures.index(c)}")).otherwise(stored[c]).alias(c)
        if c in measures else stored[c]
        for c in columns
    ])

    stored_keys, stored_key_names = renamed_keys(stored.select(*keys).distinct(), keys, "_stored_key_")
    inserted = src.join(stored_keys, key_match(src, stored_keys, keys, stored_key_names, null_safe), "left_anti")
    inserted = inserted.select(*[
        F.col(c).cast(target.schema[c].dataType).alias(c) if c in keys or c in measures
        else F.lit(None).cast(target.schema[c].dataType).alias(c)
        for c in columns
    ])
    merged = updated.unionByName(inserted)
    return merged if stored_fixed is None else stored_fixed.unionByName(merged)


def _check_unique(source: DataFrame, keys: list[str], null_safe: bool) -> None:
    rows = source.select(*keys)
    if not null_safe:
        rows = rows.dropna(how="any")
    repeated = rows.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateSourceKeyError(f"source key repeats: {repeated[0].asDict()}")
