"""User code inside keyed jobs: mappers, combiners, reducers and chained jobs.

Python callbacks are the escape hatch for logic that has no Column form.  They
run through Arrow in batches:

* :func:`custom_mapper` - ``mapInArrow``; the mapper object is set up and
  cleaned up once per partition and turns each record batch into output rows.
* :func:`combine_in_partition` - a user combiner applied to each partition's
  records before the shuffle, folding equal keys into one partial.
* :func:`custom_reducer` - a user reducer over each key's records in a given
  order; they reach it in batches, so a key's values never have to fit in memory.
* :func:`reduce_in_parts` - the same for reducers whose results can be merged, with
  large keys spread over tasks.
* :func:`keyed_job` - map, combine, group and reduce as one lazy plan.
* :func:`chain` - run jobs one after another, optionally saving each result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from keyflow.session import ship_library


class Mapper(Protocol):
    """User mapper: ``setup`` and ``cleanup`` run once per partition."""

    def setup(self) -> None: ...

    def map(self, record: dict) -> Iterable[tuple]: ...

    def cleanup(self) -> Iterable[tuple]: ...


def schema_of(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T._parse_datatype_string(schema)


def _to_arrow_type(dt: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)


def custom_mapper(df: DataFrame, make_mapper: Callable[[], Mapper], schema: T.StructType | str,
                  batch_rows: int = 8192) -> DataFrame:
    """Run a user mapper over every record; it emits zero or more output tuples per record.

    ``make_mapper`` is called once per partition on the executor; ``setup`` runs
    before the first record and ``cleanup`` (which may emit final rows) after the last.
    Rows travel as Arrow batches, so 64-bit integers keep their exact values.
    """
    ship_library(df.sparkSession)
    out_schema = schema_of(schema)
    arrow_schema = pa.schema([pa.field(f.name, _to_arrow_type(f.dataType)) for f in out_schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = make_mapper()
        mapper.setup()
        buffer: list[tuple] = []

        def flush():
            cols = list(zip(*buffer)) if buffer else [[] for _ in arrow_schema]
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=f.type) for c, f in zip(cols, arrow_schema)], schema=arrow_schema
            )

        for batch in batches:
            for record in batch.to_pylist():
                buffer.extend(mapper.map(record))
                if len(buffer) >= batch_rows:
                    yield flush()
                    buffer = []
        buffer.extend(mapper.cleanup() or ())
        if buffer:
            yield flush()

    return df.mapInArrow(run, out_schema)


def combine_in_partition(df: DataFrame, keys: Sequence[str], combine: Callable[[object, object], object],
                         value: str, max_keys: int = 100_000) -> DataFrame:
    """Apply a user combiner to each partition before the shuffle.

    Records with equal ``keys`` are folded with ``combine(a, b)``, which must be
    associative and commutative and keep the value's type.  At most
    ``max_keys`` partials are held at once; when full, they are emitted and the
    fold starts again, so memory stays bounded and the answer is unchanged.
    """
    ship_library(df.sparkSession)
    schema = df.select(*keys, value).schema
    arrow_schema = pa.schema([pa.field(f.name, _to_arrow_type(f.dataType)) for f in schema.fields])
    key_names = list(keys)

    def emit(acc: dict) -> pa.RecordBatch:
        rows = [(*k, v) for k, v in acc.items()]
        cols = list(zip(*rows)) if rows else [[] for _ in arrow_schema]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), type=f.type) for c, f in zip(cols, arrow_schema)], schema=arrow_schema
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict = {}
        for batch in batches:
            data = batch.to_pydict()
            ks = list(zip(*[data[k] for k in key_names]))
            for k, v in zip(ks, data[value]):
                acc[k] = combine(acc[k], v) if k in acc else v
                if len(acc) >= max_keys:
                    yield emit(acc)
                    acc = {}
        if acc:
            yield emit(acc)

    return df.select(*keys, value).mapInArrow(run, schema)


def reduce_groups_arrow(df: DataFrame, keys: Sequence[str], reduce: Callable[[tuple, Iterator[pa.RecordBatch]], Iterable[tuple]],
                        schema: T.StructType | str) -> DataFrame:
    """Run a user reducer over each key's records, streamed as Arrow batches in no particular order."""
    ship_library(df.sparkSession)
    out_schema = schema_of(schema)
    arrow_schema = pa.schema([pa.field(f.name, _to_arrow_type(f.dataType)) for f in out_schema.fields])

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(reduce(tuple(k.as_py() for k in key), batches))
        cols = list(zip(*rows)) if rows else [[] for _ in arrow_schema]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), type=f.type) for c, f in zip(cols, arrow_schema)], schema=arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(run, out_schema)


class Reducer(Protocol):
    """User reducer over one key's records in order: ``add`` each run of records, then ``finish``.

    A key's records arrive in one or more record batches, so they never have to
    fit into memory together.
    """

    def add(self, records: pa.RecordBatch) -> None: ...

    def finish(self) -> Iterable[tuple]: ...


def _key_starts(batch: pa.RecordBatch, keys: Sequence[str], previous: tuple | None) -> tuple[list[int], tuple]:
    """Rows at which another key starts, and the last row's key."""
    found = list(zip(*(batch.column(k).to_pylist() for k in keys)))
    return [i for i, key in enumerate(found) if key != (found[i - 1] if i else previous)], found[-1]


def custom_reducer(df: DataFrame, keys: Sequence[str], order: Sequence[str], make_reducer: Callable[[], Reducer],
                   schema: T.StructType | str) -> DataFrame:
    """Run a user reducer over each key's records sorted by ``order``.

    Spark partitions the table by ``keys`` and sorts each partition; a fresh
    reducer takes each key's records in order and emits rows when the key ends.
    Null keys form a group.
    """
    ship_library(df.sparkSession)
    out_schema = schema_of(schema)
    arrow_schema = pa.schema([pa.field(f.name, _to_arrow_type(f.dataType)) for f in out_schema.fields])
    key_names = list(keys)

    def rows_of(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(zip(*out), arrow_schema)], schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reducer, key = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            starts, key = _key_starts(batch, key_names, key)
            out: list[tuple] = []
            # What stands before the first start goes on with the key of the last batch.
            for number, (start, end) in enumerate(zip([0, *starts], [*starts, batch.num_rows])):
                if number > 0:
                    if reducer is not None:
                        out.extend(reducer.finish())
                    reducer = make_reducer()
                if end > start:
                    reducer.add(batch.slice(start, end - start))
            if out:
                yield rows_of(out)
        if reducer is not None and (out := list(reducer.finish())):
            yield rows_of(out)

    placed = df.repartition(*key_names).sortWithinPartitions(*key_names, *order)
    return placed.mapInArrow(run, out_schema)


def reduce_in_parts(df: DataFrame, keys: Sequence[str], part: str, order: Sequence[str], make_reducer: Callable[[], Reducer]) -> DataFrame:
    """Run a mergeable user reducer over each part of a key, then over the results of the key's parts in order.

    ``part`` cuts a key's records into pieces that follow each other, such as days
    or files, so a key with very many records is spread over tasks.  The reducer
    must return rows like those it takes, and may get its own results to merge.
    """
    inside = custom_reducer(df, [*keys, part], order, make_reducer, df.schema)
    return custom_reducer(inside, keys, [part], make_reducer, df.schema)


def keyed_job(df: DataFrame, mapper: Callable[[], Mapper], map_schema: T.StructType | str, key: str | Sequence[str], value: str,
              combiner: Callable[[object, object], object] | None = None,
              reducer: Callable[[tuple, Iterator[pa.RecordBatch]], Iterable[tuple]] | None = None,
              out_schema: T.StructType | str | None = None, group_on: Sequence[str | Column] | None = None,
              ordered_reducer: Callable[[], Reducer] | None = None) -> DataFrame:
    """A whole keyed job: user mapper, optional user combiner before the shuffle, grouping and user reducer.

    ``key`` may have several columns.  ``group_on`` says what forms a group: names
    of key columns, all of them by default, or expressions over the key, which
    reducers see as ``group_1``, ``group_2`` and so on.  An ``ordered_reducer`` takes
    the place of ``reducer`` and gets each group's records sorted by the rest of the
    key and then by value.
    """
    keys = [key] if isinstance(key, str) else list(key)
    mapped = custom_mapper(df, mapper, map_schema)
    if combiner is not None:
        mapped = combine_in_partition(mapped, keys, combiner, value)
    groups = []
    for number, rule in enumerate(group_on or keys, 1):
        groups.append(rule if isinstance(rule, str) else f"group_{number}")
        if not isinstance(rule, str):
            mapped = mapped.withColumn(groups[-1], rule)
    if ordered_reducer is not None:
        return custom_reducer(mapped, groups, [*(k for k in keys if k not in groups), value], ordered_reducer, out_schema)
    if reducer is None:
        return mapped
    return reduce_groups_arrow(mapped, groups, reducer, out_schema)


def chain(df: DataFrame, *steps: Callable[[DataFrame], DataFrame], save_to: str | None = None) -> DataFrame:
    """Feed each job's result to the next one, as one lazy plan.

    With ``save_to``, the result of every job but the last is written there as
    Parquet, in folders numbered from 1, and read back for the next job.
    """
    for number, step in enumerate(steps, 1):
        df = df.transform(step)
        if save_to is not None and number < len(steps):
            df.write.parquet(f"{save_to}/{number}")
            df = df.sparkSession.read.schema(df.schema).parquet(f"{save_to}/{number}")
    return df
