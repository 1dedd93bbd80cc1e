"""Helpers for building small test inputs and comparing results."""

import io
import json
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from formline.queries.plain_sql import load_sql
from formline.sources.tables import SCHEMAS, create_local_dataframe
from formline.sources.versions import get_latest_version_path

# A synthetic race entry that passes the cleaning filters.
DEFAULT_ENTRY = {
    "file_year": 2020,
    "race_id": 1,
    "horse_no": 1,
    "horse": "A",
    "race_date": "2020年1月5日",
    "finish": "1",
    "odds": "2.5",
    "final_3f": "35.0",
    "going": "良",
    "surface": "芝",
    "jockey": "J",
    "race_class": "C",
    "meeting": "M",
    "sex": "牡",
    "age": 3,
    "distance": 1600,
    "carried_weight": 55.0,
}


def table(spark, name, records):
    """Create a DataFrame from dictionaries using the named table's schema. Missing keys become null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_local_dataframe(
        spark,
        [[record.get(column) for column in columns] for record in records],
        SCHEMAS[name],
    )


def make_entry_records(overrides):
    """Return one copy of ``DEFAULT_ENTRY`` with each override applied, numbering ``entry_id`` from 1."""
    return [
        DEFAULT_ENTRY | {"entry_id": entry_id} | override
        for entry_id, override in enumerate(overrides, start=1)
    ]


def raw_entries(spark, overrides):
    return table(spark, "race_entries", make_entry_records(overrides))


def read_arrow_table(data_dir, name):
    """Read an input table from Parquet as an Arrow table."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def append_to_table(data_dir, name, data):
    """Append a DataFrame or an Arrow table to an input table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def run_sql(name, data_dir=None, **tables):
    """Run the named SQL file in DuckDB over the tables in ``data_dir`` and any Arrow tables passed by keyword."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        existing_tables = [
            source
            for source in SCHEMAS
            if data_dir and Path(data_dir, f"{source}.parquet").exists()
        ]
        for source, data in (
            {source: read_arrow_table(data_dir, source) for source in existing_tables}
            | tables
        ).items():
            connection.from_arrow(data).create(source)
        return connection.sql(load_sql(name)).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that a DataFrame matches a DataFrame, an Arrow table or a list of dictionaries, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif isinstance(expected, list):
        expected = pa.Table.from_pylist(expected, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def collect_column(df, column, order_by="entry_id"):
    """Collect a column's values into a list, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is populated on exit with the shuffle write (records, bytes) of each stage in the block."""
    sc = spark.sparkContext
    shuffle_metrics = []
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        yield shuffle_metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Spark evicts skipped stages from the status store first, so some may be missing.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage for job in jobs for stage in job.stageIds},
    )
    stages = map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)
    shuffle_metrics += [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes()) for stage in stages
    ]


def read_report(spark, output):
    """Read the metrics report from a job's latest output version."""
    return json.loads(
        Path(get_latest_version_path(spark, output), "report.json").read_text()
    )


def read_output(spark, output, name):
    """Read a Parquet table from a job's latest output version."""
    return spark.read.parquet(f"{get_latest_version_path(spark, output)}/{name}")


def make_scored_df(spark, **groups):
    """Create a DataFrame of ``group``, ``score`` and ``label`` from a ``(scores, labels)`` pair per group."""
    rows = [
        (name, float(score), int(label))
        for name, pair in groups.items()
        for score, label in zip(*pair, strict=True)
    ]
    return create_local_dataframe(spark, rows, "group string, score double, label int")


def validate_and_collect(df, schema, *key_columns):
    """Assert that the result matches the schema, is non-empty and has unique keys. Return it in pandas, sorted by key."""
    assert df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]
    pdf = df.toPandas()
    assert len(pdf) and not pdf.duplicated(list(key_columns)).any()
    return pdf.sort_values(list(key_columns), ignore_index=True)


def create_data_folder(spark, data_dir, **tables):
    """Write the given tables, each a list of dictionaries, to ``data_dir`` and return its path."""
    for name, records in tables.items():
        append_to_table(data_dir, name, table(spark, name, records))
    return str(data_dir)
