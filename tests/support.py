"""Helpers for building small test inputs and comparing results. All pages, replies and records are synthetic."""

import json
import random
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobledger.settings import SITE
from jobledger.sources import files
from jobledger.sources.schemas import INPUT_SCHEMAS
from jobledger.sql_statements import load_statement

START_TIME = datetime(2026, 3, 8, 2, 0)


def at(seconds=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from START_TIME."""
    return START_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, schema, rows):
    """Build a DataFrame. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def write_tables(folder, **tables):
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def evaluate(spark, expression, values, input_type="string"):
    """Evaluate an expression over a `value` column holding `values`, and return the results in input order."""
    df = make_df(spark, f"at int, value {input_type}", list(enumerate(values)))
    return [row[1] for row in sorted(df.select("at", expression).collect())]


def values(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_named_statement(data_dir, name):
    """Run the named SQL statement and return its rows as dicts."""
    return run_sql(data_dir, load_statement(name)).to_pylist()


def _to_row_multiset(table):
    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())


def _get_column_types(table):
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def assert_tables_equal(actual, expected):
    """Assert that columns, types and rows match, ignoring row order. Accepts DataFrames and Arrow tables."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert list(_to_row_multiset(actual) - _to_row_multiset(expected)) == list(
        _to_row_multiset(expected) - _to_row_multiset(actual)
    )


@contextmanager
def crash_before_commit(output):
    """Inject a failure between writing and committing the files of `output`, and expect the enclosed job to raise."""
    create_marker = files.create_marker

    def fail_for_output(spark, path):
        if f"/{output}/version=" in path:
            raise OSError("simulated crash")
        create_marker(spark, path)

    with mock.patch.object(files, "create_marker", fail_for_output), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


@contextmanager
def recording_stages(spark):
    """Yield a list that is populated on exit with the metrics of every Spark stage run inside the block."""
    context, stages = spark.sparkContext, []
    scheduler = context._jsc.sc().dagScheduler()
    first_stage_id = scheduler.nextStageId()
    yield stages
    context._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = filter(
        context.statusTracker().getStageInfo,
        range(first_stage_id, scheduler.nextStageId()),
    )
    stages.extend(map(context._jsc.sc().statusStore().lastStageAttempt, stage_ids))


def sum_shuffle_write_bytes(stages):
    return sum(stage.shuffleWriteBytes() for stage in stages)


def make_incompressible_text(seed, length):
    """Generate random hex text that compresses poorly."""
    return random.Random(seed).randbytes(length // 2).hex()


def write_to_landing(folder, source, rows):
    folder.mkdir(exist_ok=True)
    # Write to a hidden file and then rename it, so a stream never reads a partial file.
    pq.write_table(make_arrow_table(source, rows), folder / ".arriving")
    (folder / ".arriving").rename(folder / f"{len(list(folder.iterdir()))}.parquet")
    return str(folder)


def simulate_crash_before_commit(out_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in out_dir.glob("checkpoints/*/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def search(
    search_id,
    query="q",
    run_id="run",
    sheet_id=1,
    started_at=START_TIME,
    max_pages=3,
    daterange=1,
):
    return dict(locals())


def search_url(page, query="q"):
    return f"{SITE.base_url}/{query}?page={page}&daterange=1"


def job_url(job_id):
    return f"{SITE.job_url_prefix}{job_id}"


def make_envelope(html, status=200):
    return json.dumps(
        {"status": "ok", "solution": {"status": status, "response": html}}
    )


def make_capture(url, html, seconds=0, run_id="run", status=200):
    """Build a capture row for a successful fetch, or for a timeout if `html` is None."""
    body = (
        '{"status": "error", "message": "timeout"}'
        if html is None
        else make_envelope(html, status)
    )
    return {"run_id": run_id, "url": url, "captured_at": at(seconds), "body": body}


def make_state_page(state, variable=SITE.state_variable):
    return f"<script>{variable} = {state if isinstance(state, str) else json.dumps(state)};\n</script>"


def make_results_page(*listings, **entities):
    """Build a search results page. Each listing is a dict, or a job ID that expands to a default listing."""
    jobs = [
        (
            {"id": job, "title": f"Job {job}", "advertiser": {"name": "Acme"}}
            if isinstance(job, str)
            else job
        )
        for job in listings
    ]
    return make_state_page(
        {"ROOT_QUERY": {"jobSearchV7(1)": {"results": {"jobs": jobs}}}, **entities}
    )


def make_detail_page(
    title="Analyst", description="<p>Requirements</p><p>Good <b>SQL</b>.</p>"
):
    return f'<h1 data-automation="job-detail-title">{title}</h1><div data-automation="jobAdDetails">{description}</div>'


def reply(job_id, content, seconds=0, run_id="run"):
    body = json.dumps({"model": "test", "choices": [{"message": {"content": content}}]})
    return {"run_id": run_id, "job_id": job_id, "replied_at": at(seconds), "body": body}


def make_job_record(run_id, pos, job_id, days=0, sheet_id=1, **fields):
    key = {
        "run_id": run_id,
        "pos": pos,
        "sheet_id": sheet_id,
        "saved_at": at(days=days),
    }
    return {**key, "job_id": job_id, "url": job_url(job_id), **fields}


def make_sheet(sheet_id=1, **fields):
    return {
        "sheet_id": sheet_id,
        "spreadsheet_name": "Hunt",
        "worksheet_name": "Jobs",
        **fields,
    }


def make_tracker_row(row_no, sheet_id=1, **cells):
    return {"sheet_id": sheet_id, "row_no": row_no, **cells}
