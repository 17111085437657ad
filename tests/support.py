"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from assaymill.sources.feeds import FEED_COLUMNS, SOURCE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def arrow_table(rows, schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def create_df(spark, rows, schema: str):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_sources(folder: Path, tables: dict) -> str:
    """Write every source table as Parquet; any missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def deliver_csv(inbox, feed, load_id, rows, header=None, line_end="\n"):
    folder = inbox / feed / f"load_id={load_id}"
    folder.mkdir(parents=True, exist_ok=True)

    def escape_field(text):
        needs_quotes = any(char in (text or "") for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text or ""

    records = [
        ",".join(map(escape_field, row))
        for row in [header or FEED_COLUMNS[feed], *rows]
    ]
    (folder / "part.csv").write_bytes((line_end.join(records) + line_end).encode())


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def evaluate(spark, expression, texts) -> dict:
    """Evaluate an expression on the ``text`` column and map each of ``texts`` to its result."""
    df = create_df(spark, [(text,) for text in texts], "text string").repartition(1)
    return dict(df.select("text", expression).collect())


def run_sql(folder, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the source tables in ``folder`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df, folder, statement: str) -> None:
    expected_columns, expected_rows = run_sql(folder, statement)
    assert df.columns == expected_columns
    assert to_multiset(df) == to_multiset(expected_rows)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_partitions_read(df) -> int:
    """Run a query and count the partitions that its file scans read."""

    def count_in_subtree(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return count_in_subtree(plan.plan())
        if plan.nodeName().startswith("Scan parquet"):
            return plan.metrics().apply("numPartitions").value()
        return sum(
            count_in_subtree(plan.children().apply(n))
            for n in range(plan.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_values(df) -> Counter:
    """Run a query and count the shuffled values for each column."""

    def count_in_subtree(plan) -> Counter:
        node_name = plan.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return count_in_subtree(plan.executedPlan())
        if node_name.endswith("QueryStage"):
            return count_in_subtree(plan.plan())
        shuffle_counts = Counter()
        children = plan.children()
        if node_name == "Exchange":
            record_count = plan.metrics().apply("shuffleRecordsWritten").value()
            shuffle_counts.update(
                dict.fromkeys(plan.schema().fieldNames(), record_count)
            )
        return sum(
            (count_in_subtree(children.apply(n)) for n in range(children.size())),
            shuffle_counts,
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())
