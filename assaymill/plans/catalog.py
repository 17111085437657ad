"""Publish warehouse tables under stable names that any tool on the same catalog can query.

Each name is a view over an external table for one version of the stored data, so replacing the
view switches all readers to the next version at once, without copying any files.
"""

import re
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql.types import StructType

from assaymill.models import silver, views
from assaymill.models.lineage import MODELS, stored_name
from assaymill.operators.gate import FAILURE_REASON_COLUMN, accepted
from assaymill.operators.joins import fits_as_bitmap
from assaymill.session import fits_broadcast
from assaymill.sources.files import Folder
from assaymill.sources.store import PARTITION, TableStore, TableVersion

PRODUCTION = "prod"


@dataclass(frozen=True)
class Target:
    """A deployment environment. Schemas are named by layer, with a sandbox prefix outside prod."""

    name: str = PRODUCTION
    sandbox: str = ""

    def __post_init__(self) -> None:
        required = [self.name] if self.name == PRODUCTION else [self.name, self.sandbox]
        if not all(re.fullmatch(r"\w+", name, re.ASCII) for name in required):
            raise ValueError(
                "a target and its sandbox need names of letters, digits and _"
            )

    def schema(self, layer: str) -> str:
        """Return the schema name for a layer."""
        return layer if self.name == PRODUCTION else f"{self.sandbox}_{layer}"

    def name_of(self, model: str) -> str:
        """Return the schema-qualified name of a model."""
        return f"`{self.schema(MODELS[model].layer)}`.{model}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_valid_row_predicate(rejection_rules: dict[str, str]) -> str:
    return " AND ".join(
        f"({condition}) IS NOT TRUE" for condition in rejection_rules.values()
    )


class CatalogPublisher:
    """Syncs a target's catalog views with the tables in a store."""

    def __init__(self, store: TableStore, target: Target):
        self.store = store
        self.target = target
        self.spark = store.spark
        self._storage = target.schema("stored_versions")
        self._in_use: set[str] = set()

    def publish(self) -> None:
        """Publish every stored table, then drop the external tables of superseded versions."""
        schemas = {
            self._storage,
            *(self.target.schema(spec.layer) for spec in MODELS.values()),
        }
        for schema in sorted(schemas):
            self._claim(schema)
        for model in MODELS:
            if self.store.exists(stored_name(model)):
                view_name = self.target.name_of(model)
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {view_name} AS {self._query(model)}"
                )
        for table in self.spark.sql(f"SHOW TABLES IN `{self._storage}`").collect():
            is_version_table = not table.isTemporary and re.fullmatch(
                r"\w+_[0-9a-f]{16}", table.tableName
            )
            if is_version_table and table.tableName not in self._in_use:
                self.spark.sql(f"DROP TABLE `{self._storage}`.{table.tableName}")

    def _claim(self, schema: str) -> None:
        owner = f"assaymill target {self.target.name}"
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` COMMENT '{owner}'")
        if self.spark.catalog.getDatabase(f"`{schema}`").description != owner:
            raise ValueError(
                f"the schema {schema} does not belong to target {self.target.name}"
            )

    def _external_table(self, version: TableVersion) -> str:
        """Register a version's folders as an external table if needed, and return its name."""
        root = Folder(self.spark, f"{self.store.location}/{version.table}").address()
        name = (
            f"{version.table}_{sha256(f'{root} {version}'.encode()).hexdigest()[:16]}"
        )
        full_name = f"`{self._storage}`.{name}"
        self._in_use.add(name)
        if self.spark.catalog.tableExists(full_name):
            return full_name

        columns = StructType.fromJson(version.schema).toNullable().toDDL()
        partition_cols = (
            f"{PARTITION} {'date' if version.first_day else 'string'}, _piece int"
        )
        staging_table = f"{full_name}_draft"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {staging_table} ({columns}) USING parquet"
            f" PARTITIONED BY ({partition_cols}) LOCATION {_quote_sql_string(root)}"
        )
        partition_specs = [
            f"PARTITION ({PARTITION} = '{f'{partition}-01-01'[:10] if version.first_day else partition}',"
            f" _piece = {folder_index}) LOCATION {_quote_sql_string(f'{root}/{folder}')}"
            for partition, folders in version.folders.items()
            for folder_index, folder in enumerate(folders)
        ]
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {staging_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {full_name}")
        return full_name

    def _rows(self, version: TableVersion) -> str:
        columns = ", ".join(
            f"t.`{name}`" for name in StructType.fromJson(version.schema).names
        )
        query = f"SELECT {columns} FROM {self._external_table(version)} t"
        if not (version.first_day and version.folders):
            return query
        # The calendar covers every row's day. Joining it lets Spark prune partitions for any filter
        # on the day; for a single day, the last condition prunes them at planning time.
        day_col, _ = version.period
        start_date = f"{min(version.folders)[:4]}-01-01"
        end_date = f"{max(version.folders)[:4]}-12-31"
        calendar_query = (
            f"SELECT {day_col} AS _day, {version.first_day} AS _start"
            f" FROM explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS days({day_col})"
        )
        return (
            f"{query.replace('SELECT', 'SELECT /*+ BROADCAST(c) */', 1)} JOIN ({calendar_query}) c"
            f" ON _day = {day_col} AND _start = {PARTITION} WHERE {PARTITION} = {version.first_day}"
        )

    def _input(self, view: views.GateView, table: str) -> str:
        if version_number := getattr(view, table):
            return self._rows(self.store.version(table, version_number))
        return f"SELECT inline(CAST(array() AS array<struct<{views.FALLBACK_INPUT_SCHEMAS[table]}>>))"

    def _flag_matches(
        self, query: str, view: views.GateView, table: str, key: str, flag_col: str
    ) -> str:
        """Return SQL that flags each row of ``query`` whose key has an accepted row in ``table``.

        Readers have no size statistics for external tables and would shuffle all rows for this join.
        The input version is immutable, so whether to broadcast its IDs as a bitmap is decided here.
        """
        keys_query = f"SELECT {key} FROM ({self._input(view, table)}) WHERE {FAILURE_REASON_COLUMN} IS NULL"
        accepted_keys = accepted(view.read_input(self.store, table)).select(key)
        if not (fits_broadcast(accepted_keys) or fits_as_bitmap(accepted_keys, key)):
            return (
                f"SELECT r.*, k.{key} IS NOT NULL AS {flag_col}"
                f" FROM ({query}) r LEFT JOIN ({keys_query}) k ON k.{key} = r.{key}"
            )
        block_index = f"shiftright({key}, 6)"
        bit_mask = f"shiftleft(1L, int({key} & 63))"
        bitmap_query = f"SELECT {block_index} AS _block, bit_or({bit_mask}) AS _bits FROM ({keys_query}) GROUP BY {block_index}"
        return (
            f"SELECT /*+ BROADCAST(k) */ r.*, coalesce((_bits & {bit_mask}) != 0, false) AS {flag_col}"
            f" FROM ({query}) r LEFT JOIN ({bitmap_query}) k ON _block = {block_index}"
        )

    def _accepted_orders(self, view: views.GateView) -> str:
        query = self._input(view, views.CURRENT_ORDERS)
        query = self._flag_matches(
            query, view, "labelled_customers", "customer_id", "customer_known"
        )
        return (
            "SELECT * FROM ("
            f"SELECT *, DATE '{view.today}' + {view.tolerance_days} AS last_credible_day"
            f" FROM ({query})) WHERE {_build_valid_row_predicate(silver.ORDER_REJECTION_RULES)}"
        )

    def _accepted_lines(self, view: views.GateView) -> str:
        query = (
            f"SELECT order_id, order_ts, line_number, item.* FROM ({self._accepted_orders(view)})"
            " LATERAL VIEW posexplode(items) AS line_number, item"
        )
        query = self._flag_matches(
            query, view, "labelled_catalog", "product_id", "product_known"
        )
        return f"SELECT * FROM ({query}) WHERE {_build_valid_row_predicate(silver.LINE_REJECTION_RULES)}"

    def _query(self, model: str) -> str:
        table = stored_name(model)
        if table == views.ORDERS:
            query = self._accepted_orders(views.GateView.published(self.store, table))
        elif table == views.LINES:
            query = self._accepted_lines(views.GateView.published(self.store, table))
        else:
            query = self._rows(self.store.current(table))
            query += f" WHERE {FAILURE_REASON_COLUMN} IS NULL" if table != model else ""
        columns = {
            "bronze_orders": ("*", "payload IS NOT NULL AS payload_ok"),
            "silver_customers": silver.CUSTOMER_COLUMNS,
            "silver_products": silver.PRODUCT_COLUMNS,
            "silver_orders": silver.ORDER_COLUMNS,
            "silver_order_items": silver.LINE_COLUMNS,
        }
        return f"SELECT {', '.join(columns.get(model, '*'))} FROM ({query})"
