"""File-based SCD Type 2 history, laid out so that a load never rewrites a closed version."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.functions.times import as_utc
from motorlake.operators.audits import DataQualityError
from motorlake.operators.scd2 import CHANGE_TYPE, get_current_versions
from motorlake.sources.swap_folder import TableVersion, DoubleBufferedTable
from motorlake.sources.tables import sql_table_reference

LOAD_TS_COLUMN = "load_ts"
CHANGE_COLUMNS = f"{CHANGE_TYPE}, {LOAD_TS_COLUMN}"


class OutOfOrderError(DataQualityError):
    """Raised when a load's timestamp is earlier than the previous load's."""


@dataclass(frozen=True)
class HistoryStore:
    """A snapshot of current versions, overwritten by each load, plus a log of the versions each load closed or opened.

    Loads are atomic: a load's log partition becomes visible only after its snapshot is committed.
    """

    versions: DoubleBufferedTable

    @property
    def log_folder(self) -> str:
        """Path to the change log, which has one partition per load."""
        return f"{self.versions.location}/log"

    def exists(self) -> bool:
        """Return whether the history has been initialized."""
        return self.versions.generation() > 0

    def current(self) -> DataFrame:
        """Return the current (open) versions."""
        return get_current_versions(self.versions.read()).drop(
            CHANGE_TYPE, LOAD_TS_COLUMN
        )

    def closed(self) -> DataFrame:
        """Return the closed versions."""
        return self.versions.spark.sql(self._closed_query(self.versions.live()))

    def query(self) -> str:
        """Return SQL that selects all versions."""
        snapshot = self.versions.live()
        table_ref = sql_table_reference(snapshot.folder, self.versions.table_format)
        return f"SELECT * EXCEPT ({CHANGE_COLUMNS}) FROM {table_ref} WHERE is_current UNION ALL {self._closed_query(snapshot)}"

    def changes_query(self) -> str:
        """Return SQL for the change feed: each version a load closed or opened, with ``change_type`` and ``load_ts``."""
        return f"SELECT * EXCEPT (generation) FROM {self._logged(self.versions.live())} AND {CHANGE_TYPE} IS NOT NULL"

    def require_in_order(self, as_of: datetime) -> None:
        """Reject a load older than the previous one, since it would close versions before their effective start."""
        snapshot = self.versions.live()
        if (
            snapshot
            and snapshot.note
            and as_utc(as_of) < datetime.fromisoformat(snapshot.note)
        ):
            raise OutOfOrderError(
                f"the load of {as_utc(as_of).isoformat()} is older than the last one, of {snapshot.note}"
            )

    def start(self, history_df: DataFrame, as_of: datetime | None = None) -> None:
        """Initialize the history with the given versions, excluding them from the change feed."""
        initial_df = history_df.selectExpr(
            "*",
            f"string(NULL) AS {CHANGE_TYPE}",
            f"timestamp(NULL) AS {LOAD_TS_COLUMN}",
        )
        self._write(
            get_current_versions(initial_df),
            as_of,
            lambda _: initial_df.filter("NOT is_current"),
        )

    def store(self, versions_df: DataFrame, as_of: datetime) -> None:
        """Write the result of ``scd2.compute_version_changes`` as a single load."""
        timestamped_df = versions_df.withColumn(LOAD_TS_COLUMN, F.lit(as_utc(as_of)))
        self._write(
            timestamped_df,
            as_of,
            lambda snapshot_df: snapshot_df.filter(F.isnotnull(CHANGE_TYPE)),
        )

    def _write(
        self,
        df: DataFrame,
        as_of: datetime | None,
        get_log_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        spark = self.versions.spark
        table_format = self.versions.table_format

        def write_log(snapshot: TableVersion) -> None:
            log_df = get_log_rows(
                spark.read.load(snapshot.folder, table_format, snapshot.schema)
            )
            log_df.write.save(
                f"{self.log_folder}/generation={snapshot.generation}",
                table_format,
                mode="overwrite",
            )

        self.versions.write(
            df, note=as_of and as_utc(as_of).isoformat(), before_commit=write_log
        )

    def _logged(self, snapshot: TableVersion) -> str:
        return f"{sql_table_reference(self.log_folder, self.versions.table_format)} WHERE generation <= {snapshot.generation}"

    def _closed_query(self, snapshot: TableVersion) -> str:
        return f"SELECT * EXCEPT ({CHANGE_COLUMNS}, generation) FROM {self._logged(snapshot)} AND NOT is_current"
