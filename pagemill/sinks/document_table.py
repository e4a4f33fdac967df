"""JSON document tables partitioned by year: the record store and the yearly archives.

JSON files must be scanned in full, so the fields that jobs look up are also stored in a
`WriteIndex`. Each write has a sequence number that is embedded in its file names. If a write is
interrupted, readers fall back to scanning its files, and the next write backfills the index.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagemill import schemas
from pagemill.operators.ranking import last_per_group
from pagemill.operators.reshape import is_placeholder
from pagemill.sinks.append_table import JSON_OPTIONS, AppendTable
from pagemill.sinks.write_index import WriteIndex
from pagemill.workspace import list_dir, run_concurrently

# Above these limits, listing individual series, key ranges or files gives little pruning benefit.
_MAX_SERIES = 2000
_MAX_SPANS = 32
_MAX_FILES = 20_000
# File name prefix that encodes the write number.
_WRITE_PREFIX_FORMAT = "part-w{:010d}"
# Partition value used for a null year.
_NULL_YEAR_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def build_pruning_filter(bills: DataFrame) -> Column:
    """Build a predicate on `anio` and `expediente` that matches all given bills and few others.

    It enables partition pruning by year and page skipping in files sorted by key. One key range is
    computed per *series* (keys with the same year and length), since those sort in numeric order.
    """
    key, year = F.col("expediente"), F.col("anio")
    series = bills.filter(key.isNotNull()).groupBy(year, F.length(key))
    key_ranges = series.agg(F.min(key).alias("low"), F.max(key).alias("high")).take(
        _MAX_SERIES + 1
    )
    if len(key_ranges) > _MAX_SERIES:
        return F.lit(True)
    year_filter = (
        year.isin(sorted({row.anio for row in key_ranges} - {None})) | year.isNull()
    )
    if len(key_ranges) > _MAX_SPANS:
        return year_filter
    range_filters = (key.between(row.low, row.high) for row in key_ranges)
    return year_filter & reduce(or_, range_filters, F.lit(False))


class DocumentTable(AppendTable):
    """An `AppendTable` with a key index, so key lookups do not scan the documents."""

    def keys(self) -> DataFrame:
        """Return each stored key with its year."""
        return self._entries().select(self.key, "anio")

    def is_new(self) -> bool:
        """Return True if nothing has been written yet."""
        return not list_dir(self.spark, self.path)

    def write(self, rows: DataFrame) -> None:
        """Append rows without checking for existing keys, and update the index."""
        index = self._index()
        if unindexed := self._unindexed(index):
            first_write, entries = unindexed
            with index.extending(first_write) as segment:
                segment.write(entries)
        with index.extending() as segment:
            self._store(rows, index.last, segment)
        index.merge()

    def _store(self, rows: DataFrame, number: int, segment: AppendTable) -> None:
        """Write the documents and their index entries. The keys of `rows` are evaluated twice."""
        write_documents = partial(self._write_documents, rows, number)
        run_concurrently(self.spark, write_documents, partial(segment.write, rows))

    def _write_documents(self, rows: DataFrame, number: int) -> list:
        """Write the data files for write `number` and return the non-null years written."""
        name_option = {"mapreduce.output.basename": _WRITE_PREFIX_FORMAT.format(number)}
        observation = Observation()
        AppendTable.write(
            replace(self, options=self.options | name_option), rows, observation
        )
        return observation.get["folders"]

    def _documents(
        self, *write_numbers: int, years: Sequence | None = None
    ) -> DataFrame:
        """Read all documents, or only those from the given writes.

        If `years` is given, only those partitions and the null-year partition are listed.
        """
        patterns = ",".join(
            f"{_WRITE_PREFIX_FORMAT.format(number)}-*" for number in write_numbers
        )
        glob_option = {"pathGlobFilter": f"{{{patterns}}}"} if write_numbers else {}
        table = replace(self, options=self.options | glob_option)
        if years is None:
            return AppendTable.read(table)
        partitions = {f"anio={year}" for year in (*years, _NULL_YEAR_PARTITION)}
        names = (name for name in list_dir(self.spark, self.path) if name in partitions)
        return table.read_files([f"{self.path}/{name}" for name in names])

    def _entries(self) -> DataFrame:
        """Return the index entries, including any that an interrupted write left unindexed."""
        index = self._index()
        unindexed = self._unindexed(index)
        return index.read().unionByName(unindexed[1]) if unindexed else index.read()

    def _unindexed(self, index: WriteIndex) -> tuple[int, DataFrame] | None:
        """Return the first unindexed write number and the missing entries, or None if up to date.

        The write number is 0 if the index was lost or the documents were written without one.
        """
        if not index.unfinished and (index.segments or self.is_new()):
            return None
        if index.read().isEmpty():
            return 0, self._describe(self._documents())
        return index.unfinished[0], self._describe(self._documents(*index.unfinished))

    def _describe(self, documents: DataFrame) -> DataFrame:
        """Build the index entries for the given documents."""
        return documents.select(self.key, "anio")

    @property
    def _index_schema(self) -> str:
        fields = StructType.fromDDL(self.schema)
        return StructType([fields[self.key], fields["anio"]]).toDDL()

    def _index(self) -> WriteIndex:
        return WriteIndex(
            self.spark, f"{self.path}/_index", self._index_schema, self.key
        )


class RecordStore(DocumentTable):
    """A table with one document per bill. Updates append the full document with a higher `revision`.

    The index stores each document's keywords and file path, so a harvest can detect changes without
    reading any JSON and then open only the files that contain the affected documents.
    """

    _index_schema = """
        expediente string, revision int, keywords array<string>, is_placeholder boolean,
        file string, anio int
    """

    def read(self) -> DataFrame:
        """Read the latest revision of each document."""
        revised = self._entries().filter("revision > 0")
        latest = revised.groupBy(self.key).agg(F.max("revision").alias("latest"))
        documents = self._documents().join(latest, self.key, "left")
        return documents.filter("coalesce(revision = latest, true)").drop("latest")

    def keys(self) -> DataFrame:
        return self._entries().filter("revision = 0").select(self.key, "anio")

    def look_up(self, bills: DataFrame) -> DataFrame:
        """Return the latest index entry for each of the given bills that exists in the store."""
        if self.is_new():
            return self._entries()
        candidates = self._entries().filter(build_pruning_filter(bills))
        return last_per_group(
            candidates.join(bills, self.key, "left_semi"), [self.key], ["revision"]
        )

    def fetch(self, entries: DataFrame) -> DataFrame:
        """Read the documents referenced by the given index entries."""
        files = [
            file for (file,) in entries.select("file").distinct().take(_MAX_FILES + 1)
        ]
        if len(files) > _MAX_FILES:
            documents = self._documents().filter(build_pruning_filter(entries))
        else:
            documents = self.read_files([f"{self.path}/{file}" for file in files])
        return documents.fillna(0, "revision").join(
            entries, [self.key, "revision"], "left_semi"
        )

    def write(self, rows: DataFrame) -> None:
        """Append documents without checking for existing keys.

        Updated documents must keep the `revision` they were read with; it is incremented here.
        """
        prev_revision = F.col("revision") if "revision" in rows.columns else F.lit(None)
        super().write(rows.withColumn("revision", F.zeroifnull(prev_revision + 1)))

    def _store(self, rows: DataFrame, number: int, segment: AppendTable) -> None:
        years = self._write_documents(rows, number)
        segment.write(self._describe(self._documents(number, years=years)))

    def _describe(self, documents: DataFrame) -> DataFrame:
        return documents.select(
            self.key,
            F.zeroifnull("revision").alias("revision"),
            "keywords",
            is_placeholder().alias("is_placeholder"),
            F.substring_index(F.input_file_name(), "/", -2).alias("file"),
            "anio",
        )


def record_store(spark: SparkSession, path: str) -> RecordStore:
    """Return the table of bill records at `path`, stored as JSON Lines."""
    schema = f"revision int, {schemas.RECORD}"
    return RecordStore(spark, path, schema, "expediente", "json", "anio", JSON_OPTIONS)


def yearly_archives(spark: SparkSession, path: str) -> DocumentTable:
    """Return the archive table of file names and contents, stored as gzipped JSON Lines."""
    options = JSON_OPTIONS | {"compression": "gzip"}
    return DocumentTable(
        spark, path, schemas.ARCHIVE_MEMBER, "file_name", "json", "anio", options
    )
