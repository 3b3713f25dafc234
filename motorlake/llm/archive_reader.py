"""Read ZIP-packaged web archives (WACZ) in place.

One task per package parses the ZIP directories and streams the indexes to get each record's offset and length. These
locations are repartitioned by file split, so a large package is read in parallel, and each task fetches its records
with range reads. Nothing is extracted, and no payload is shuffled.
"""

import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from motorlake.llm.rows import alias_columns
from motorlake.llm.warc_records import (
    RESPONSE,
    REVISIT,
    decode_record,
    parse_index_line,
    payload_digest,
)
from motorlake.llm.zip_directory import (
    GZIP,
    READ_BYTES,
    STORED,
    BadArchiveError,
    data_offset,
    decompress_streams,
    read_directory,
    read_range,
    stream_member,
)
from motorlake.operators.joins import join_salted

SPLIT_BYTES = 8 * 2**20
LOCATIONS_PER_BATCH = 10_000
WARC_SUFFIXES = (".warc", ".warc.gz")
INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")

LOCATION_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
}
PAYLOAD_FIELDS = {
    "payload": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}


def read_archives(
    packages: DataFrame, *, payloads: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return one row per indexed record of the packages in the ``path`` column, ignoring duplicate and null paths.

    Each row has the record's location, its ``HEADER_FIELDS`` and, if ``payloads`` is true, its ``payload``. The size
    and digest are computed from the bytes read, and are null for revisit records, which have no payload. Raises an
    error naming the package if it is corrupt, has no index, or applies ZIP compression to its WARC files.
    """
    paths = packages.select("path").dropna().distinct()
    parallelism = packages.sparkSession.sparkContext.defaultParallelism
    locations = paths.repartition(parallelism, "path").mapInArrow(
        _locate_partition, from_arrow_schema(LOCATION_SCHEMA)
    )
    columns = {**dict.fromkeys(HEADER_FIELDS, pa.string()), **PAYLOAD_FIELDS}
    schema = pa.schema(
        [
            *LOCATION_SCHEMA,
            *(
                (name, dtype)
                for name, dtype in columns.items()
                if payloads or name != "payload"
            ),
        ]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_locations = (
            location
            for batch in batches
            for location in zip(*batch.to_pydict().values())
        )
        distinct_locations = (location for location, _ in groupby(sorted_locations))
        for path, file_locations in groupby(distinct_locations, itemgetter(0)):
            with _open_archive(path) as file:
                for _, block_locations in groupby(
                    file_locations, lambda location: location[1] // READ_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(
                        list(_read_records(file, list(block_locations))), schema
                    )

    # Set the partition count explicitly: AQE would size it by the locations, which are far smaller than the records.
    num_partitions = max(
        parallelism, int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    splits = locations.repartition(
        num_partitions, "path", F.expr(f"offset div {split_bytes}")
    )
    return splits.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload columns from the response it references. Expects a persisted table of records.

    ``refers_to`` is that response's ``page_id``. These columns stay null if the response is not in ``records``.
    """
    payload_columns = [name for name in PAYLOAD_FIELDS if name in records.columns]
    referenced_ids = (
        records.select(F.col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    responses = (
        records.where(F.col("record_type") == RESPONSE)
        .join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min(F.struct("page_id", *payload_columns)).alias("response"))
    )
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    resolved_columns = {name: F.col("response")[name] for name in payload_columns} | {
        "refers_to": F.col("response.page_id")
    }
    revisits = join_salted(
        records.where(is_revisit), responses, ["refers_to_record"]
    ).withColumns(resolved_columns)
    non_revisits = records.where(~is_revisit).select(
        "*", *alias_columns(refers_to=F.lit(None).cast("string"))
    )
    return non_revisits.unionByName(revisits.drop("response"))


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and the path within it."""
    return fs.FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://", 1), ":/@")
    )


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        try:
            yield file
        except (BadArchiveError, zlib.error) as error:
            raise BadArchiveError(f"{path}: {error}") from error


def _locate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_archive(path) as file:
            for locations in batched(_locate_records(file), LOCATIONS_PER_BATCH):
                yield pa.record_batch(
                    [[path] * len(locations), *map(list, zip(*locations))],
                    LOCATION_SCHEMA,
                )


def _locate_records(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Yield the offset within the package and the length of every indexed record."""
    members = read_directory(file)
    warcs = {
        member.name.rpartition("/")[2]: member
        for member in members
        if member.name.endswith(WARC_SUFFIXES)
    }
    indexes = [member for member in members if member.name.endswith(INDEX_SUFFIXES)]
    if warcs and not indexes:
        raise BadArchiveError("there is no index")
    if any(member.method != STORED for member in warcs.values()):
        raise BadArchiveError(
            "a WARC file is compressed as a whole, so its records cannot be read by range"
        )
    warc_offsets = {name: data_offset(file, member) for name, member in warcs.items()}
    for index in indexes:
        content = stream_member(file, index)
        lines = _iter_lines(
            decompress_streams(content, GZIP) if index.name.endswith(".gz") else content
        )
        for warc_path, offset, length in filter(None, map(parse_index_line, lines)):
            name = warc_path.rpartition("/")[2]
            if (
                name not in warcs
                or not 0 <= offset < offset + length <= warcs[name].packed_size
            ):
                raise BadArchiveError(f"{index.name} points outside the WARC files")
            yield warc_offsets[name] + offset, length


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _read_records(
    file: pa.NativeFile, locations: list[tuple[str, int, int]]
) -> Iterator[dict]:
    """Fetch and decode nearby records with a single range read."""
    start = locations[0][1]
    data = read_range(
        file, start, max(offset + length for _, offset, length in locations) - start
    )
    for path, offset, length in locations:
        headers, payload = decode_record(data[offset - start : offset - start + length])
        row = {"path": path, "offset": offset, "length": length}
        row |= {column: headers.get(header) for column, header in HEADER_FIELDS.items()}
        if row["record_type"] != REVISIT:
            row |= {
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": payload_digest(payload),
            }
        yield row
