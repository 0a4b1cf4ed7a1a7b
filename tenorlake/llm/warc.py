"""Read WARC archives and assemble their records into one nested row per capture.

Records from the same fetch reference each other through WARC-Concurrent-To headers. Crawlers differ
in which record holds the reference and may write the records to different files, so records are
joined on those ids in both directions, never matched by their order in an archive.
"""

import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tenorlake.llm import files
from tenorlake.llm.arrays import SLICE_BYTES
from tenorlake.llm.warc_records import RECORD_SCHEMA, parse_records
from tenorlake.runtime import materialize

# Record types that represent the fetched content.
_IS_RESPONSE_LIKE = "record_type IN ('response', 'revisit', 'resource')"
_IS_REQUEST = "record_type = 'request'"
_IS_METADATA = "record_type = 'metadata'"
_PAYLOAD_COLUMNS = ("payload_bytes", "payload_digest", "payload")
_RECORDS_PER_BATCH = 4096


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the archives at ``path`` as one row per record, streaming each archive in its own task.

    Uses the directory's manifest if present, and otherwise lists ``*.warc`` and ``*.warc.gz``.
    If ``payloads`` is false, only the size and digest of each payload are kept.
    """
    if files.has_manifest(spark, path):
        archives = files.read_manifest(spark, path).select("uri")
    else:
        reader = spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.{warc,warc.gz}"
        )
        archives = reader.load(path).select(F.col("path").alias("uri"))
    scan = functools.partial(_scan_archives, payloads)
    return files.repartition_by_file(archives).mapInArrow(
        scan, from_arrow_schema(RECORD_SCHEMA)
    )


def assign_capture_ids(records: DataFrame) -> DataFrame:
    """Return response, revisit, resource, request and metadata records with a ``capture_id``.

    The capture id is the id of the concurrent response, revisit or resource record; metadata can
    also link to it through a request. If several match, the minimum id is used. An unmatched record
    starts its own capture. Records with a null id cannot be linked and are dropped.
    """
    records = materialize(records.where("record_id IS NOT NULL"))
    references = records.selectExpr("record_id", "explode(concurrent_to) AS peer")
    links = references.selectExpr(
        "stack(2, record_id, peer, peer, record_id) AS (record_id, peer)"
    )

    def link_to_captures(condition: str, assigned_df: DataFrame) -> DataFrame:
        candidates = links.join(
            assigned_df.selectExpr("record_id AS peer", "capture_id"), "peer"
        )
        min_ids = candidates.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )
        linked_df = records.where(condition).join(min_ids, "record_id", "left")
        return linked_df.withColumn("capture_id", F.coalesce("capture_id", "record_id"))

    responses = records.where(_IS_RESPONSE_LIKE).withColumn(
        "capture_id", F.col("record_id")
    )
    exchanges = responses.unionByName(link_to_captures(_IS_REQUEST, responses))
    return exchanges.unionByName(link_to_captures(_IS_METADATA, exchanges))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return ``capture_id, request, response, metadata, n_records, original`` for each capture.

    ``request``, ``response`` and ``metadata`` are structs, null if the record is missing. If a
    capture has several records of one kind, including duplicates, the earliest is used;
    ``n_records`` counts them all and :func:`assign_capture_ids` lists them. A revisit takes its
    payload from the referenced response, whose id, target URI and metadata go in ``original``; all
    are null if that response is not in the archives. Empty input returns no rows.
    """
    message_columns = ("record_id", "target_uri", "date", "http_line", "fields")
    response_columns = (*message_columns, "record_type", "refers_to", *_PAYLOAD_COLUMNS)
    captures = materialize(
        assign_capture_ids(records)
        .groupBy("capture_id")
        .agg(
            _earliest_record(_IS_REQUEST, *message_columns, "payload").alias("request"),
            _earliest_record(_IS_RESPONSE_LIKE, *response_columns).alias("response"),
            _earliest_record(
                _IS_METADATA, "record_id", "date", "fields", "payload"
            ).alias("metadata"),
            F.count("*").alias("n_records"),
        )
    )
    is_revisit = F.col("response.record_type").eqNullSafe("revisit")
    non_revisits = captures.where(~is_revisit)
    originals = non_revisits.select(
        F.struct("response.record_id", "response.target_uri", "metadata").alias(
            "original"
        ),
        *[F.col("response")[name].alias(name) for name in _PAYLOAD_COLUMNS],
    )
    revisits = captures.where(is_revisit).join(
        originals, F.expr("response.refers_to = original.record_id"), "left"
    )
    response = F.col("response")
    for name in _PAYLOAD_COLUMNS:
        response = response.withField(name, F.col(name))
    resolved_revisits = revisits.withColumn("response", response).drop(
        *_PAYLOAD_COLUMNS
    )
    return non_revisits.unionByName(resolved_revisits, allowMissingColumns=True)


def _earliest_record(condition: str, *columns: str) -> Column:
    struct_expr = f"struct({', '.join(columns)})"
    return F.expr(
        f"min_by({struct_expr}, struct(date, record_id)) FILTER (WHERE {condition})"
    )


def _scan_archives(
    payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        with files.open_file(uri) as file:
            for row in parse_records(file):
                rows.append(row if payloads else row | {"payload": None})
                buffered_bytes += row["payload_bytes"]
                if len(rows) >= _RECORDS_PER_BATCH or buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
