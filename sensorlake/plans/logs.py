"""Reading pending logger files into long readings.

Steps, each a DataFrame:

1. ``decode``: bytes to physical lines on the executors (strict charset).
2. ``clean_lines``: drop trailing commas and then blank lines.
3. ``records``: join lines that continue a quoted field,
   number the records of each file, split them into cells.
4. ``header_table`` / ``header_cleanup``: the three header records as one row
   per column position; drop repeated and placeholder columns; trim texts.
5. ``data_cells``: data records padded to the header width, NA tokens null.
6. ``first_file_wins``: per file set, each parameter id keeps the columns of the
   first readable file holding it.
7. ``wide_to_long``: one row per record and kept column.

Decoded lines are hash-partitioned once, on source_file, and the records read
from them are kept; the per-file table, cells, the unpivot, first-file-wins and
the store duplicate check all reuse them and their partitioning, so each file is
read once and the batch is shuffled once before it is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.text import NA_TOKENS, strip_unicode_space, text_to_timestamp
from sensorlake.session import materialize
from sensorlake.sources import decode as decoding

FILE = ["source_file", "source_zip"]
# Per-file key with a non-null archive part; every per-file step groups or
# joins on it, and lines are hash-partitioned on source_file, a subset of it.
BY_FILE = ["source_file", "_zip"]
# Members of one archive are decoded in chunks of this many per task row.
MEMBERS_PER_TASK = 64

# A quote encloses only at the start of a field; inside, '""' is one quote. The
# patterns never step back, so reading a record takes time in proportion to it.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',((?:"{_INSIDE}"?+)?+[^,]*+)'
_QUOTED = rf'(?s)\A"({_INSIDE})"?+(.*+)\z'
_ENDS_INSIDE = rf'\A(?:(?:"{_INSIDE}"[^,]*+|[^",][^,]*+|),)*+"{_INSIDE}\z'


def zip_key(col: str = "source_zip") -> Column:
    """Non-null join key for the nullable archive path (loose files have none)."""
    return F.coalesce(F.col(col), F.lit(""))


# Up to this many paths to read become a literal filter on the listing, so the
# scan skips other files' bytes where it can; beyond it the join alone selects.
PATH_FILTER_LIMIT = 10_000


def blobs(listing: DataFrame, pending: DataFrame, encoding: str | Column) -> DataFrame:
    """Rows to decode: a loose file's bytes, or an archive's bytes with a chunk of its members.

    ``encoding`` is one for all, or a column of ``pending`` that is the same for all members
    of an archive.
    """
    pending = pending.withColumn("_encoding", F.lit(encoding))
    needed = (
        pending.select(F.coalesce(F.col("source_zip"), F.col("source_file")).alias("path"))
        .distinct()
        .limit(PATH_FILTER_LIMIT + 1)
        .collect()
    )
    if len(needed) <= PATH_FILTER_LIMIT:
        listing = listing.where(F.col("path").isin([r["path"] for r in needed]))
    content = listing.select("path", "content")
    loose = (
        pending.where(F.col("source_zip").isNull())
        .select("source_file", "_encoding")
        .distinct()
        .join(content, F.col("source_file") == F.col("path"))
        .select(
            "source_file",
            F.lit(None).cast("string").alias("source_zip"),
            F.col("_encoding").alias("encoding"),
            "content",
            F.lit(None)
            .cast("array<struct<source_file:string,internal_path:string>>")
            .alias("members"),
        )
    )
    members = pending.where(F.col("source_zip").isNotNull()).select(
        "source_zip", "source_file", "internal_path", "_encoding"
    ).distinct()
    chunk = F.floor(
        (F.row_number().over(Window.partitionBy("source_zip").orderBy("internal_path")) - 1)
        / MEMBERS_PER_TASK
    )
    grouped = (
        members.withColumn("_chunk", chunk)
        .groupBy("source_zip", "_chunk")
        .agg(
            F.first("_encoding").alias("encoding"),
            F.collect_list(F.struct("source_file", "internal_path")).alias("members"),
        )
    )
    zipped = grouped.join(content, F.col("source_zip") == F.col("path")).select(
        F.lit(None).cast("string").alias("source_file"),
        "source_zip",
        "encoding",
        "content",
        "members",
    )
    return loose.unionByName(zipped)


def decode(listing: DataFrame, pending: DataFrame, encoding: str | Column) -> DataFrame:
    """Physical lines of each pending file, or one error row for a file that fails."""
    return blobs(listing, pending, encoding).mapInArrow(decoding.decode_blobs, decoding.LINE_SCHEMA)


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Lines without trailing commas; lines then empty are dropped.

    A file that failed has one null line.
    """
    cleaned = raw_lines.select(
        *FILE,
        zip_key().alias("_zip"),
        F.coalesce("line_no", F.lit(0)).alias("line_no"),
        F.when(F.col("error").isNull(), F.regexp_replace("line", r",+\z", "")).alias("line"),
    )
    return cleaned.where(F.col("line").isNull() | (F.col("line") != ""))


def split_cells(record: Column) -> Column:
    """CSV fields of a record: quotes enclose commas and line breaks, '""' is one quote."""
    fast = F.split(record, ",", -1)

    def unquoted(field: Column) -> Column:
        inside = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inside, F.regexp_extract(field, _QUOTED, 2))).otherwise(field)

    slow = F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1)), unquoted)
    return F.when(F.instr(record, '"') > 0, slow).otherwise(fast)


def continues(line: Column) -> tuple[Column, Column]:
    """Whether a quoted field is open after a line, if none was before it and if one was."""
    quoted = F.instr(line, '"') > 0
    return quoted & line.rlike(_ENDS_INSIDE), ~quoted | F.concat(F.lit('"'), line).rlike(_ENDS_INSIDE)


def records(lines: DataFrame) -> DataFrame:
    """One row per CSV record: (source_file, source_zip, line_no, rec_no, cells).

    A line continues the previous record while a quoted field is open.
    ``line_no`` is the record's first physical line. A null line, which stands
    for a file that failed, gives a record without cells.

    A line keeps what was open before it, turns it round, or sets it whatever
    came before; so a field is open where the last line that set it, and the
    number of turns since, leave it open.
    """
    by_file = Window.partitionBy(*BY_FILE).orderBy("line_no")
    earlier = by_file.rowsBetween(Window.unboundedPreceding, -1)
    closed, opened = continues(F.col("line"))
    turns = F.coalesce(F.sum("_turn").over(earlier), F.lit(0))
    marked = (
        lines.withColumns({"_closed": closed, "_opened": opened})
        .withColumn("_turn", (F.col("_closed") & ~F.col("_opened")).cast("int"))
        .withColumn("_turns", turns)
        .withColumn(
            "_set",
            F.when(
                F.col("_closed") == F.col("_opened"), F.struct(F.col("_closed").cast("int").alias("open"), "_turns")
            ),
        )
        .withColumn("_last", F.last("_set", ignorenulls=True).over(earlier))
        .withColumn(
            "_starts",
            (
                F.coalesce(F.col("_last.open"), F.lit(0)) + F.col("_turns") - F.coalesce(F.col("_last._turns"), F.lit(0))
            )
            % 2
            == 0,
        )
        .withColumn(
            "_rec_line",
            F.max(F.when(F.col("_starts"), F.col("line_no"))).over(
                by_file.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    # Gather each record's lines (almost always one) in order. Grouping by a
    # superset of the file key keeps the lines' partitioning: no shuffle.
    recs = (
        marked.groupBy(*BY_FILE, "_rec_line")
        .agg(
            F.first("source_zip").alias("source_zip"),
            F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"),
        )
        .select(
            "source_file",
            "source_zip",
            "_zip",
            F.col("_rec_line").alias("line_no"),
            F.when(
                F.col("_parts")[0]["line"].isNotNull(), F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
            ).alias("line"),
        )
    )
    numbered = recs.withColumn("rec_no", F.row_number().over(by_file))
    return numbered.select(*FILE, "_zip", "line_no", "rec_no", split_cells(F.col("line")).alias("cells"))


@dataclass
class FileTables:
    """Per-file tables of a batch of pending files."""

    lines: DataFrame
    records: DataFrame  # kept until the batch is written
    headers: DataFrame  # readable files: ids, names, units, width, n_records
    rejected: DataFrame  # (source_file, source_zip, reason)
    info: DataFrame  # one row per pending file: header arrays, counts and reason (null if readable)


def file_tables(listing: DataFrame, pending: DataFrame, encoding: str | Column) -> FileTables:
    # Records feed the per-file table and the rows of the batch: read each file
    # once, partitioned by file, and keep them (recomputed if lost).
    lines = clean_lines(decode(listing, pending, encoding).repartition("source_file"))
    recs = records(lines)
    if not pending.isEmpty():
        recs = recs.persist(StorageLevel.MEMORY_AND_DISK)
    per_file = recs.groupBy(*BY_FILE).agg(
        F.max(F.when(F.col("rec_no") == 1, F.col("cells"))).alias("ids"),
        F.max(F.when(F.col("rec_no") == 2, F.col("cells"))).alias("names"),
        F.max(F.when(F.col("rec_no") == 3, F.col("cells"))).alias("units"),
        F.count(F.lit(1)).alias("n_records"),
        F.max(F.when(F.col("rec_no") > 3, F.size("cells"))).alias("_widest_data"),
        F.max(F.col("cells").isNull()).alias("_decode_failed"),
    )
    per_file = per_file.withColumn(
        "width", F.greatest(F.size("ids"), F.size("names"), F.size("units"))
    )
    files = pending.select(*FILE).distinct().withColumn("_zip", zip_key())
    reason = (
        F.when(F.col("_decode_failed"), "decode")
        .when(F.col("n_records").isNull() | (F.col("n_records") < 3), "header")
        .when(F.col("_widest_data") > F.col("width"), "row_too_long")
    )
    # One small row per file, fixed once: every later step reads it cheaply.
    info = materialize(
        files.join(per_file, ["source_file", "_zip"], "left")
        .withColumn("reason", reason)
        .drop("_zip", "_decode_failed"),
        "file-info",
    )
    rejected = info.where(F.col("reason").isNotNull()).select(*FILE, "reason")
    headers = info.where(F.col("reason").isNull())
    return FileTables(lines.where(F.col("line").isNotNull()), recs, headers, rejected, info)


def readable(tables: FileTables, frame: DataFrame) -> DataFrame:
    """Rows of ``frame`` whose file is not rejected."""
    bad = tables.rejected.select("source_file", zip_key().alias("_zip"))
    return (
        frame.withColumn("_zip", zip_key())
        .join(bad, ["source_file", "_zip"], "left_anti")
        .drop("_zip")
    )


def decoded_lines(tables: FileTables) -> DataFrame:
    return tables.lines.select(*FILE, "line_no", "line")


def header_table(tables: FileTables) -> DataFrame:
    """One row per readable file and position 0..W-1: untrimmed id, name and unit."""
    h = tables.headers
    pos = F.posexplode(F.sequence(F.lit(0), F.col("width") - 1))
    exploded = h.select(*FILE, "ids", "names", "units", pos.alias("pos", "_p"))

    def at(col: str) -> Column:
        return F.coalesce(F.try_element_at(F.col(col), F.col("pos") + 1), F.lit(""))

    return exploded.select(
        *FILE,
        F.col("pos").cast("int").alias("pos"),
        at("ids").alias("parameter_id"),
        at("names").alias("parameter_name"),
        at("units").alias("unit"),
    )


def header_cleanup(tables: FileTables) -> DataFrame:
    """Kept sensor positions with trimmed texts (no repeats, no '-'/'-' placeholders)."""
    h = header_table(tables).where(F.col("pos") > 0)
    same = Window.partitionBy(*FILE, "parameter_id", "parameter_name", "unit")
    first = h.withColumn("_first", F.min("pos").over(same))
    kept = first.where(F.col("pos") == F.col("_first")).select(
        *FILE,
        "pos",
        strip_unicode_space(F.col("parameter_id")).alias("parameter_id"),
        strip_unicode_space(F.col("parameter_name")).alias("parameter_name"),
        strip_unicode_space(F.col("unit")).alias("unit"),
    )
    return kept.where(~((F.col("parameter_name") == "-") & (F.col("unit") == "-")))


def header_text_strip(tables: FileTables) -> DataFrame:
    h = header_table(tables)
    texts = (
        h.select(F.col("parameter_id").alias("raw"))
        .unionByName(h.select(F.col("parameter_name").alias("raw")))
        .unionByName(h.select(F.col("unit").alias("raw")))
        .distinct()
    )
    return texts.withColumn("stripped", strip_unicode_space(F.col("raw")))


def data_cells(tables: FileTables) -> DataFrame:
    """Data records of readable files, as wide as the header, NA tokens null."""
    widths = tables.headers.select(*FILE, "width")
    # Joining with the readable files' widths also drops rejected files.
    recs = tables.records.where(F.col("rec_no") > 3)
    joined = recs.join(widths.withColumn("_zip", zip_key()).drop("source_zip"), BY_FILE)
    cells = F.transform(
        F.sequence(F.lit(1), F.col("width")),
        lambda i: F.when(
            F.try_element_at(F.col("cells"), i).isin(NA_TOKENS), F.lit(None).cast("string")
        ).otherwise(F.try_element_at(F.col("cells"), i)),
    )
    return joined.select(*FILE, F.col("line_no").cast("int").alias("line_no"), cells.alias("cells"))


def time_text_parse(cells: DataFrame) -> DataFrame:
    texts = cells.select(F.col("cells")[0].alias("time_text")).where(F.col("time_text").isNotNull()).distinct()
    return texts.withColumn("parsed", text_to_timestamp(F.col("time_text")))


def wide_to_long(cells: DataFrame, kept: DataFrame, pending: DataFrame, *carried: str) -> DataFrame:
    """One long row per data record and kept column, with lineage from the file name.

    ``carried`` names further columns of ``kept`` to repeat on each row.
    """
    header = kept.groupBy(*FILE).agg(
        F.collect_list(F.struct("pos", "parameter_id", "parameter_name", "unit", *carried)).alias("_cols")
    )
    lineage = pending.select(
        *FILE,
        "sensor_type",
        "plant_code",
        "machine_code",
        F.to_date("start_time").alias("file_date"),
    )
    # A record's time is read once, not for each of its cells.
    keyed = cells.withColumns({"_zip": zip_key(), "timestamp": text_to_timestamp(F.col("cells")[0])})
    joined = keyed.join(
        header.withColumn("_zip", zip_key()).drop("source_zip"), ["source_file", "_zip"]
    ).join(lineage.withColumn("_zip", zip_key()).drop("source_zip"), ["source_file", "_zip"])
    return joined.select("*", F.inline("_cols")).select(
        "timestamp",
        "parameter_id",
        "parameter_name",
        "unit",
        F.try_element_at("cells", F.col("pos") + 1).alias("value"),
        "source_file",
        "sensor_type",
        "plant_code",
        "machine_code",
        "file_date",
        "source_zip",
        "line_no",
        *carried,
    )


def files_with_data(tables: FileTables) -> DataFrame:
    """Readable files with at least one data record (from the per-file table)."""
    return tables.headers.where(F.col("n_records") > 3).select(*FILE)


def winning_columns(kept: DataFrame, with_data: DataFrame, pending: DataFrame) -> DataFrame:
    """(source_file, _zip, parameter_id, prefix): the ids whose rows a set takes from each of its files.

    A file claims the ids of its kept columns if it has at least one data
    record (``with_data``). Files are ordered loose first, then by source_file, source_zip.
    """
    claimants = (
        pending.select(*FILE, "prefix")
        .withColumn("_zip", zip_key())
        .join(with_data.withColumn("_zip", zip_key()).drop("source_zip"), ["source_file", "_zip"], "left_semi")
    )
    ranked = claimants.withColumn(
        "_file_rank",
        F.dense_rank().over(
            Window.partitionBy("prefix").orderBy(F.col("source_zip").isNotNull(), "source_file", "_zip")
        ),
    )
    claims = (
        kept.select("source_file", zip_key().alias("_zip"), "parameter_id")
        .distinct()
        .join(ranked.select("source_file", "_zip", "prefix", "_file_rank"), ["source_file", "_zip"])
    )
    winners = claims.groupBy("prefix", "parameter_id").agg(F.min("_file_rank").alias("_file_rank"))
    return claims.join(winners, ["prefix", "parameter_id", "_file_rank"]).select(
        "source_file", "_zip", "parameter_id", "prefix"
    )


def first_file_wins(kept: DataFrame, winning: DataFrame) -> DataFrame:
    """Per set, every parameter id keeps only the columns of the first file that claims it.

    Columns are few (files x columns), so they are chosen before the records are
    unpivoted; the long rows are never joined.
    """
    return (
        kept.withColumn("_zip", zip_key())
        .join(winning, ["source_file", "_zip", "parameter_id"], "left_semi")
        .drop("_zip")
    )


def offered_rows(tables: FileTables, kept: DataFrame, winning: DataFrame) -> DataFrame:
    """(source_file, _zip, rows_offered): rows of each file in the batch, without reading them.

    Every data record gives one row for each kept column whose id the file won.
    """
    columns = kept.withColumn("_zip", zip_key()).join(winning, ["source_file", "_zip", "parameter_id"], "left_semi")
    records = tables.headers.select("source_file", zip_key().alias("_zip"), (F.col("n_records") - 3).alias("_n"))
    return columns.join(records, ["source_file", "_zip"]).groupBy("source_file", "_zip").agg(F.sum("_n").alias("rows_offered"))


def batch_columns(frame: DataFrame) -> DataFrame:
    return frame.select(*schemas.READING_COLUMNS)
