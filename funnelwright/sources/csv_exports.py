"""Readers for CSV files with a header row: exports (``<source name>/<any file name>``) and seeds (``<source name>.csv``).

Spark's CSV reader is unsuitable here: it applies the same column order to every file, silently repairs invalid
quoting and cannot report the line numbers of rejected records. Files are therefore read as text and parsed
with column expressions, using these rules:

* fields are comma-separated, and records cannot span lines;
* a field either contains no double quotes or is fully quoted, with inner quotes doubled;
* an empty field, quoted or not, is null, and whitespace is not trimmed;
* a trailing carriage return and the header's byte order mark are stripped;
* the header must list each source column exactly once, in any order, and may include extra columns.

Parsing yields one row per line. ``status`` is set for data lines and null for headers and empty lines.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from funnelwright.declarations import SOURCES, Source
from funnelwright.operators.joins import union_all
from funnelwright.operators.skew import HotKeys, lookup
from funnelwright.storage.files import (
    FileSystem,
    ListedFile,
    file_stream_reader,
    is_hidden,
    escape_glob,
)
from funnelwright.storage.scratch import ScratchDir

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_TEMP_COPY_PREFIX = "copy-of-"
_EXPORT_SOURCE_EXPR = "substring_index(file_name, '/', 1)"
_SEED_SOURCE_EXPR = "substring_index(file_name, '.', 1)"
MANIFEST_COLUMNS = (
    "file_name",
    "source_table",
    "header_ok",
    "loaded_lines",
    "rejected_lines",
    "checksum",
    "loaded_at",
)


def seed_file(folder: str, source: Source) -> str:
    return f"{folder}/{source.name}.csv"


def read_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files as they arrive under ``folder``. Pass each micro-batch to ``parse_text``."""
    return _with_file_metadata(
        file_stream_reader(spark).text(folder, **_TEXT_OPTIONS), folder
    )


def list_skipped_exports(spark: SparkSession, folder: str) -> list[ListedFile]:
    """List the exports that Spark silently skips: empty files and files whose names start with ``_`` or ``.``.

    Hidden files must end in ``.csv``, to distinguish exports from markers, checksums and incomplete uploads.
    """
    files = FileSystem(spark, folder).walk(folder)
    return [
        file
        for file in files
        if (file.name.endswith(".csv") if is_hidden(file.name) else not file.size)
    ]


def read_skipped_exports(
    spark: SparkSession,
    folder: str,
    skipped_files: Collection[ListedFile],
    scratch: ScratchDir,
) -> list[DataFrame]:
    """Read the lines of any files from ``list_skipped_exports``, using temporary copies that Spark won't skip."""
    if not skipped_files:
        return []
    fs = FileSystem(spark, folder)
    temp_dir = f"{scratch.path}/stand-ins"
    for file in skipped_files:
        parent, _, name = f"{temp_dir}/{file.name}".rpartition("/")
        if file.size:
            fs.copy(f"{folder}/{file.name}", f"{parent}/{_TEMP_COPY_PREFIX}{name}")
        else:
            FileSystem(spark, temp_dir).write_text(
                f"{parent}/{_TEMP_COPY_PREFIX}{name}", "\n"
            )
    text_df = _with_file_metadata(spark.read.text(temp_dir, **_TEXT_OPTIONS), temp_dir)
    return [
        text_df.withColumn(
            "file_path",
            regexp_replace("file_path", f"/{_TEMP_COPY_PREFIX}([^/]*)$", "/$1"),
        )
    ]


def _with_file_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path",
        f"{FileSystem(text_df.sparkSession, folder).depth(folder)} AS folder_depth",
        "_metadata.file_block_start",
        "value AS line_text",
    )


def parse_folder(spark: SparkSession, folder: str, scratch: ScratchDir) -> DataFrame:
    """Parse all exports under ``folder``."""
    text_df = _with_file_metadata(
        spark.read.text(escape_glob(folder), **_TEXT_OPTIONS), folder
    )
    return parse_text(
        union_all(
            [
                text_df,
                *read_skipped_exports(
                    spark, folder, list_skipped_exports(spark, folder), scratch
                ),
            ]
        ),
        scratch,
    )


def parse_seeds(
    spark: SparkSession, folder: str, sources: Collection[Source], scratch: ScratchDir
) -> DataFrame:
    """Parse the seed files for the given sources."""
    paths = [seed_file(folder, source) for source in sources]
    text_df = _with_file_metadata(
        spark.read.text([escape_glob(path) for path in paths], **_TEXT_OPTIONS), folder
    )
    empty_files = [
        file
        for file in list_skipped_exports(spark, folder)
        if f"{folder}/{file.name}" in paths
    ]
    return parse_text(
        union_all(
            [text_df, *read_skipped_exports(spark, folder, empty_files, scratch)]
        ),
        scratch,
        _SEED_SOURCE_EXPR,
    )


def parse_text(
    text_df: DataFrame, scratch: ScratchDir, source_expr: str = _EXPORT_SOURCE_EXPR
) -> DataFrame:
    """Parse lines read directly from text files.

    Each block of a large file is read and numbered by a separate task. A per-block aggregate supplies the
    line offset and file header, so no file has to be processed by a single task.
    """
    block_keys = ["file_path", "folder_depth", "file_block_start"]
    lines = scratch.materialize(
        text_df.withColumn("position", monotonically_increasing_id()), "lines"
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    relative_path_expr = "regexp_replace(parse_url(file_path, 'PATH'), '^(/[^/]*){' || folder_depth || '}/', '')"
    blocks_df = (
        lines.groupBy(*block_keys)
        .agg(
            count("*").alias("lines"),
            F.max("position").alias("last_position"),
            min_by("line_text", "position").alias("first_line"),
        )
        .select(
            *block_keys,
            # Escape plus signs: they are literal in URI paths, but url_decode would turn them into spaces.
            expr(f"url_decode(replace({relative_path_expr}, '+', '%2B')) AS file_name"),
            (F.sum("lines").over(cumulative_window) - col("last_position")).alias(
                "offset"
            ),
            first("first_line").over(cumulative_window).alias("header"),
        )
    )
    joined_df = lines.join(
        scratch.materialize(_with_layout(blocks_df, source_expr), "blocks"), block_keys
    )
    return _parse(
        joined_df.withColumn("line_no", expr("position + offset")), source_expr
    )


def parse_line_table(lines: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Parse exports stored as a table of numbered lines."""
    headers_df = lines.filter("line_no = 1").selectExpr(
        "file_name", "line_text AS header"
    )
    layouts_df = scratch.materialize(
        _with_layout(headers_df, _EXPORT_SOURCE_EXPR), "headers"
    )
    return _parse(
        lookup(lines, layouts_df, HotKeys.find(lines, "file_name")), _EXPORT_SOURCE_EXPR
    )


def _split_fields(col_name: str) -> Column:
    """The unquoted fields of a line; null if it breaks the quoting rule."""
    unquote_expr = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return expr(f"""CASE
            WHEN NOT contains({col_name}, '"') THEN split({col_name}, ',')
            WHEN {col_name} RLIKE r'{_RECORD_PATTERN}'
                THEN transform(regexp_extract_all({col_name} || ',', r'({_FIELD_PATTERN}),'), field -> {unquote_expr})
        END""")


def _with_layout(headers_df: DataFrame, source_expr: str) -> DataFrame:
    """Replace each file's ``header`` with its ``field_count`` and, if the header is valid, the zero-based
    ``positions`` of the source columns."""
    declared_cols = coalesce(
        *[
            when(expr(source_expr) == source.name, lit(source.columns))
            for source in SOURCES
        ]
    )
    valid_header_expr = "forall(declared, wanted -> array_size(filter(names, name -> name = wanted)) = 1)"
    positions_expr = (
        "transform(declared, wanted -> int(array_position(names, wanted)) - 1)"
    )
    return (
        headers_df.withColumn(
            "header", regexp_replace("header", r"\A\x{FEFF}|\r\z", "")
        )
        .withColumns({"names": _split_fields("header"), "declared": declared_cols})
        .selectExpr(
            "*",
            "array_size(names) AS field_count",
            f"if({valid_header_expr}, {positions_expr}, NULL) AS positions",
        )
        .drop("header", "declared", "names")
    )


def _parse(lines: DataFrame, source_expr: str) -> DataFrame:
    """Parse and validate lines already joined to their file's layout. Loaded lines get ``field_values`` in the
    source's declared column order, and rejected lines get a ``reason``."""
    content_expr = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    status_expr = """CASE
        WHEN line_no <= 1 OR content = '' THEN NULL
        WHEN positions IS NULL THEN 'bad_header'
        WHEN array_size(fields) = field_count THEN 'loaded'
        ELSE 'malformed'
    END"""
    reason_expr = """CASE
        WHEN status = 'bad_header' THEN 'the file has no header that names the columns of a source'
        WHEN status = 'malformed' AND fields IS NULL THEN 'a field breaks the quoting rule'
        WHEN status = 'malformed' THEN array_size(fields) || ' fields where the header has ' || field_count
    END"""
    return (
        lines.withColumns(
            {"content": expr(content_expr), "source_table": expr(source_expr)}
        )
        .withColumn("fields", _split_fields("content"))
        .withColumn("status", expr(status_expr))
        .selectExpr(
            "file_name",
            "line_no",
            "source_table",
            "status",
            "if(status = 'loaded', transform(positions, place -> nullif(fields[place], '')), NULL) AS field_values",
            "xxhash64(line_no, line_text) AS checksum",
            "positions IS NOT NULL AS header_ok",
            f"{reason_expr} AS reason",
            "if(status != 'loaded', line_text, NULL) AS line_text",
        )
    )


def materialize_parsed_lines(parsed_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Materialize parsed lines partitioned by ``destination``, so each table reads only its own partition."""
    destination = expr("if(status = 'loaded', source_table, 'not_loaded')")
    return scratch.materialize(
        parsed_df.withColumn("destination", destination), "parsed", ["destination"]
    )


def select_source_rows(parsed_df: DataFrame, source: Source) -> DataFrame:
    """Select a source's loaded rows with its declared columns, ``loaded_at`` and ``file_name``."""
    field_exprs = [
        f"field_values[{index}] AS {column}"
        for index, column in enumerate(source.columns)
    ]
    return parsed_df.filter(col("destination") == source.name).selectExpr(
        *field_exprs, "loaded_at", "file_name"
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    rejected_df = parsed_df.filter("destination = 'not_loaded' AND status IS NOT NULL")
    return rejected_df.select("file_name", "line_no", "line_text", "status", "reason")


def manifest(parsed_df: DataFrame) -> DataFrame:
    """Aggregate timestamped lines into one row per file, with header validity, line counts and a checksum."""
    return parsed_df.groupBy("file_name", "source_table", "header_ok", "loaded_at").agg(
        expr("count_if(status = 'loaded') AS loaded_lines"),
        expr("count_if(status != 'loaded') AS rejected_lines"),
        bit_xor("checksum").alias("checksum"),
    )
