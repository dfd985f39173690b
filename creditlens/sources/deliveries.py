"""Raw CSV deliveries: parsing, contract validation, profiling and checksum verification.

Deliveries arrive as whole files, seen as rows of ``(path, modification_time, length,
content)`` the way Spark's ``binaryFile`` source returns them. Files are processed in
parallel, one row each; records are split and parsed with Spark's regular expressions, so
the work stays in the JVM. The patterns are written with possessive quantifiers and the
"unrolled loop" form for quoted text, so the regex engine does not recurse per character
and long quoted free-text fields are safe.

Files too large for one row or one task are read from storage by :mod:`creditlens.sources.csv_blocks`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.policy import REQUIRED_COLUMNS

# A quoted field (which may hold commas, doubled quotes and line breaks). A quote opens one
# only at the field's start; elsewhere it is an ordinary character.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD_IN_RECORD = rf"(?:{_QUOTED}(?=,|\r?\n|\z)|{_PLAIN})"
# One CSV record: fields and commas, up to and including the line end.
RECORD_PATTERN = rf"{_FIELD_IN_RECORD}(?:,{_FIELD_IN_RECORD})*+(?:\r?\n|\z)"
# One field of a record, empty ones included; it stands at the start or after a comma.
FIELD_PATTERN = rf"(?<![^,])({_QUOTED}(?=,|\z)|[^,]*+)"
LINE_END = r"\r?\n\z"
BYTE_ORDER_MARK = "\ufeff"

LANDING_PREFIX = "landing/loan_tape/"


def _text(content: Column) -> Column:
    """UTF-8 text of a binary column with a leading byte-order mark removed."""
    return F.regexp_replace(F.decode(content, "UTF-8"), "^" + BYTE_ORDER_MARK, "")


def split_records(text: Column) -> Column:
    """Array of CSV records (line ends removed); empty lines and the final line end give none."""
    raw = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    stripped = F.transform(raw, lambda r: F.regexp_replace(r, LINE_END, ""))
    return F.filter(stripped, lambda r: r != "")


def unquote(field: Column) -> Column:
    """Field text without surrounding quotes, doubled quotes undone and carriage returns dropped."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.regexp_replace(F.when(quoted, inner).otherwise(field), "\r", "")


def split_fields(record: Column) -> Column:
    """Array of raw field texts of one record, split on commas outside quotes."""
    return F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1)


def header_names(header: Column) -> Column:
    """Header record split into names, each trimmed of spaces and unquoted."""
    return F.transform(split_fields(header), lambda f: F.trim(unquote(F.trim(f))))


def _required_array(required: Sequence[str]) -> Column:
    return F.array(*[F.lit(c) for c in required])


def read_delivered_files(tape_files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Data records of every delivered file whose header holds all required names.

    One row per data record: ``path``, ``record_number`` (1-based among the file's data
    records) and the required columns as text, matched to the header by name. Empty fields
    are NULL, as are fields missing from short records; extra columns are ignored.
    """
    files = tape_files.select("path", split_records(_text(F.col("content"))).alias("_records"))
    files = files.withColumn("_names", header_names(F.element_at(F.col("_records"), 1)))
    has_all = F.size(F.array_except(_required_array(required), F.col("_names"))) == 0
    files = files.where((F.size("_records") > 0) & has_all)
    positions = {c: F.array_position(F.col("_names"), F.lit(c)) for c in required}
    files = files.select("path", "_records", *[p.alias(f"_pos_{c}") for c, p in positions.items()])
    rows = files.select(
        "path", *[f"_pos_{c}" for c in required],
        F.posexplode(F.slice(F.col("_records"), 2, F.size("_records"))).alias("_i", "_record"),
    )
    rows = rows.withColumn("_fields", F.transform(split_fields(F.col("_record")), unquote))
    values = {}
    for c in required:
        v = F.try_element_at(F.col("_fields"), F.col(f"_pos_{c}").cast("int"))
        values[c] = F.when(v != "", v)
    return rows.select(
        "path", (F.col("_i") + 1).cast("long").alias("record_number"), *[values[c].alias(c) for c in required]
    )


def profile_source(tape_files: DataFrame) -> DataFrame:
    """Per delivered file: data records with at least one non-blank field."""
    records = split_records(_text(F.col("content")))
    data = F.slice(records, 2, F.size(records))
    non_blank = F.filter(
        data, lambda r: F.exists(split_fields(r), lambda f: F.trim(unquote(f)) != "")
    )
    return tape_files.select(
        "path",
        F.when(F.size(records) > 1, F.size(non_blank)).otherwise(F.lit(0)).cast("long").alias("data_records"),
    )


def expected_paths(tape_files: DataFrame, manifest: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Every delivered path and every path the manifest lists, once each."""
    listed = manifest.select(F.concat(F.lit(prefix), F.col("file_name")).alias("path"))
    return tape_files.select("path").unionByName(listed).distinct()


def validate_contract(
    tape_files: DataFrame, manifest: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS,
    prefix: str = LANDING_PREFIX,
) -> DataFrame:
    """One row per expected or delivered file, checked against the input contract."""
    first_line = F.substring_index(_text(F.col("content")), "\n", 1)
    files = tape_files.select("path", "length", first_line.alias("first_line"))
    return check_headers(files, expected_paths(tape_files, manifest, prefix), required)


def check_headers(files: DataFrame, paths: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The contract check of ``paths``, given the ``length`` and ``first_line`` of each file that exists."""
    names = header_names(F.regexp_replace("first_line", "\r$", ""))
    no_names = F.array().cast("array<string>")
    headers = files.select("path", "length", F.when(F.col("length") > 0, names).otherwise(no_names).alias("_names"))
    joined = paths.join(headers, "path", "left")
    exists = F.col("length").isNotNull()
    names = F.coalesce(F.col("_names"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(_required_array(required), names))
    return joined.select(
        "path",
        exists.alias("exists"),
        (exists & (F.col("length") > 0) & (F.size(missing) == 0)).alias("valid"),
        F.col("length").alias("file_size_bytes"),
        F.size(names).cast("int").alias("column_count"),
        F.lit(len(required)).cast("int").alias("required_column_count"),
        missing.alias("missing_columns"),
    )


def validate_data(tape_files: DataFrame, manifest: DataFrame, profile: bool = True) -> DataFrame:
    """Contract check of every file plus, optionally, its data-record count."""
    checked = validate_contract(tape_files, manifest)
    if not profile:
        return checked.withColumn("data_records", F.lit(None).cast("long"))
    return checked.join(profile_source(tape_files), "path", "left")


def validation_document(result: DataFrame) -> str:
    """One JSON document listing every validation row (sorted by path) and whether all files are valid."""
    doc = result.agg(
        F.to_json(
            F.struct(
                F.coalesce(F.bool_and("valid"), F.lit(False)).alias("valid"),
                F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in result.columns]))).alias("files"),
            ),
            {"ignoreNullFields": "false"},
        ).alias("doc")
    )
    return doc.first()["doc"]


def write_validation_report(result: DataFrame, path: str) -> bool:
    """Write the validation document to ``path``; returns whether every file is valid."""
    from creditlens.plans import storage

    text = validation_document(result)
    storage.write_text(result.sparkSession, path, text + "\n")
    return '"valid":true' in text[:20]


def verify_checksums(tape_files: DataFrame, manifest: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Size and SHA-256 of every delivered file against the published manifest."""
    listed = manifest.select(
        F.concat(F.lit(prefix), F.col("file_name")).alias("path"),
        F.col("bytes").cast("long").alias("expected_bytes"),
        F.lower(F.col("sha256")).alias("expected_sha256"),
        F.lit(True).alias("_listed"),
    )
    delivered = tape_files.select(
        "path", F.col("length").cast("long").alias("actual_bytes"),
        F.sha2(F.col("content"), 256).alias("actual_sha256"), F.lit(True).alias("_delivered"),
    )
    both = listed.join(delivered, "path", "full_outer")
    is_listed = F.coalesce(F.col("_listed"), F.lit(False))
    is_delivered = F.coalesce(F.col("_delivered"), F.lit(False))
    status = (
        F.when(is_listed & ~is_delivered, F.lit("missing"))
        .when(~is_listed & is_delivered, F.lit("unlisted"))
        .when(F.col("expected_bytes") != F.col("actual_bytes"), F.lit("size_mismatch"))
        .when(F.col("expected_sha256").isNull(), F.lit("unverified"))
        .when(F.col("expected_sha256") != F.lower(F.col("actual_sha256")), F.lit("checksum_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "path", is_listed.alias("listed"), is_delivered.alias("delivered"), "expected_bytes", "actual_bytes",
        "expected_sha256", "actual_sha256", status.alias("status"),
    )
