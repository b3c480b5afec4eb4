"""Tests for ingesting delivered files, using Python's csv module as the reference parser."""

import csv
import io
import math
import re
from pathlib import Path

import pandas as pd
import pytest

from strataline.plans import deliveries, horizons_sql
from strataline.plans.windows import supervised_view
from strataline.session import map_concurrently
from strataline.sources import folders
from strataline.sources.csv_files import FACIES_FIELD_TYPES, HORIZON_FIELD_TYPES
from strataline.sources.delivery import read_delivery
from strataline.sources.outputs import OutputFolder
from tests.helpers import assert_rows, assert_same_rows, read_pandas, run_sql
from tests.odd_tables import write_truncated_tables


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def folder_tree(odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("delivery")
    for file in read_pandas(odd_dir, "dataset_files").dropna().itertuples():
        (root / file.file_path).parent.mkdir(parents=True, exist_ok=True)
        (root / file.file_path).write_bytes(file.file_text.encode())
    # Synthetic test data: files that are not valid UTF-8.
    for folder in ("train_raw", "logs", "windows"):
        (root / "data" / folder / "binary.csv").write_bytes(b"\xff\xfe\x00a,b\n")
    return root


def iter_parsed_files(data_dir, pattern):
    for file in read_pandas(data_dir, "dataset_files").dropna().itertuples():
        if re.fullmatch(pattern, file.file_path):
            stream = io.StringIO(
                file.file_text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline=""
            )
            if records := [record for record in csv.reader(stream) if record]:
                yield file.file_path, records[0], records[1:]


def is_missing(field):
    return field is None or field == "NaN" or not field.strip(" ")


def convert_field(field, dtype):
    """Cast the field to the given type, returning None if it is missing or invalid for that type."""
    if is_missing(field) or dtype == "string":
        return None if is_missing(field) else field
    try:
        value = (
            {"double": float, "bigint": int}[dtype](field)
            if set(field) <= set("0123456789+-.eE ")
            else math.inf
        )
    except ValueError:
        return None
    return (
        value
        if (-(2**63) <= value < 2**63 if dtype == "bigint" else math.isfinite(value))
        else None
    )


def convert_record(header, record, schema):
    """Return the record's values cast to the schema, or None if the record is malformed."""
    if len(record) != len(header):
        return None
    fields = [record[header.index(name)] if name in header else None for name in schema]
    values = [
        convert_field(field, dtype) for field, dtype in zip(fields, schema.values())
    ]
    return (
        None
        if any(
            value is None and not is_missing(field)
            for field, value in zip(fields, values)
        )
        else values
    )


def iter_columns(header, records):
    for index, name in enumerate(header):
        fields = [record[index] if index < len(record) else None for record in records]
        is_text = any(
            convert_field(field, "double") is None and not is_missing(field)
            for field in fields
        )
        yield index + 1, name, fields, is_text


def expected_horizon_rows(data_dir):
    rows = []
    for path, header, records in iter_parsed_files(
        data_dir, r"data/train_raw/[^/]*\.csv"
    ):
        for record_no, record in enumerate(
            records if set(HORIZON_FIELD_TYPES) <= set(header) else [], 1
        ):
            values = convert_record(header, record, HORIZON_FIELD_TYPES)
            status = (
                "malformed" if values is None else "missing" if None in values else "ok"
            )
            rows.append((Path(path).name, record_no, *(values or [None, None]), status))
    return rows


def expected_facies_rows(data_dir):
    rows = []
    for path, header, records in iter_parsed_files(data_dir, r"data/logs/.*\.csv"):
        for record_no, record in enumerate(records, 1):
            values = convert_record(
                [name.lower() for name in header], record, FACIES_FIELD_TYPES
            )
            rows.append((path, record_no, *(values or [None] * 10), values is None))
    return rows


def expected_column_type_rows(data_dir, pattern=r".*\.csv"):
    rows = []
    for path, header, records in iter_parsed_files(data_dir, pattern):
        for column_no, name, fields, is_text in iter_columns(header, records):
            is_integer = all(
                convert_field(field, "bigint") is not None for field in fields
            )
            dtype = (
                "string"
                if is_text or not records
                else "bigint" if is_integer else "double"
            )
            rows.append(
                (
                    path,
                    column_no,
                    name,
                    dtype,
                    len(records),
                    sum(map(is_missing, fields)),
                )
            )
    return rows


def test_ingest_horizon_files(spark, data_dir):
    assert_rows(
        deliveries.ingest_horizon_files(spark, data_dir),
        expected_horizon_rows(data_dir),
    )


def test_ingest_facies_files(spark, data_dir):
    assert_rows(
        deliveries.ingest_facies_files(spark, data_dir), expected_facies_rows(data_dir)
    )


def test_csv_schema_inference(spark, data_dir):
    assert_rows(
        deliveries.csv_schema_inference(spark, data_dir),
        expected_column_type_rows(data_dir),
    )


def test_text_column_discovery(spark, data_dir):
    expected = [
        (path, column_no, name, convert_field(fields[0], "string"))
        for path, header, records in iter_parsed_files(data_dir, r".*\.csv")
        for column_no, name, fields, is_text in iter_columns(header, records[:5])
        if is_text and "id" not in name.lower()
    ]
    assert_rows(deliveries.text_column_discovery(spark, data_dir), expected)


def test_header_positions(spark, data_dir):
    expected = []
    for path, header, _ in iter_parsed_files(data_dir, r"data/windows/.*\.csv"):
        names = dict(enumerate(header, 1))
        pos = {
            i: int(name.removesuffix("_x"))
            for i, name in names.items()
            if re.fullmatch(r"-?\d{1,9}(_x)?", name)
        }
        past_cols = sorted((i for i in pos if pos[i] <= 0), key=pos.get)
        target_cols = [i for i in pos if pos[i] == 100] + [i for i in pos if pos[i] > 0]
        for i, name in names.items():
            role = (
                "past"
                if i in past_cols
                else "future" if i in pos else "id" if name == "geology_id" else "other"
            )
            feature_no = past_cols.index(i) + 1 if i in past_cols else None
            expected.append(
                (path, i, name, pos.get(i), role, feature_no, target_cols[:1] == [i])
            )
    assert_rows(deliveries.header_positions(spark, data_dir), expected)


def test_ingested_windows_are_readable_by_downstream_jobs(spark, data_dir, tmp_path):
    expected, expected_examples = [], []
    for path, header, records in iter_parsed_files(data_dir, r"data/windows/.*\.csv"):
        names = [name.removesuffix("_x") for name in header]
        schema = {
            "geology_id": "string",
            **dict.fromkeys(map(str, range(-299, 301)), "double"),
        }
        for record_no, record in enumerate(records, 1):
            values = (
                convert_record(names, record, schema)
                if set(names) & set(list(schema)[1:])
                else None
            )
            summary = (
                [None] * 3
                if values is None
                else [values[0], 600 - values[1:].count(None), values[400]]
            )
            expected.append((path, record_no, *summary, values is None))
            if summary[2] is not None:
                expected_examples.append(
                    (values[0], [value or 0.0 for value in values[1:301]], values[400])
                )
    assert_rows(
        deliveries.ingest_window_files(spark, data_dir, str(tmp_path)), expected
    )
    assert_rows(
        supervised_view(spark, str(tmp_path)).select(
            "geology_id", "features", "target"
        ),
        expected_examples,
    )


def test_windows_from_files_match_windows_from_points_table(spark, data_dir, tmp_path):
    tables_dir = write_truncated_tables(Path(data_dir), tmp_path, 0)
    columns = [
        "file_name",
        "line_no",
        "vs_approx_adjusted",
        "horizon_z_adjusted",
        "status",
    ]
    pd.DataFrame(expected_horizon_rows(data_dir), columns=columns).to_parquet(
        tmp_path / "horizon_points.parquet"
    )
    windows_df = deliveries.folder_to_windows(spark, data_dir)
    assert_same_rows(
        windows_df.toArrow(), run_sql(horizons_sql.WINDOW_SUMMARIES, tables_dir)
    )


def test_folder_ingestion_matches_packed_table(spark, odd_dir, folder_tree):
    assert_rows(
        deliveries.ingest_facies_files(spark, str(folder_tree)),
        expected_facies_rows(odd_dir),
    )
    assert_rows(
        deliveries.csv_schema_inference(spark, str(folder_tree)),
        expected_column_type_rows(odd_dir),
    )
    single_file_df = deliveries.csv_schema_inference(
        spark, str(folder_tree), ["types.csv"]
    )
    assert_rows(single_file_df, expected_column_type_rows(odd_dir, "types.csv"))


def test_job_results_match_for_folder_and_packed_table(spark, odd_dir, folder_tree):
    def assert_results_match(job):
        assert_same_rows(
            job(spark, str(folder_tree)).toArrow(), job(spark, odd_dir).toArrow()
        )

    job_names = [
        "folder_to_windows",
        "ingest_window_files",
        "text_column_discovery",
        "header_positions",
    ]
    map_concurrently(
        spark, assert_results_match, [getattr(deliveries, name) for name in job_names]
    )


@pytest.mark.parametrize("kind", ["facies", "window"])
def test_unreadable_and_empty_files_are_quarantined(spark, folder_tree, tmp_path, kind):
    getattr(deliveries, f"ingest_{kind}_files")(spark, str(folder_tree), str(tmp_path))
    file_errors = (
        OutputFolder(spark, str(tmp_path))
        .read(f"{kind}_quarantine")
        .where("record_no IS NULL")
        .collect()
    )
    reasons = {Path(row.file_path).name: row.fault for row in file_errors}
    assert (reasons["binary.csv"], reasons["zero.csv"]) == (
        "unreadable file",
        "empty file",
    )


def test_row_ids_follow_file_and_record_order_across_partitions(
    spark, odd_dir, tmp_path, many_partitions
):
    deliveries.ingest_facies_files(spark, odd_dir, str(tmp_path))
    indexed_rows = enumerate(
        sorted(expected_facies_rows(odd_dir), key=lambda row: row[:2])
    )
    expected = [(row_id, *row[2:-1]) for row_id, row in indexed_rows if not row[-1]]
    assert_rows(OutputFolder(spark, str(tmp_path)).read("facies_log"), expected)


def test_chunked_parsing_of_large_file_preserves_record_numbers(
    spark, tmp_path, monkeypatch
):
    wells = [
        '"two\nlines"',
        '"a ""b"",\r\n\n""c"""',
        '5" pipe',
        "\ufeffé" * 9,
        '"' + "long,\n" * 30 + '"',
        '""',
    ]
    records = [f"{wells[i % 6]},{i}" + "\r\n" * (1 + i % 3) for i in range(60)]
    text = "\ufeff" + "\n" * 50 + '"WELL",GR\n' + "".join(records)
    (logs_dir := tmp_path / "tree/data/logs").mkdir(parents=True)
    (logs_dir / "large.csv").write_bytes(text.encode())
    # Synthetic test data: a file whose last byte is not valid UTF-8.
    (logs_dir / "spoilt.csv").write_bytes(text.encode() + b"\xff")
    files_pdf = pd.DataFrame(
        {"file_path": ["data/logs/large.csv"], "file_text": [text]}
    )
    files_pdf.to_parquet(tmp_path / "dataset_files.parquet")
    monkeypatch.setattr(folders, "PIECE_BYTES", 37)
    monkeypatch.setattr(folders, "TASK_BYTES", (2**18, 2**19))

    tree_dir = str(tmp_path / "tree")
    packed_dir = str(tmp_path)
    chunks = (
        read_delivery(spark, tree_dir)
        .selectExpr("file_path", "text", "spark_partition_id() AS task")
        .toPandas()
    )
    assert chunks[chunks.text.notna()].task.nunique() > 1
    assert list(chunks[chunks.text.isna()].file_path) == ["data/logs/spoilt.csv"]
    assert_rows(
        deliveries.ingest_facies_files(spark, tree_dir),
        expected_facies_rows(packed_dir),
    )
    assert_same_rows(
        *(
            deliveries.csv_schema_inference(spark, folder).toArrow()
            for folder in (tree_dir, packed_dir)
        )
    )
    # Discovery only inspects the start of each file, so it never sees the corrupt file's invalid last byte.
    ((_, *column_info),) = deliveries.text_column_discovery(spark, packed_dir).collect()
    expected = [(f"data/logs/{name}.csv", *column_info) for name in ("large", "spoilt")]
    assert_rows(deliveries.text_column_discovery(spark, tree_dir), expected)


def test_ingestion_is_idempotent_and_records_quarantine_reasons(
    spark, odd_dir, folder_tree, tmp_path
):
    expected = expected_horizon_rows(odd_dir)
    for _ in range(2):
        assert_rows(
            deliveries.ingest_horizon_files(spark, str(folder_tree), str(tmp_path)),
            expected,
        )
    outputs = OutputFolder(spark, str(tmp_path))
    assert_rows(
        outputs.read("horizon_points"), [row[:4] for row in expected if row[4] == "ok"]
    )
    quarantine = outputs.read("horizon_quarantine").toPandas()
    assert quarantine.record_no.count() == sum(row[4] != "ok" for row in expected)
    reasons = {
        Path(row.file_path).name: row.fault
        for row in quarantine[quarantine.record_no.isna()].itertuples()
    }
    assert (
        reasons["binary.csv"] == "unreadable file"
        and reasons["blank.csv"] == "empty file"
    )
    assert reasons["header.csv"] == "no records" and reasons["lower.csv"].startswith(
        "no column VS_APPROX_adjusted"
    )


def test_file_catalog_includes_empty_files(spark, folder_tree):
    files = [path for path in folder_tree.rglob("*") if path.is_file()]
    expected = [
        (str(path.relative_to(folder_tree)), path.stat().st_size) for path in files
    ]
    assert_rows(
        deliveries.file_catalog(spark, str(folder_tree)).select(
            "file_path", "size_bytes"
        ),
        expected,
    )


def test_missing_inputs_raise_file_not_found(spark, folder_tree, tmp_path):
    with pytest.raises(FileNotFoundError, match="data/logs"):
        deliveries.ingest_facies_files(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        deliveries.csv_schema_inference(
            spark, str(folder_tree), ["types.csv", "absent.csv"]
        )


def test_folder_without_csv_files_is_logged_and_writes_no_output(
    spark, tmp_path, caplog
):
    (tmp_path / "data/train_raw").mkdir(parents=True)
    (tmp_path / "data/train_raw/notes.txt").write_text("no wells yet")
    assert deliveries.folder_to_windows(
        spark, str(tmp_path), str(tmp_path / "out")
    ).isEmpty()
    assert "no CSV files" in caplog.text and not (tmp_path / "out").exists()
